"""A generalised suffix automaton over words (Blumer et al., 1987), with marked windows."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT, _NONE = 0, -1


class SuffixAutomaton(NamedTuple):
    """Recognises every substring of several token sequences. All fields are indexed by state."""

    moves: list[dict[int, int]]
    links: list[
        int
    ]  # suffix link: state of the longest suffix that occurs at more positions
    longest: list[int]  # length of the state's longest string
    marks: dict[
        int, dict[int, set]
    ]  # sequence IDs of the state's marked windows, by window size
    marked_link: list[int]  # nearest marked state along the suffix links

    @classmethod
    def build(
        cls, sequences: Sequence[tuple[Hashable, Sequence[int], int]]
    ) -> "SuffixAutomaton":
        """Index ``(sequence_id, tokens, window_size)`` triples, marking all windows of that size."""
        automaton = cls([{}], [_NONE], [0], {}, [])
        for _, tokens, _ in sequences:
            state = _ROOT
            for token in tokens:
                state = automaton._append(state, token)

        for sequence_id, tokens, window_size in sequences:
            for state, length in automaton.longest_matches(tokens, at_most=window_size):
                if length == window_size:
                    automaton.marks.setdefault(state, defaultdict(set))[
                        window_size
                    ].add(sequence_id)

        automaton.marked_link.extend([_NONE] * len(automaton.moves))
        for state in sorted(
            range(1, len(automaton.moves)), key=automaton.longest.__getitem__
        ):
            link = automaton.links[state]
            nearest_marked = (
                link if link in automaton.marks else automaton.marked_link[link]
            )
            automaton.marked_link[state] = nearest_marked
        return automaton

    def longest_matches(
        self, tokens: Iterable[int], at_most: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self.moves
        links = self.links
        max_lengths = self.longest
        state, length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            if at_most is not None and length > at_most:
                length = at_most
                if max_lengths[links[state]] >= length:
                    state = links[state]
            yield state, length

    def windows_ending(self, state: int, length: int) -> Iterator[tuple[int, set]]:
        """Yield the size and sequence IDs of each marked window that is a suffix of the match."""
        while state != _NONE:
            for window_size, sequence_ids in self.marks.get(state, {}).items():
                if window_size <= length:
                    yield window_size, sequence_ids
            state = self.marked_link[state]

    def _new_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _append(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        state = self._new_state({}, _ROOT, self.longest[last] + 1)
        while last != _NONE and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.links[last]
        if last != _NONE:
            self.links[state] = self._exact_target(last, token)
        return state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the state whose longest string is ``source``'s plus ``token``, cloning if needed."""
        target = self.moves[source][token]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.longest[source] + 1
        )
        self.links[target] = clone
        while source != _NONE and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.links[source]
        return clone
