"""Test benchmark decontamination against a brute-force n-gram search. All texts are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from onsetflow.llm.decontamination import (
    MatchRule,
    decontaminate,
    mark_contamination,
    filter_candidate_docs,
)
from onsetflow.llm.duckdb_sql import BENCHMARK_OVERLAP
from onsetflow.llm.jobs import benchmark_overlap
from onsetflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    with_edge_case_rows,
    tokenize_words,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_dataframe,
    query,
    collect_sorted_rows,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_COLUMNS = "item_id long, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], rule: MatchRule
) -> tuple:
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item, WORD_PATTERN)
        size = rule.window(len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.integers(1, 5)),
        max_size=4,
    ),
    st.text("abcd", max_size=30),
)
def test_automaton_finds_longest_matches_and_all_ngrams(items, text):
    automaton = SuffixAutomaton.build(
        [(item_id, item, size) for item_id, (item, size) in enumerate(items)]
    )
    for end, (state, length) in enumerate(automaton.longest_matches(text), 1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in item for item, _ in items)
        ]
        assert length == max(match_lengths, default=0)
        actual = {
            (size, item_id)
            for size, item_ids in automaton.windows_ending(state, length)
            for item_id in item_ids
        }
        assert actual == {
            (size, item_id)
            for item_id, (item, size) in enumerate(items)
            if size <= end and text[end - size : end] in item
        }


@pytest.mark.parametrize(
    ("rule", "part_bytes"),
    [(MatchRule(), 1 << 20), (MatchRule(), 200), (MatchRule(8, 0.5), 400)],
)
def test_mark_contamination_matches_brute_force(spark, rule, part_bytes):
    question = generate_text(1, 40)
    words = question.split()
    items = [
        (2, question),
        (2, question),
        (10, " ".join(words[5:17])),
        (3, "Two, words?"),
    ]
    items += [
        (None, "漢字 É"),
        (4, None),
        (5, " ?! "),
        (6, generate_text(2, 9)),
        (6, generate_text(3, 30)),
    ]
    texts = [
        f"{generate_text(4, 20)} {question.upper()}. {generate_text(5, 20)}",
        "-".join(words[:10]),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        apply_random_edits(question, 2, 0),
        f"{generate_text(2, 9)}, two words; 漢字 É 漢字 é",
        f"{generate_text(6, 50_000)} {generate_text(3, 30)}",
    ]
    rows = with_edge_case_rows(texts)
    benchmark = make_dataframe(spark, items, ITEM_COLUMNS)
    marked = mark_contamination(documents(spark, rows), benchmark, rule, part_bytes)
    actual = collect_sorted_rows(
        marked, "doc_id", "n_words", "n_hit", "item_ids", "_result", "longest_match"
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, rule), "extra")
        for doc_id, text in rows
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert max(row[-1] for row in actual) == 40


def test_candidate_filter_has_no_false_negatives_even_when_saturated(spark):
    items = [(n, generate_text(1000 + n, 30)) for n in range(50)] + [
        (50, "Ein Wort"),
        (51, None),
    ]
    rows = [(n, generate_text(n, 100)) for n in range(100)] + [
        (100, None),
        (101, "ein"),
        (102, "wort"),
    ]
    contaminated = [
        (200, " ".join(items[7][1].split()[-10:])),
        (201, f"{generate_text(1, 9)} EIN, wort"),
    ]
    docs = documents(spark, rows + contaminated)
    benchmark = make_dataframe(spark, items, ITEM_COLUMNS)
    sparse_result, saturated_result = (
        filter_candidate_docs(docs, benchmark, MatchRule(), slot_bits)
        for slot_bits in (16, 1)
    )
    assert collect_sorted_rows(sparse_result, "doc_id", "text") == contaminated
    assert set(contaminated) < set(
        collect_sorted_rows(saturated_result, "doc_id", "text")
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    question = generate_text(1, 12)
    clean_text = generate_text(2, 12, "bb")
    rows = [
        (1, f"{clean_text}: {question}!"),
        (2, f"so {question}"),
        (3, clean_text),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    cleaned = decontaminate(docs, make_dataframe(spark, [(1, question)], ITEM_COLUMNS))
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (1, f"{clean_text}: !"),
        *rows[2:],
    ]


def test_empty_inputs_produce_no_matches(spark):
    empty_benchmark = make_dataframe(spark, [], ITEM_COLUMNS)
    assert collect_sorted_rows(
        mark_contamination(documents(spark, [(1, "a b")]), empty_benchmark), "n_hit"
    ) == [(0,)]
    assert decontaminate(
        documents(spark, []), make_dataframe(spark, [(1, "a")], ITEM_COLUMNS)
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample):
    assert_tables_equal(
        benchmark_overlap(spark, sample), query(sample, BENCHMARK_OVERLAP)
    )
