"""Column expressions for free text and manually entered fields."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    trim,
    when,
    zip_with,
)

from onsetflow.functions import ColumnOrName

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}([ T]{_TIME_OF_DAY_PATTERN}( UTC)?)?\z"


def is_one_of(text: ColumnOrName, choices: Iterable[str]) -> Column:
    """Check whether ``text`` is one of ``choices``, ignoring case and surrounding spaces."""
    alternatives = "|".join(map(re.escape, choices))
    return trim(text).rlike(rf"(?iu)\A(?:{alternatives})\z")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a long. Other input, such as ``12.0``, gives null."""
    trimmed = trim(text)
    return when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("long"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as ``TIMESTAMP_NTZ``. Other input gives null.

    The " UTC" suffix found in warehouse exports is accepted, with no time zone conversion.
    """
    trimmed = trim(text)
    return when(
        trimmed.rlike(_TIMESTAMP_PATTERN),
        replace(trimmed, lit(" UTC")).try_cast("timestamp_ntz"),
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize ``text`` into lowercase runs of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def word_bigrams(word_array: ColumnOrName) -> Column:
    """Return each pair of consecutive words, joined by a space."""
    n_bigrams = greatest(size(word_array) - 1, lit(0))
    return zip_with(
        F.slice(word_array, 1, n_bigrams),
        F.slice(word_array, 2, n_bigrams),
        lambda first, second: concat_ws(" ", first, second),
    )
