"""Helpers for building small test corpora with edge cases. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "_id _hash _result node root anchor start spans kept count size shard slot lot role block"
    " score keep draw n_hit length offset sequence_id copy"
).split()

_SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "su", "ne", "yo"],
    "bb": ["sch", "ung", "ei", "ber", "ü", "tz", "keit"],
    "cc": ["да", "ло", "ми", "ст", "ов", "ен", "ый"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "two  WORDS",
    "1 + 1",
    "é😀 漢 \x00 É",
]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (id, text) rows, adding edge-case texts, duplicate rows, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    duplicate_row = (9000, generate_text(9000, 60))
    null_id_rows = [(None, generate_text(9003, 60)), (None, texts[0]), (None, None)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (9001, generate_text(9001, 60)),
        (9001, generate_text(9002, 60)),
        *null_id_rows,
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``.

    The result also includes ``CONFLICTING_COLUMNS`` and is coalesced to three partitions.
    """
    docs = make_dataframe(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return with_conflicting_columns(docs).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
