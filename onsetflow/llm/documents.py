"""Identifying documents, and bringing per-document results back to their rows.

Ids may be null or repeated, so a document is identified by its id together with a hash of its
text. Rows that agree in both share one result.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit, xxhash64

KEY = ["_id", "_hash"]
KEY_FIELDS = "_id long, _hash long"


def _key_expressions() -> list[Column]:
    return [coalesce(col("doc_id").cast("long"), lit(0)), xxhash64("doc_id", "text")]


def key_columns() -> list[Column]:
    """The columns ``KEY``, which are never null, from ``doc_id`` and ``text``."""
    return [part.alias(name) for name, part in zip(KEY, _key_expressions())]


def text_bytes(column: str = "text") -> Column:
    """A text as UTF-8; null counts as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def unique_column_name(rows: DataFrame, name: str = "_result") -> str:
    """A name for a working column that hides none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def join_as_struct(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, Column]:
    """Add the row of ``found`` that has each document's ``KEY``, or null, as one struct column."""
    name = unique_column_name(docs)
    same_key = [
        part == col(name)[field] for field, part in zip(KEY, _key_expressions())
    ]
    # These results grow with the corpus, so they are merged at every size and never broadcast.
    results = found.select(F.struct("*").alias(name)).hint("merge")
    return docs.join(results, same_key, "left"), col(name)


def with_arrow_column(
    docs: DataFrame,
    function: Callable[..., pa.Array],
    result_type: str,
    *inputs: Column
) -> tuple[DataFrame, Column]:
    """Add a column that ``function`` computes from Arrow arrays of ``inputs``."""
    name = unique_column_name(docs)
    # Marked like this, the function is not run a second time for a filter on its result.
    once = arrow_udf(function, result_type).asNondeterministic()
    return docs.withColumn(name, once(*inputs)), col(name)


def flatten_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Replace a struct column by its fields, which displace other columns of the same names."""
    fields = docs.select(struct).schema[0].dataType.names
    return docs.withColumns({field: struct[field] for field in fields}).drop(struct)


def with_text(docs: DataFrame, edited: Column) -> DataFrame:
    """Replace ``text``, and ``n_chars`` if there is one, in the rows where ``edited`` is set."""
    changes = {"text": coalesce(edited, col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(edited).cast(docs.schema["n_chars"].dataType)
        changes["n_chars"] = coalesce(length, col("n_chars"))
    return docs.withColumns(changes)


def id_hash_bucket(modulus: int) -> Column:
    """A stable split of the documents: CRC-32 of the id's digits modulo ``modulus``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % modulus
