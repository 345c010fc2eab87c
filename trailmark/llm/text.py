"""Shared steps of the text operators: whole texts into tasks, and tables written once."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trailmark.session import work_folder

# White space between words: space and the ASCII controls 9 to 13. Python's
# bytes.split() cuts at exactly these, so tasks split UTF-8 bytes, not str.
BLANKS = " \t\n\x0b\f\r"

# A task holds the results of this many texts at a time.
ROWS_AT_ONCE = 1_000


def text_of(column: str = "text") -> Column:
    """The text, with a missing one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list[bytes]], Iterable[tuple]]],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """The `keep` columns and, for each document, what a function of its whole text returns.

    `start()` runs once in each task and returns a function from a list of
    texts, as UTF-8 bytes, to one tuple of `fields` (a DDL schema) for each. A
    missing text is the empty text.
    Columns other than `keep` and the text never leave the scan.
    """
    source = docs.select(*keep, text_of(text).cast("binary").alias("utf8"))
    schema = T.StructType([*source.schema.fields[:-1], *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)
    first = len(keep)

    def run(batches):
        convert = start()
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            made = list(convert(batch.column(first).to_pylist()))
            columns = zip(*made) if made else [()] * (len(arrow) - first)
            new = [pa.array(list(c), f.type) for c, f in zip(columns, list(arrow)[first:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:first], *new], names=arrow.names)

    return source.mapInArrow(run, schema)


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """`df`, computed once into a fresh table of the shared folder and read back.

    Later steps read the table, so a lost executor never repeats the work
    before it. The folder can be deleted once the job's result is stored.
    """
    path = work_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Ids up to this number (8 MB) are broadcast; beyond it both sides are shuffled.
BROADCAST_IDS = 1_000_000


def without_ids(spark: SparkSession, docs: DataFrame, gone: DataFrame, job: str) -> DataFrame:
    """`docs` without those whose doc_id is in `gone` (one column, doc_id). Documents without a doc_id stay."""
    ids = written(spark, gone.where("doc_id IS NOT NULL").distinct(), job)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def hashed_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About `size` of the rows, or all if there are fewer, chosen by a hash of their key."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000)))
