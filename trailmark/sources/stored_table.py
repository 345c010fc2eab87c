"""Parquet tables that are merged in place, rewriting only the partitions in which something changes."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_SECONDS = 86_400


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if it was never written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def visit_period(visit_id: Column, days: int = 7) -> Column:
    """The number of the period of `days` days that a visit began in; -1 without a visit id.

    Visit ids are start seconds. Hits and exports mostly concern recent visits,
    so a delivery touches few periods.
    """
    return F.coalesce(F.floor(visit_id / (DAY_SECONDS * days)).cast("long"), F.lit(-1).cast("long"))


def stored_parts(rows: DataFrame) -> list[int]:
    """The partitions that rows belong to, by their column `part`; there is one for each period at most."""
    return sorted(r.part for r in rows.select("part").distinct().collect())


class StoredTable:
    """A table at `path` on shared storage, partitioned by the column `part`.

    New rows of a partition are first written in full beside the table and then
    put in its place. If a run ends in between, the next one finds them and
    finishes, so no partition is lost or half replaced. One run at a time may
    write. A DataFrame that `rows` returned is to be read before the next
    `replace`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.staged = spark, path, os.path.join(path, "_staged")
        self.empty = spark.createDataFrame([], f"{schema}, part long")
        left_over = read_if_written(spark, self.staged)
        if left_over is not None and self._complete():
            self._put_in_place(left_over)

    def _complete(self) -> bool:
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.staged, "_SUCCESS"))
        return mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)

    def _put_in_place(self, rows: DataFrame) -> None:
        rows = rows.hint("rebalance", "part")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(self.path)

    def rows(self, parts: list[int] | None = None) -> DataFrame:
        """The rows of all partitions, or of those in `parts`, with the column `part`."""
        if read_if_written(self.spark, self.path) is None:
            return self.empty
        schema = T.StructType([*self.empty.schema, T.StructField("filler", T.BooleanType())])
        table = self.spark.read.schema(schema).parquet(self.path)
        table = table.where("filler IS NULL").select(*self.empty.columns)
        return table if parts is None else table.where(F.col("part").isin(parts))

    def replace_all(self, rows: DataFrame) -> None:
        """Make `rows` the whole content of the table; they are computed once.

        There is nothing to keep while a new table is written, so its rows go
        straight to their place.
        """
        parts = stored_parts(self.rows())
        if parts:
            self.replace(sorted({*parts, *stored_parts(rows)}), rows)
        else:
            self._put_in_place(rows.select(*self.empty.columns))

    def replace(self, parts: list[int], rows: DataFrame) -> None:
        """Make `rows` the whole content of the partitions in `parts`; all others keep their files.

        Every replaced partition gets a filler row, so that one left without
        rows is replaced as well.
        """
        if not parts:
            return
        filler = self.spark.createDataFrame([(p, True) for p in parts], "part long, filler boolean")
        full = rows.select(*self.empty.columns).unionByName(filler, allowMissingColumns=True)
        full.write.mode("overwrite").parquet(self.staged)
        self._put_in_place(self.spark.read.parquet(self.staged))
        delete_folder(self.spark, self.staged)
