"""Reading the clickstream tables of a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailmark.schema import HIT_CSV_LINES, VISIT_TOTALS, WEB_HITS


def table_path(folder: str, name: str) -> str:
    """Location of table `name` in `folder` (`<folder>/<name>.parquet`)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder; columns and filters prune at the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_web_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered hits: the twenty hit columns plus `received_at`."""
    return read_table(spark, folder, WEB_HITS)


def read_visit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exported session summaries, possibly restated several times."""
    return read_table(spark, folder, VISIT_TOTALS)


def read_hit_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw hit CSV files as (file_name, line_no, line)."""
    return read_table(spark, folder, HIT_CSV_LINES)
