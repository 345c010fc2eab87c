"""Data-quality profile of hits: time range, distinct counts, null rates, flags, transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.operators.quantiles import exact_quantiles
from trailmark.schema import DELIVERED_HIT_COLUMN_NAMES
from trailmark.session import written_once


def visit_time_range(hits: DataFrame) -> DataFrame:
    """Earliest and latest session start."""
    return hits.agg(F.min("visit_start_time").alias("min_visit_time"), F.max("visit_start_time").alias("max_visit_time"))


def unique_counts(hits: DataFrame) -> DataFrame:
    """Exact distinct sessions and distinct non-null visitors, in one aggregation."""
    return hits.agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("fullVisitorId").alias("visitors")
    )


NULL_RATE_COLUMNS = DELIVERED_HIT_COLUMN_NAMES + ("session_id", "hit_time_seconds")


def null_rates(keyed: DataFrame, columns: Sequence[str] = NULL_RATE_COLUMNS) -> DataFrame:
    """Share of missing values per column, for columns that have any.

    Missing means null, or NaN in a floating-point column. One aggregation
    computes every rate; the wide row is then unpivoted.
    """
    types = dict((f.name, f.dataType) for f in keyed.schema.fields)
    cols = [c for c in columns if c in types]
    rates = []
    for c in cols:
        miss = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(c))
        rates.append(F.avg(miss.cast("double")).alias(c))
    wide = keyed.agg(*rates)
    long = wide.unpivot([], cols, "column_name", "null_rate")
    return long.where(F.col("null_rate") > 0)


FLAG_COLUMNS = ("isExit", "is_new_visitor")


def flag_distribution(hits: DataFrame, cols: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Hits per normalised flag value, for each flag column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).alias("value")) for c in cols])
    long = hits.select(F.explode(pairs).alias("p")).select("p.flag", "p.value")
    return long.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("count"))


def transactions_summary(hits: DataFrame) -> DataFrame:
    """Summary of coerced hit-level transactions with interpolated quartiles.

    Values are counted first. The quartiles are read from the sorted counts, so
    no task holds all distinct values.
    """
    t = F.col("transactions")
    counted = written_once(hits.groupBy(t).agg(F.count(F.lit(1)).alias("n")), "transaction-counts")
    quartiles = exact_quantiles(counted, [], t, [0.25, 0.5, 0.75], weight="n", names=["p25", "p50", "p75"])
    agg = hits.agg(
        F.count(t).alias("count"),
        F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("std"),
        F.min(t).alias("min"),
        F.max(t).alias("max"),
        F.count_if(t > 0).alias("non_zero"),
    )
    # Both sides are a single row.
    return agg.join(F.broadcast(quartiles)).select("count", "mean", "std", "min", "p25", "p50", "p75", "max", "non_zero")
