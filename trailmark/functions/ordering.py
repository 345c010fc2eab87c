"""Hit order within a session as sortable, null-free keys.

Hits are ordered by `hitNumber` ascending with missing numbers last, then by
`pagePath_clean` ascending with missing pages first. The struct form compares
field by field and never holds a null, so it can drive `min_by`, `max_by`,
`array_sort` and struct comparisons without null-ordering surprises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hit_order_key(hit_number: str = "hitNumber", page: str = "pagePath_clean") -> Column:
    """A null-free struct that sorts hits in session order."""
    hn, pg = F.col(hit_number), F.col(page)
    return F.struct(
        hn.isNull().alias("o1"),
        F.coalesce(hn, F.lit(0)).alias("o2"),
        pg.isNotNull().alias("o3"),
        F.coalesce(pg, F.lit("")).alias("o4"),
    )


def hit_order_columns(hit_number: str = "hitNumber", page: str = "pagePath_clean") -> list[Column]:
    """Sort expressions for the same order, for `orderBy` and windows."""
    return [F.col(hit_number).asc_nulls_last(), F.col(page).asc_nulls_first()]
