"""Column-level cleaning rules for hits: all are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.schema import MISSING_ID_TEXT, NA_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_na_tokens(c: Column | str) -> Column:
    """A string value equal to a missing-value token becomes null; others stay as they are."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def visit_start_time(c: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant, shown in the session time zone)."""
    return F.timestamp_seconds(_col(c))


def hit_time_seconds(c: Column | str) -> Column:
    """Milliseconds since session start to seconds, keeping the fraction."""
    return _col(c).cast("double") / F.lit(1000.0)


def session_key(visitor: Column | str, visit: Column | str) -> Column:
    """`<visitor>_<visit>` with a missing part written as the placeholder text."""
    parts = [F.coalesce(_col(p).cast("string"), F.lit(MISSING_ID_TEXT)) for p in (visitor, visit)]
    return F.concat(parts[0], F.lit("_"), parts[1])


def normalize_flag(c: Column | str) -> Column:
    """A text flag as a boolean.

    Missing is false. Numeric text is true unless it equals zero; `true` and
    `false` in any case are themselves; `no` is false; any other text is true.
    Boolean and numeric columns keep their truth value.
    """
    s = _col(c).cast("string")
    num = s.try_cast("double")
    low = F.lower(s)
    return (
        F.when(s.isNull(), F.lit(False))
        .when(num.isNotNull(), num != F.lit(0.0))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .when(s == "no", F.lit(False))
        .otherwise(F.lit(True))
    )


def coerce_transactions(c: Column | str) -> Column:
    """Session transactions as a double: unparseable, NaN or missing is 0; negatives stay."""
    num = _col(c).cast("string").try_cast("double")
    return F.coalesce(F.nanvl(num, F.lit(0.0)), F.lit(0.0))


def clean_page_path(c: Column | str) -> Column:
    """Normalised page: cut at the first `?`, strip all trailing `/`, lowercase, empty to `/`.

    Fragments and percent escapes are kept as they are; a missing path stays missing.
    """
    cut = F.substring_index(_col(c), "?", 1)
    stripped = F.lower(F.regexp_replace(cut, r"/+$", ""))
    return F.when(stripped == "", F.lit("/")).otherwise(stripped)


def page_label(c: Column | str, width: int = 40) -> Column:
    """The last `width` characters of a page, or all of it when shorter."""
    c = _col(c)
    n = F.char_length(c)
    return F.when(n <= width, c).otherwise(F.substring(c, -width, width))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("long")


def utc_weekday(ts: Column | str) -> Column:
    """UTC weekday of a timestamp, 1 for Monday to 7 for Sunday."""
    return (F.pmod(F.unix_date(utc_date(ts)) + F.lit(3), F.lit(7)) + F.lit(1)).cast("long")


def utc_week_start(ts: Column | str) -> Column:
    """Monday of the UTC week of a timestamp."""
    d = utc_date(ts)
    return F.date_sub(d, F.pmod(F.unix_date(d) + F.lit(3), F.lit(7)).cast("int"))


def event_time(start: Column | str, millis: Column | str) -> Column:
    """Session start timestamp plus milliseconds since start, exactly."""
    micros = F.unix_micros(_col(start)) + _col(millis) * F.lit(1000)
    return F.timestamp_micros(micros)
