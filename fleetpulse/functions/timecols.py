"""Epoch-millisecond arithmetic.

Report times are integers (epoch milliseconds) and stay integers; timestamps are
only derived for output columns, watermarks and calendar bucketing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_epoch_ms(v: Column) -> Column:
    """Epoch milliseconds from a parsed JSON value: a whole JSON number, or a string of digits.

    Any other JSON type (fraction, boolean, object, null) or an out-of-range value is null.
    """
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "double")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$", "bigint"))
            .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") & (number == F.rint(number)), number.try_cast("bigint"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]{1,19}$"), text.try_cast("bigint")))


def epoch_ms(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(_c(ts))


def ms_to_timestamp(ms: Column | str) -> Column:
    """Timestamp of an epoch-millisecond value."""
    return F.timestamp_millis(_c(ms))


def ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(DAY_MS)).try_cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_millis(floor_ms(epoch_ms(ts), HOUR_MS))


def utc_hour_of_day(ms: Column | str) -> Column:
    """Hour of the UTC day (0 to 23) of an epoch-millisecond value."""
    return F.floor(F.pmod(_c(ms), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def floor_ms(ms: Column | str, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` at or below ``ms`` (floor, also for negatives)."""
    m = _c(ms)
    return m - F.pmod(m, F.lit(step_ms).cast("bigint"))
