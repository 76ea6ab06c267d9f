"""Time arithmetic as column expressions (UTC sessions assumed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def within_lookback(df: DataFrame, ts: str, as_of: dt.datetime, days: float,
                    date_column: str | None = "event_date") -> DataFrame:
    """Rows with ``as_of - days < ts <= as_of``.

    On a table partitioned by the UTC date of ``ts`` (as the loaded event tables are), the
    same window is also stated on ``date_column``: Spark cannot infer it from the time
    predicate, and with it whole date partitions outside the window are never listed or read.
    """
    start = as_of - dt.timedelta(seconds=int(days * 86400))
    cond = (F.col(ts) > ts_lit(start)) & (F.col(ts) <= ts_lit(as_of))
    if date_column and date_column in df.columns:
        cond = cond & F.col(date_column).between(F.lit(start.date()), F.lit(as_of.date()))
    return df.filter(cond)


def floor_to(c: str | Column, width_minutes: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_minutes`` holding the timestamp."""
    width = width_minutes * _MICROS["minute"]
    m = F.unix_micros(_col(c))
    return F.timestamp_micros(m - F.pmod(m, F.lit(width)))


def round_to_nearest(c: str | Column, width_minutes: int) -> Column:
    """Nearest multiple of ``width_minutes``, halves going up (10:07:30 gives 10:15 for 15)."""
    width = width_minutes * _MICROS["minute"]
    m = F.unix_micros(_col(c)) + F.lit(width // 2)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width)))


def week_start(c: str | Column) -> Column:
    """Monday 00:00 of the week holding the timestamp."""
    return F.date_trunc("week", _col(c))


def boundaries_between(unit: str, start: str | Column, end: str | Column) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end``, not elapsed units:
    10:00:59 to 10:01:00 is one minute."""
    a = F.unix_micros(F.date_trunc(unit, _col(start)))
    b = F.unix_micros(F.date_trunc(unit, _col(end)))
    return ((b - a) / F.lit(_MICROS[unit])).cast("bigint")


def whole_units_between(unit: str, start: str | Column, end: str | Column) -> Column:
    """Whole ``unit``s elapsed from ``start`` to ``end`` (truncated toward zero)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(micros >= 0, F.floor(micros / F.lit(_MICROS[unit]))).otherwise(
        F.ceil(micros / F.lit(_MICROS[unit]))).cast("bigint")


def humanize_age(ts: str | Column, as_of: Column) -> Column:
    """Age as 'N seconds ago' under 2 minutes, 'N minutes ago' under 2 hours,
    'N hours ago' under 2 days, else 'N days ago'; N truncated."""
    secs = F.floor((F.unix_micros(as_of) - F.unix_micros(_col(ts))) / F.lit(1_000_000)).cast("bigint")
    return (
        F.when(secs < 120, F.format_string("%d seconds ago", secs))
        .when(secs < 7200, F.format_string("%d minutes ago", F.floor(secs / 60).cast("bigint")))
        .when(secs < 172800, F.format_string("%d hours ago", F.floor(secs / 3600).cast("bigint")))
        .otherwise(F.format_string("%d days ago", F.floor(secs / 86400).cast("bigint")))
    )


def round_to_month(d: str | Column) -> Column:
    """First of the month for days 1 to 15, else first of the next month (December rolls to January)."""
    day = _col(d)
    start = F.trunc(day, "month")
    return F.when(F.dayofmonth(day) <= 15, start).otherwise(F.add_months(start, 1))


def parse_date_multi(c: str | Column, formats: list[str]) -> Column:
    """Date from text trying each format in turn; null when none fits."""
    x = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(x, fmt) for fmt in formats])


def time_spine(spark, start: dt.datetime, end: dt.datetime, step_minutes: int = 10):
    """Inclusive time series from ``start`` to ``end`` every ``step_minutes``: id from 0,
    timestamp, date text, hour*100+minute, and weekday (1 = Sunday), generated in parallel."""
    step = step_minutes * _MICROS["minute"]
    n = int((end - start).total_seconds() * 1_000_000 // step) + 1
    base = int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    spine = spark.range(n).select(F.col("id"), F.timestamp_micros(F.lit(base) + F.col("id") * step).alias("ts"))
    return spine.select("id", "ts", F.date_format("ts", "yyyy-MM-dd").alias("date"),
                        (F.hour("ts") * 100 + F.minute("ts")).alias("hour_minute"), F.dayofweek("ts").alias("weekday"))


DIRECTORY_TIME = "yyyyMMddHHmmss'.0Z'"


def parse_directory_time(c: str | Column) -> Column:
    """Directory generalized time such as ``20210901120000.0Z`` as a UTC timestamp (null if malformed)."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(DIRECTORY_TIME))


def format_directory_time(c: str | Column) -> Column:
    return F.date_format(_col(c), DIRECTORY_TIME)
