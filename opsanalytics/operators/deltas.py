"""Differences of cumulative counters between samples of the same series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_collection(df: DataFrame, group: list[str], ts: str, prev: str) -> DataFrame:
    """For each distinct (group, ts): the previous distinct ts of the same group.

    Only the distinct collection times are windowed, not the sample rows.
    """
    times = df.select(*group, ts).distinct()
    w = Window.partitionBy(*group).orderBy(ts)
    return times.withColumn(prev, F.lag(ts).over(w))


def pair_with_previous(df: DataFrame, samples: DataFrame, series: list[str], ts: str, prev_ts: str,
                       counters: list[str]) -> DataFrame:
    """Join each row of ``df`` to the row of ``samples`` in the same series at ``prev_ts``;
    counters of the earlier row come back as ``prev_<name>``. Rows without one are dropped.

    The join key includes the time, so a long series spreads over many tasks.
    """
    earlier = samples.select(*series, F.col(ts).alias(prev_ts), *[F.col(c).alias(f"prev_{c}") for c in counters])
    return df.join(earlier, series + [prev_ts], "inner")


def previous_sample(df: DataFrame, series: list[str], ts: str, counters: list[str]) -> DataFrame:
    """Attach the previous sample's time and counters within each series (in ``ts`` order)."""
    w = Window.partitionBy(*series).orderBy(ts)
    out = df.withColumn(f"prev_{ts}", F.lag(ts).over(w))
    for c in counters:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out
