"""Latest row per key as an aggregate, not a window, and regular series that carry it forward.

``max(struct(order..., payload...))`` is combined partially on every task before
the shuffle, so a key holding a third of all rows still ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str], payload: list[str] | None = None,
                   ) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (later items break ties).

    Give a total order (add tie-breaking columns) when the pick must be deterministic.
    """
    payload = payload if payload is not None else [c for c in df.columns if c not in keys]
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c).alias(c) for c in payload])
    return df.groupBy(*keys).agg(F.max(packed).alias("_pick")).select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def carried_forward(samples: DataFrame, keys: list[str], time: str, values: list[str], every: str = "hour") -> DataFrame:
    """A regular series for each key, from its first ``every`` to its last: (keys, every, sampled_at, values, filled).

    Each hour (or day, ...) takes the latest sample in it. Hours without any repeat the last sample before them
    and are marked ``filled``. Samples are reduced to one for each hour before anything is sorted, so a series
    costs as much as its time span, however often it was sampled."""
    last = samples.filter(F.col(time).isNotNull()).groupBy(*keys, F.date_trunc(every, time).alias(every)).agg(
        F.max(F.struct(F.col(time).alias("sampled_at"), *values)).alias("_s"))
    step = F.expr(f"INTERVAL 1 {every}")
    until = F.coalesce(F.lead(every).over(Window.partitionBy(*keys).orderBy(every)) - step, F.col(every))
    spread = last.withColumn("_until", until).select(
        *keys, "_s", F.col(every).alias("_own"), F.explode(F.sequence(F.col(every), F.col("_until"), step)).alias(every))
    return spread.select(*keys, every, "_s.sampled_at", *[f"_s.{v}" for v in values], (F.col("_own") != F.col(every)).alias("filled"))
