"""What happened in the hours up to each of many moments.

Joining every moment with every event before it takes their product where one key has many of both. Here
each key's events come in order of time, one enters the count when it happens and leaves it when it is too
old, and a moment takes the count as it stands."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsanalytics.session import ship_package

# In this order at equal times: an event counts at its own time and at the very end of its hours.
ENTERS, ASKS, LEAVES = 0, 1, 2


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers to the ``ASKS`` rows among (key, day, at, kind, source) rows sorted by the first four."""
    group, events, by_source, ranked = None, 0, {}, []
    for batch in batches:
        answers = []
        for key, day, at, kind, source in zip(*(column.to_pylist() for column in batch.columns)):
            if (key, day) != group:
                group, events, by_source, ranked = (key, day), 0, {}, []
            if kind == ASKS:
                while ranked and by_source.get(ranked[0][1]) != -ranked[0][0]:  # a count that has changed since
                    heapq.heappop(ranked)
                answers.append((key, at, events, len(by_source), ranked[0][1] if ranked else None))
                continue
            step = 1 if kind == ENTERS else -1
            events += step
            if source is None:
                continue
            count = by_source.pop(source, 0) + step
            if count:
                by_source[source] = count
                heapq.heappush(ranked, (-count, source))
            if len(ranked) > 2 * len(by_source) + 1000:
                ranked = [(-n, s) for s, n in by_source.items()]
                heapq.heapify(ranked)
        columns = list(zip(*answers)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["key", "at", "events", "sources", "top_source"])


def counts_before(moments: DataFrame, events: DataFrame, key: str, hours: int) -> DataFrame:
    """For each of ``moments`` (key, at) the ``events`` (key, at, source) of its key in the ``hours`` up to it, both
    ends included: (key, at, events, sources, top_source), with the number of different sources and the source
    of most events, the least in code point order on a tie. Null sources count as events only.

    Moments without events stay, with 0. Tasks hold the sources of one key and day, not its events."""
    ship_package(moments.sparkSession)
    end = F.col("at") + F.expr(f"INTERVAL {hours} HOURS")

    def row(day, at, kind):
        return F.struct(day.alias("day"), F.unix_micros(at).alias("at"), F.lit(kind).alias("kind"))

    enters = F.transform(F.sequence(F.to_date("at"), F.to_date(end)), lambda day: row(day, F.col("at"), ENTERS))
    changes = events.filter(F.col(key).isNotNull() & F.col("at").isNotNull()).select(
        F.col(key).alias("key"), F.explode(F.concat(enters, F.array(row(F.to_date(end), end, LEAVES)))).alias("r"), "source")
    asked = moments.select(F.col(key).alias("key"), row(F.to_date("at"), F.col("at"), ASKS).alias("r"), F.lit(None).cast("string").alias("source"))
    rows = changes.unionByName(asked).select("key", "r.*", "source")
    return rows.repartition("key", "day").sortWithinPartitions("key", "day", "at", "kind").mapInArrow(
        _counted, "key string, at long, events long, sources long, top_source string").select(
        F.col("key").alias(key), F.timestamp_micros("at").alias("at"), "events", "sources", "top_source")
