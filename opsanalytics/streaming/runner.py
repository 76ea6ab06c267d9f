"""Running file-stream jobs to completion, and windowed reports that are appended once.

A windowed job stages the partial counts of each micro-batch by the day of their windows. Once the
latest event is a set delay past a window's end, the window closes: its partials are summed and
appended to the report, and never revised. Rows that come later still are stored apart. Everything
a batch writes lies under the batch's number, so a batch that runs again after a failure replaces its
own rows, and a batch reads only the days whose windows it closes.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsanalytics.session import prepare
from opsanalytics.tables import table_path

# State of windowed counts, dedup and keyed counters grows with the number of keys. RocksDB
# keeps it off the executor heap, and changelog checkpointing uploads only each batch's
# changes instead of a full snapshot per batch. A checkpoint keeps the provider it started with.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prepare_streams(spark: SparkSession) -> SparkSession:
    """Session settings for stream jobs; a setting the cluster configuration names wins."""
    prepare(spark)
    cluster = spark.sparkContext.getConf()
    for key, value in STREAM_SETTINGS.items():
        if not cluster.contains(key):
            spark.conf.set(key, value)
    return spark


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: a ``name.parquet`` folder of files, or the single
    ``name.parquet`` file inside ``folder``."""
    prepare_streams(spark)
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def run_available_now(writer_factory) -> None:
    """Start a query that processes everything available, and wait for it to stop."""
    query = writer_factory().trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _micros(spark: SparkSession, path: str) -> int | None:
    return spark.read.parquet(path).first()[0] if _is_dir(spark, path) else None


def windowed_report(stream: DataFrame, state_dir: str, partial: Callable[[DataFrame], DataFrame],
                    final: Callable[[DataFrame], DataFrame], length: str, delay: str, close: bool) -> DataFrame:
    """Drain ``stream`` and return every window reported so far, by this run and earlier ones.

    ``partial`` reduces a batch to rows with the window's ``start`` and ``last``, the latest event time in
    the row; ``final`` turns all partial rows of closed windows into report rows. A window closes when an
    event ``delay`` past its end has come. With ``close`` the input is complete: all windows close, and
    whatever arrives in later runs is late. :func:`late_rows` reads the late rows."""
    spark = stream.sparkSession
    staged, reported, late, closed = (os.path.join(state_dir, n) for n in ("partials", "report", "late", "closed"))
    end = F.unix_micros(F.expr(f"start + INTERVAL {length}"))

    def report(after: int | None, until: int | None, name: str) -> None:
        """Append the windows that end after ``after``, up to ``until``."""
        paths = [staged]
        if after is not None and until is not None:
            days = spark.range(1).select(F.explode(F.expr(
                f"sequence(to_date(timestamp_micros({after}) - INTERVAL {length}), to_date(timestamp_micros({until})))"))).collect()
            paths = [os.path.join(staged, f"day={d[0]}") for d in days]
        paths = [p for p in paths if _is_dir(spark, p)]
        if paths:
            rows = spark.read.option("basePath", staged).parquet(*paths).drop("day", "batch")
            rows = rows.filter((end > after) if after is not None else F.lit(True)).filter(
                (end <= until) if until is not None else F.lit(True))
            final(rows).write.mode("overwrite").parquet(os.path.join(reported, f"batch={name}"))

    def stage(batch: DataFrame, number: int) -> None:
        before = _micros(spark, os.path.join(state_dir, "horizon", f"batch={number - 1}"))
        complete = _is_dir(spark, closed)
        done = F.lit(complete) | (F.lit(False) if before is None else end <= before)
        rows = partial(batch).withColumn("day", F.to_date("start")).withColumn("batch", F.lit(number)).persist()
        rows.filter(done).drop("day", "batch").write.mode("overwrite").parquet(os.path.join(late, f"batch={number}"))
        rows.filter(~done).hint("rebalance", "day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(staged)
        horizon = rows.agg(F.unix_micros(F.max("last") - F.expr(f"INTERVAL {delay}"))).first()[0]
        rows.unpersist()
        horizon = max((h for h in (before, horizon) if h is not None), default=None)
        if horizon is not None:
            if horizon != before and not complete:
                report(before, horizon, str(number))
            spark.range(1).select(F.lit(horizon)).write.mode("overwrite").parquet(
                os.path.join(state_dir, "horizon", f"batch={number}"))

    run_available_now(lambda: stream.writeStream.foreachBatch(stage).option(
        "checkpointLocation", os.path.join(state_dir, "checkpoint")))
    if close and not _is_dir(spark, closed):
        horizons = os.path.join(state_dir, "horizon")
        last = spark.read.parquet(horizons).agg(F.max("batch")).first()[0] if _is_dir(spark, horizons) else -1
        report(_micros(spark, os.path.join(horizons, f"batch={last}")), None, "closed")
        spark.range(1).write.mode("overwrite").parquet(closed)
    empty = final(partial(spark.createDataFrame([], stream.schema)))
    if not _is_dir(spark, reported):
        return empty
    return spark.read.schema(empty.schema).option("recursiveFileLookup", True).parquet(reported)


def late_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Partial rows of windows that had been reported before they came."""
    return spark.read.option("recursiveFileLookup", True).parquet(os.path.join(state_dir, "late"))
