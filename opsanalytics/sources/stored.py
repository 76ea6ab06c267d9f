"""Stored tables that are appended or replaced so that reruns change nothing."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsanalytics.session import work_dir


def first_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key (nulls equal): the row with the smallest ``order`` tuple, e.g. file position.

    Implemented as an aggregate with partial combination, so a key repeated millions
    of times is reduced on every task before the shuffle.
    """
    payload = [c for c in batch.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    return batch.groupBy(*keys).agg(F.min(packed).alias("_r")).select(*keys, *[F.col(f"_r.{c}") for c in payload])


def null_safe_anti_join(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key (nulls equal) is not in ``stored``."""
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(s[f"_s_{k}"]) for k in keys])
    return batch.join(s, cond, "left_anti")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if the folder holds data: files or partitions that are neither hidden nor markers."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and any(f.getPath().getName()[0] not in "._" for f in fs.listStatus(jvm_path))


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty one with ``schema`` when nothing was stored yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def ingest_dedup(spark: SparkSession, batch: DataFrame, store_path: str, keys: list[str], order: list[str],
                 required: list[str], quarantine_path: str | None = None,
                 partition: tuple[str, F.Column] | None = None) -> DataFrame:
    """Append the rows of ``batch`` whose key is new to the stored table.

    Rows missing a required column go to ``quarantine_path``, each distinct one once. Within the batch the first
    row per key (by ``order``) wins; against the store, the stored row wins. Loading the
    same rows again therefore appends nothing. Returns the rows appended.

    With ``partition`` = (name, expression) the store is partitioned by that expression,
    which must be equal for all copies of a record (for example the date of the event
    time). A load then reads only the store partitions its own rows fall in, so the cost
    of a load follows the load's size, not the store's.
    """
    work_dir(spark, "ingest")
    batch = batch.persist()  # read once for its rejects, its partitions and its rows
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    if quarantine_path is not None:
        rejects = batch.filter(~ok).drop(*order).distinct()
        known = read_stored(spark, quarantine_path, rejects.schema)
        null_safe_anti_join(rejects, known, rejects.columns).checkpoint().write.mode("append").parquet(quarantine_path)
    columns = [c for c in batch.columns if c not in order]
    fresh = first_per_key(batch.filter(ok), keys, order).select(*columns)
    schema = StructType([batch.schema[c] for c in columns])
    match_on = list(keys)
    if partition is not None:
        name, expr = partition
        fresh = fresh.withColumn(name, expr)
        schema = StructType(schema.fields + [fresh.schema[name]])
        # The partition values of one load are few (dates); only they reach the driver.
        values = [r[0] for r in batch.filter(ok).select(expr.alias(name)).distinct().collect()]
        stored = read_stored(spark, store_path, schema)
        wanted = F.col(name).isin([v for v in values if v is not None])
        if None in values:
            wanted = wanted | F.col(name).isNull()
        stored = stored.filter(wanted)
        match_on.append(name)
    else:
        stored = read_stored(spark, store_path, schema)
    new_rows = null_safe_anti_join(fresh, stored, match_on)
    # Materialise the new rows before appending: the store is an input of the anti-join.
    new_rows = new_rows.checkpoint(eager=True)
    writer = new_rows.write.mode("append")
    if partition is not None:
        writer = writer.partitionBy(partition[0])
    writer.parquet(store_path)
    batch.unpersist()
    return new_rows


def replace_table(df: DataFrame, path: str) -> None:
    """Overwrite a table in full. ``path`` must not be read by ``df``."""
    df.write.mode("overwrite").parquet(path)


def update_with_audit(spark: SparkSession, path: str, schema: StructType, partition: str, key: str, changes: dict[str, F.Column],
                      where: F.Column, audit_path: str, run: str) -> DataFrame:
    """Set columns of a stored table where ``where`` holds, and return the audit of this run: one row for
    each changed value, (partition, key, column, old_value, new_value).

    Only partitions with a changed value are written again. ``changes`` maps columns, not the partition's, to
    their new values. Everything is first computed into ``audit_path`` under the name of the run, which must be
    new for each update; a run that failed half-way is finished by calling it again, with nothing lost or
    recorded twice. Rows whose value stays the same are neither changed nor recorded."""
    audit, copy = (os.path.join(audit_path, part, f"run={run}") for part in ("changes", "partitions"))
    table = spark.read.schema(schema).parquet(path)
    if not finished(spark, audit):
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("old_value"), new.cast(
            "string").alias("new_value")) for c, new in changes.items()])).alias("value")
        rows = table.filter(where).select(partition, F.col(key).alias("key"), values).select(partition, "key", "value.*")
        rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).write.mode("overwrite").parquet(audit)
    changed = spark.read.parquet(audit)
    if not finished(spark, copy):
        touched = [r[0] for r in changed.select(partition).distinct().collect()]  # partitions, as few as the table has
        here = F.col(partition).isin([v for v in touched if v is not None]) | (F.col(partition).isNull() & F.lit(None in touched))
        table.filter(here).withColumns({c: F.when(where, new).otherwise(F.col(c)) for c, new in changes.items()}).write.mode(
            "overwrite").parquet(copy)
    spark.read.schema(schema).parquet(copy).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition).parquet(path)
    return changed


def finished(spark: SparkSession, path: str) -> bool:
    """True if a write to the folder has completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
