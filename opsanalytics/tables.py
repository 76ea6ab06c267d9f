"""Reading the operational tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opsanalytics.schemas import TABLES
from opsanalytics.session import prepare


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a ``name.parquet`` file or folder)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections push down to Parquet."""
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def scan_time_range(spark: SparkSession, path: str, ts: str, as_of, lookback_days: float,
                    date_column: str | None = "event_date") -> DataFrame:
    """Rows of a table with ``as_of - lookback < ts <= as_of``.

    For tables partitioned by a date column the same window is also stated on that
    column, so whole partitions outside it are never listed or read.
    """
    import datetime as dt

    from opsanalytics.functions.timecols import within_lookback

    prepare(spark)
    end = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return within_lookback(spark.read.parquet(path), ts, end, lookback_days, date_column)
