"""Helpers the text jobs share: reading tables, one-time evaluation of an expression, checked
broadcasts and bounded slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsanalytics.session import prepare, state_root
from opsanalytics.tables import table_path

# Bytes of text that one vectorised step works on: keeps a task's arrays within about 200 MB.
SLICE_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of text or vectors, with the schema its files carry."""
    prepare(spark)
    return spark.read.parquet(table_path(folder, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    Pass a small or already cut frame: its rows are counted first."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def drop_ids(docs: DataFrame, ids: DataFrame, key: str, max_rows: int = 1_000_000) -> DataFrame:
    """``docs`` less the rows whose ``key`` is in ``ids`` (null equals null).

    A checked number of ids is broadcast, so texts stay where they lie; more ids are joined
    by a shuffle. Columns of ``docs`` may have any names."""
    gone = checked_broadcast(cut(ids.select(F.col(key).alias("_gone")).distinct()), max_rows)
    return docs.join(gone, docs[key].eqNullSafe(gone["_gone"]), "left_anti")


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive pieces whose ``column`` holds about ``size`` bytes; a longer
    single value is a piece of its own."""
    lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and total + n > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if len(lengths) > start:
        yield batch.slice(start)


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; rows shorter than ``width`` are filled up with zeros."""
    lengths = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def default_tokenizer_dir() -> str:
    """Folder of tokenizer files named by the environment variable ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]
