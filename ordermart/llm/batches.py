"""Helpers shared by the operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.keys import ensure_checkpoint_dir
from ordermart.sources.warehouse import new_scratch_dir, warehouse_root

CHUNK_BYTES = 2 << 20


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece add up to about ``max_bytes``
    (a single longer text is a piece of its own), which bounds a task's memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(starts, starts[1:], strict=False):
            if end > begin:
                yield batch.slice(begin, end - begin)


def trimmed(cache: dict, limit: int) -> dict:
    """``cache`` itself, or only its older half once it holds over ``limit`` entries. Frequent
    words enter a cache early, so they stay."""
    return cache if len(cache) <= limit else dict(islice(cache.items(), limit // 2))


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(batch.column(column).type) else pa.binary()
    return [text or b"" for text in batch.column(column).cast(kind).to_pylist()]


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder: several readers then
    share one computation, and a lost executor re-reads files instead of repeating it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession) -> str:
    """A new folder of this run that the driver and all executors can reach."""
    return new_scratch_dir(spark, warehouse_root(spark))


def hash_share(column: Column) -> Column:
    """A value in [0, 1) that depends on the column's value alone, to pick repeatable samples."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 30)) / F.lit(float(1 << 30))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
