"""Dense surrogate keys 1..N in a given order, computed in parallel.

A global ``row_number()`` would run in a single task, and
``monotonically_increasing_id()`` alone leaves gaps. Instead the rows are
range-partitioned and sorted on the ordering, each row takes its partition number
and its position inside the partition, and a per-partition offset (the row count
of all earlier partitions) is added. The offsets table has one row per partition,
so it is bounded by the partition count and safe to broadcast.

Range bounds are sampled, and rows reach the sampler in an order that can differ
between two evaluations. The numbered rows are therefore stored once before the
offsets are counted: positions and offsets are then read from the same stored rows,
and a lost executor re-reads them instead of renumbering. They go to Parquet in the
caller's scratch folder if there is one, else to a reliable checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.warehouse import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only when none is set anywhere, fall
    back to ``_checkpoints`` under the session's warehouse folder (shared storage)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")


def assign_dense_keys(df: DataFrame, key: str, order_by: list[Column], num_partitions: int | None = None, scratch: str | None = None) -> DataFrame:
    """Add column ``key`` numbering the rows 1..N following ``order_by`` (a total order).

    ``scratch`` is a folder that the caller removes once the result is written elsewhere.
    """
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    numbered = ranged.sortWithinPartitions(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    if scratch:
        stored = materialize(numbered, f"{scratch}/{key}-{uuid.uuid4().hex}")
    else:
        ensure_checkpoint_dir(df.sparkSession)
        stored = numbered.checkpoint(eager=True)
    stored = stored.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    keyed = stored.join(F.broadcast(offsets), "_part", "left")
    return keyed.withColumn(key, (F.col("_off") + F.col("_pos") + 1).cast("bigint")).drop("_mid", "_part", "_pos", "_off")
