"""Live monthly sales trend over staging loads as they arrive.

A streaming aggregation keeps per-month sales and profit sums in the checkpointed
state, with no watermark: lines of an old month update that month whenever they
arrive. The state holds one row per calendar month, so complete output mode is
cheap; every batch replaces the small result table with the current sums and
their exact margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


from ordermart.functions.money import exact_ratio
from ordermart.schemas import MONEY_SUM_TYPE, STAGING_SCHEMA


def read_staging_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STAGING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def monthly_sums(stream: DataFrame) -> DataFrame:
    return stream.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("sales").cast(MONEY_SUM_TYPE).alias("total_sales"), F.sum("profit").cast(MONEY_SUM_TYPE).alias("total_profit")
    )


def _write_result(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("month", "total_sales", "total_profit", exact_ratio(F.col("total_profit"), F.col("total_sales")).alias("profit_margin"))
        out.write.mode("overwrite").parquet(result_dir)  # the stream's own folder, also after a failed write

    return write


def start_monthly_kpi(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    sums = monthly_sums(read_staging_stream(spark, landing_dir, files_per_batch))
    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(_write_result(result_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_kpi_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).orderBy("month")
