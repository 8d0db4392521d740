"""Per-file arrival monitor: acceptance of the header and line counts, as files land.

Line counts per file are a streaming aggregation; a file's lines may span several
batches and the counts add up in the checkpointed state. Each batch appends the
files it touched to its own ``batch_id=N`` folder (replaced if the batch is
replayed), and the monitor view keeps each file's latest counts. Processed files
are recorded in the checkpoint, so a restart never counts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


from ordermart.functions.parsing import parse_whole_number
from ordermart.functions.text import clean_text
from ordermart.plans.headers import validate_file_headers
from ordermart.streaming.ingest import read_extract_stream


def file_line_counts(stream: DataFrame) -> DataFrame:
    is_data = parse_whole_number(clean_text(F.col("row_id")), "bigint").isNotNull()
    return stream.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_data).alias("data_lines"))


def _write_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{output_dir}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)  # the batch's own folder, also after a failed write

    return write


def start_file_monitor(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    counts = file_line_counts(read_extract_stream(spark, landing_dir, files_per_batch))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(_write_batch(output_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_monitor_view(spark: SparkSession, output_dir: str, files: DataFrame) -> DataFrame:
    """One row per manifest file with lines: arrival time, header verdict, latest counts."""
    log = spark.read.parquet(output_dir)
    latest = log.groupBy("source_file").agg(F.max_by(F.struct("lines", "data_lines"), F.col("batch_id")).alias("c"))
    verdicts = validate_file_headers(files).select("file_name", "accepted")
    manifest = files.select("file_name", F.col("received_at").cast("timestamp").alias("received_at")).join(verdicts, "file_name")
    joined = manifest.join(latest, manifest["file_name"] == latest["source_file"])
    return joined.select(
        "file_name", "received_at", "accepted", F.col("c.lines").cast("bigint").alias("lines"), F.col("c.data_lines").cast("bigint").alias("data_lines")
    )
