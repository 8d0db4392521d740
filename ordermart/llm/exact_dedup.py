"""Exact de-duplication of texts by progressive refinement.

Texts are compared without their ASCII white space. Rows are first grouped by length,
then by a hash of the first characters; only rows whose (length, prefix) occurs more
than once can have a copy, and only their full content is hashed. No text is ever
shuffled: which (length, prefix) pairs repeat travels to the scan as a bitmap of fixed
size. A bit shared by two pairs merely causes one more full hash, never a wrong match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import documents, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 200
BITMAP_BITS = 1 << 25  # 4 MiB when full, whatever the size of the corpus


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the most characters in the original text stays, then the
    one with the smallest id. ``text_sha256`` is the hash of the compared content; it is
    null for rows that the cheaper levels already proved unique, unless ``digest_all``.

    A null text counts as empty. A null id loses against any other id and is never
    ``kept``, except where no row of its group has an id. Rows repeated under one id count
    in ``group_size`` and share one decision. An empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """
    content = without_white_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        F.length(content).alias("length"),
        F.xxhash64(F.substring(content, 1, PREFIX_CHARS)).alias("prefix"),
        content.alias("content"),
    )
    slot = F.pmod(F.xxhash64("length", "prefix"), F.lit(BITMAP_BITS)) + 1
    repeated = rows.groupBy("length", "prefix").count().where("count > 1").select(slot.alias("slot"))
    bitmaps = repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")
    )
    may_repeat = _bit_is_set(F.col("bitmap"), F.bitmap_bit_position(slot))
    digest = F.sha2("content", 256)
    hashed = stored(
        rows.withColumn("bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(bitmaps), "bucket", "left")
        .select(
            "doc_id",
            "n_chars",
            F.when(may_repeat, digest).otherwise(F.concat_ws(":", "length", "prefix")).alias("class"),
            (digest if digest_all else F.when(may_repeat, digest)).alias("text_sha256"),
        )
    )
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id"))
    classes = hashed.groupBy("class").agg(F.count(F.lit(1)).alias("group_size"), best["doc_id"].alias("keep_id"))
    return hashed.join(classes, "class").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that represents its text and a digest of that text."""
    return exact_duplicates(documents(spark, tables_dir), digest_all=True)
