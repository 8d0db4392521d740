"""Near-duplicate detection by SimHash with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``max_distance`` bits have a value half-way
between them. Every distinct fingerprint therefore emits all values within half the
distance, and fingerprints that meet on a value are candidates. On each value all of them
are linked to the one closest to it, which keeps every group connected without listing
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.batches import chunks, documents, stored, utf8_texts
from ordermart.llm.components import connected_components

HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash, as a signed number, of a text's word shingles in lower case (A-Z)."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for begin in range(0, count, BLOCK):
        some = range(begin, min(begin + BLOCK, count))
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[ends[i] : ends[i + size] - 1], HASH_SEED) for i in some), np.uint64, len(some))
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) per row; a text without words gets 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = [fingerprint(text, shingle_words) for text in utf8_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def ball_masks(radius: int) -> list[tuple[int, int]]:
    """(distance, signed XOR mask) of all values within ``radius`` bits."""
    masks = [(k, sum(1 << bit for bit in bits)) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [(k, mask - (1 << 64) if mask >> 63 else mask) for k, mask in masks]


def links_within(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``u``, ``v``) that connect distinct fingerprints exactly as all pairs within
    ``max_distance`` bits would. ``prints`` has one row (``node``, ``fingerprint``) each."""
    ball = F.explode(F.array(*[F.struct(F.lit(k).alias("away"), F.lit(mask).cast("long").alias("mask")) for k, mask in ball_masks((max_distance + 1) // 2)]))
    variants = prints.select("node", "fingerprint", ball.alias("ball")).select(
        F.col("fingerprint").bitwiseXOR(F.col("ball.mask")).alias("variant"), F.col("ball.away").alias("away"), "node", "fingerprint"
    )
    here = Window.partitionBy("variant").orderBy("away", "fingerprint")
    met = variants.select(
        "node", "fingerprint", F.first("node").over(here).alias("centre"), F.first("fingerprint").over(here).alias("centre_print")
    )
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre_print"))) <= max_distance
    return met.where((F.col("node") != F.col("centre")) & near).select(F.col("node").alias("u"), F.col("centre").alias("v")).distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that
    differ in at most ``max_distance`` bits, the row's own included.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows without an
    id share the component of their fingerprint; it is null when no row there has one.
    Repeated rows all appear. An empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(links_within(distinct.where("node is not null"), max_distance))
    rooted = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(rooted, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    return simhash_components(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
