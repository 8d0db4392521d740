"""Removal of passages that earlier documents already contain, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the smallest hash of the
short word groups inside it, so equal windows have equal minimisers, and neighbouring
windows mostly share one. Such neighbours travel together as one packed string to the
bucket of their minimiser, where sorting finds the windows that several documents share.

Before the shuffle every task settles what it can see alone: when one packed string occurs
in several of its documents, only the document with the smallest id asks the bucket, and
the others already know that their windows are repeats. A passage that a third of all
documents share thus costs one request per task, not one per document.

Strings at the edges of such a passage differ from document to document and would still all
meet in one bucket. Windows of minimisers that would fill a bucket therefore travel one by
one, to the bucket of the whole window's hash, where only equal windows meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import chunks, documents, hash_share, utf8_texts

BUCKET_BYTES = 4 << 20  # text per bucket
REQUEST_BYTES = 8 << 20  # text whose repeats a task settles by itself
SAMPLE_BYTES = 100 << 10  # text that a full bucket has in the sample that finds frequent minimisers
GROUP_WORDS = 3  # words per hashed group; single words would make frequent words hot buckets
POSITION_BITS = 24
REQUEST = "bucket int, texts binary, n_bytes long, ids binary, marks binary, starts binary"
HIT = "doc_id long, mark long, first int, end int"
HIT_NAMES = ["doc_id", "mark", "first", "end"]


def _mixed(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive word hashes."""
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        runs = (runs ^ hashes[offset : offset + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs


class Passages:
    """The words of several texts in one buffer, with the start of every window within a text."""

    def __init__(self, texts: Iterable[bytes], window: int) -> None:
        split = [text.split() for text in texts]
        words = [word for sequence in split for word in sequence]
        self.counts = np.array([len(sequence) for sequence in split], np.int64)
        self.joined = b" ".join(words)
        self.hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
        self.offsets = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.fromiter((len(word) + 1 for word in words), np.int64, len(words)), out=self.offsets[1:])
        self.text_of = np.repeat(np.arange(len(split)), self.counts)
        self.first_word = np.cumsum(self.counts) - self.counts
        last = max(len(words) - window + 1, 0)
        self.windows = np.flatnonzero(self.text_of[:last] == self.text_of[window - 1 :][:last])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The words from each start to each end, joined by single spaces."""
        joined = self.joined
        return [joined[a:b] for a, b in zip(self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist(), strict=True)]


def super_kmers(passages: Passages, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and minimiser of every run of windows that share a minimiser."""
    size = min(GROUP_WORDS, window)
    groups = _mixed(passages.hashes, size)
    position = np.arange(len(groups), dtype=np.uint64) & np.uint64((1 << POSITION_BITS) - 1)
    groups = (groups >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | position
    windows = passages.windows
    if not len(windows):
        return windows, windows, windows
    least = groups[: len(groups) - window + size].copy()
    for offset in range(1, window - size + 1):
        np.minimum(least, groups[offset : offset + len(least)], out=least)
    least = least[windows]
    breaks = np.flatnonzero((np.diff(windows) != 1) | (np.diff(least.view(np.int64)) != 0)) + 1
    first = np.concatenate([[0], breaks])
    last = np.concatenate([breaks, [len(windows)]]) - 1
    return windows[first], windows[last] + window, least[first] >> np.uint64(POSITION_BITS)


def one_by_one(
    passages: Passages, window: int, strings: tuple[np.ndarray, np.ndarray, np.ndarray], frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Super-k-mers with those of ``frequent`` minimisers cut into windows, each with its own hash."""
    first, end, minimiser = strings
    cut = np.isin(minimiser, frequent)
    if not cut.any():
        return strings
    count = (end - first - window + 1)[cut]
    single = np.repeat(first[cut], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    own = _mixed(passages.hashes, window)[single] >> np.uint64(POSITION_BITS)
    return np.append(first[~cut], single), np.append(end[~cut], single + window), np.append(minimiser[~cut], own)


def frequent_minimisers(docs: DataFrame, window: int, bucket_bytes: int) -> np.ndarray:
    """Minimisers whose super-k-mers would fill a bucket by themselves, judged by a sample.
    The sample only decides where windows meet, never which of them are repeats."""
    share = min(1.0, SAMPLE_BYTES / bucket_bytes)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, max_bytes=REQUEST_BYTES):
            passages = Passages(utf8_texts(batch), window)
            first, end, minimiser = super_kmers(passages, window)
            kinds, at = np.unique(minimiser, return_inverse=True)
            size = np.bincount(at, passages.offsets[end] - passages.offsets[first], len(kinds)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(kinds.astype(np.int64)), pa.array(size)], ["minimiser", "size"])

    sample = docs.where(hash_share(F.struct("doc_id", "mark")) < share).select("text")
    sizes = sample.mapInArrow(measured, "minimiser long, size long").groupBy("minimiser").agg(F.sum("size").alias("size"))
    return np.array([row["minimiser"] for row in sizes.where(F.col("size") >= share * bucket_bytes).collect()], np.uint64)


def _hits(ids: np.ndarray, marks: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(marks, pa.int64()), pa.array(first, pa.int32()), pa.array(end, pa.int32())], HIT_NAMES
    )


def _packed(array: np.ndarray, dtype: str) -> bytes:
    return pa.compress(array.astype(dtype).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, dtype: str, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(dtype).itemsize, codec="zstd", asbytes=True), dtype)


def _requests(batches: Iterator[pa.RecordBatch], window: int, buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack super-k-mers by bucket. Bucket -1 carries repeats that are already settled."""
    for batch in chunks(batches, max_bytes=REQUEST_BYTES):
        batch = batch.take(pa.compute.sort_indices(batch.column("doc_id")))
        ids, marks = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy()
        passages = Passages(utf8_texts(batch), window)
        first, end, minimiser = one_by_one(passages, window, super_kmers(passages, window), frequent)
        row = passages.text_of[first]
        texts = passages.slices(first, end)
        owner: dict[bytes, int] = {}
        smallest = np.fromiter((owner.setdefault(text, doc) for text, doc in zip(texts, ids[row].tolist(), strict=True)), np.int64, len(texts))
        settled = smallest < ids[row]
        first, end = first - passages.first_word[row], end - passages.first_word[row]
        bucket = np.where(settled, -1, (minimiser % np.uint64(buckets)).astype(np.int64))
        order = np.argsort(bucket, kind="stable")
        bounds = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = []
        for part in np.split(order, bounds) if len(order) else []:
            to, doc = int(bucket[part[0]]), row[part]
            packed = b"\n".join([texts[i] for i in part.tolist()]) if to >= 0 else _packed(end[part], "<i4")
            body = pa.compress(packed, codec="zstd", asbytes=True) if to >= 0 else packed
            rows.append((to, body, len(packed) if to >= 0 else len(part), _packed(ids[doc], "<i8"), _packed(marks[doc], "<i8"), _packed(first[part], "<i4")))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "texts", "n_bytes", "ids", "marks", "starts"])


def _shared_windows(requests: list[dict], window: int) -> pa.RecordBatch:
    """Windows of one bucket that also start in a document with a smaller id."""
    texts, ids, marks, starts = [], [], [], []
    for request in requests:
        some = pa.decompress(request["texts"], request["n_bytes"], codec="zstd", asbytes=True).split(b"\n")
        texts += some
        for found, name, dtype in ((ids, "ids", "<i8"), (marks, "marks", "<i8"), (starts, "starts", "<i4")):
            found.append(_unpacked(request[name], dtype, len(some)))
    ids, marks, starts = np.concatenate(ids), np.concatenate(marks), np.concatenate(starts)
    passages = Passages(texts, window)
    at = passages.windows
    row = passages.text_of[at]
    key = _mixed(passages.hashes, window)[at]
    order = np.lexsort((ids[row], key))
    same = key[order][1:] == key[order][:-1]
    run = np.concatenate([[0], np.cumsum(~same)])
    doc = ids[row[order]]
    head = np.concatenate([[True], ~same])
    repeats = np.flatnonzero(doc > doc[head][run]) if len(order) else order
    # Equal hashes only nominate windows; equal words decide.
    nominated = order[np.isin(run, np.unique(run[repeats]))] if len(repeats) else repeats
    nominated = nominated[np.argsort(ids[row[nominated]], kind="stable")]
    smallest: dict[bytes, int] = {}
    words = passages.slices(at[nominated], at[nominated] + window)
    docs = ids[row[nominated]]
    least = np.fromiter((smallest.setdefault(text, d) for text, d in zip(words, docs.tolist(), strict=True)), np.int64, len(words))
    hit = np.sort(nominated[least < docs])
    source = row[hit]
    position = at[hit] - passages.first_word[source] + starts[source]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(source) != 0) | (np.diff(position) != 1)])) if len(hit) else hit
    ends = np.concatenate([begins[1:], [len(hit)]]) - 1 if len(hit) else hit
    return _hits(ids[source[begins]], marks[source[begins]], position[begins], position[ends] + window)


def packed_requests(docs: DataFrame, window: int, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """The super-k-mers of ``docs``, packed by bucket, and the number of buckets."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = math.ceil(total / bucket_bytes) or 1
    frequent = frequent_minimisers(docs, window, bucket_bytes) if buckets > 1 else np.zeros(0, np.uint64)
    return docs.mapInArrow(lambda batches: _requests(batches, window, buckets, frequent), REQUEST), buckets


def repeated_spans(docs: DataFrame, window: int, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Word spans (``doc_id``, ``mark``, ``first``, ``end``) of ``docs`` (``doc_id``, ``mark``,
    ``text``) covered by windows that also start in a document with a smaller id."""
    requests, buckets = packed_requests(docs, window, bucket_bytes)

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = (request for batch in batches for one in range(batch.num_rows) for request in batch.slice(one, 1).to_pylist())
        for bucket, group in groupby(received, key=lambda request: request["bucket"]):
            if bucket >= 0:
                yield _shared_windows(list(group), window)
                continue
            for known in group:
                count = known["n_bytes"]
                yield _hits(*(_unpacked(known[name], dtype, count) for name, dtype in (("ids", "<i8"), ("marks", "<i8"), ("starts", "<i4"), ("texts", "<i4"))))

    # Settled repeats need no meeting place, so they spread over all partitions.
    place = F.when(F.col("bucket") >= 0, F.col("bucket")).otherwise(F.pmod(F.xxhash64("ids"), F.lit(buckets)).cast("int"))
    dealt = requests.repartition(buckets, place).sortWithinPartitions("bucket")
    return dealt.mapInArrow(answers, HIT)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """One row per input row: ``doc_id``, ``text``, ``n_words``, ``n_removed``.

    Words are separated by ASCII white space. Every word covered by a window of ``window``
    words that also starts in a document with a smaller id is removed; windows are judged on
    the input texts. The remaining words are joined by single spaces.

    A null text has no words and gives an empty one. Rows without an id keep all words and
    never count as earlier documents. Rows repeated under one id do not remove each other's
    words. An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "mark", F.xxhash64("text")
    )
    spans = (
        repeated_spans(rows.where("doc_id is not null").select("doc_id", "mark", "text"), window)
        .groupBy("doc_id", "mark")
        .agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            kept, n_words, n_removed = [], [], []
            for text, found in zip(utf8_texts(batch), batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                n_words.append(len(words))
                if found:
                    gone = bytearray(len(words))
                    for span in found:
                        gone[span["first"] : span["end"]] = b"\1" * (span["end"] - span["first"])
                    words = [word for word, drop in zip(words, gone, strict=True) if not drop]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            arrays = [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text", "n_words", "n_removed"])

    found = rows.join(spans, ["doc_id", "mark"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def passage_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier documents, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
