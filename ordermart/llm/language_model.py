"""Language-model scoring with a hashed maximum-entropy model.

A token's probability is that of its class, given the words before it, times its share
within the class. The class is predicted by a softmax over hashed features of the context:
the previous word, the one before, both together, and a pair that skips a word. Frequent
words have classes of their own, others share classes of similar frequency, and all words
outside the vocabulary share one. Contexts know every word, in the vocabulary or not.

Word counts cover the whole training corpus. The model is trained where its contexts meet:
tokens are dealt to buckets by the word before them, and each bucket learns the weights of
its own contexts from all their tokens and then scores them. The number of buckets, and with
it that of weights, grows with the corpus, while a task only ever holds those of one bucket.
After a word too frequent for one bucket, more words of the context decide. Counts of rare
words meet the texts in a join, so no vocabulary is ever held in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.batches import chunks, documents, shared_dir, utf8_texts
from ordermart.sources.warehouse import materialize

END = b"\n"  # closes every text; no word can contain it
CONTEXT = 3
KINDS = 4  # kinds of context features, each with slots of its own
SLOT_BITS = 16
CLASSES = 64
OWN_CLASS = 40  # this many of the most frequent tokens are classes of their own
MAX_VOCABULARY = 200_000
BLOCK_TOKENS = 16384
CACHED_TOKENS = 1024  # of these, the chances of all classes fit a processor's cache
SMALL_GROUP = 12  # tokens of a block that share a feature
BUCKET_BYTES = 6 << 20  # text per bucket
DEAL_BYTES = 4 << 20  # text whose tokens a task deals out at once
LEARNS = 128  # marks the class of a token that the model learns from
RATE = 0.7
CAUTION = 1e-3  # the larger, the less a context's first tokens change its weights
UNIT = 1e-6  # log probabilities are added up as whole numbers of this size, so their order never matters
PART_BITS, TEXT_BITS = 18, 22  # of a row's number: its piece within the task, its place within the piece
DEALT = pa.schema(
    {
        "bucket": pa.int32(),
        "part": pa.int64(),
        "n": pa.int32(),
        "tokens": pa.binary(),
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_rare": pa.int64(),
        "count_logs": pa.float64(),
        "share_logs": pa.float64(),
        "rare": pa.string(),
    }
)


@dataclass
class Vocabulary:
    """The most frequent tokens with their counts, and the totals of all training tokens."""

    number: dict[bytes, int]
    counts: np.ndarray
    n_tokens: int
    n_distinct: int

    def __post_init__(self) -> None:
        counts = np.append(self.counts, max(self.n_tokens - self.counts.sum(), 1)).astype(float)
        own = min(OWN_CLASS, len(self.counts))
        mass = np.cumsum(counts[own:-1]) / max(counts[own:-1].sum(), 1)
        self.classes = np.concatenate([np.arange(own), own + np.minimum(mass * (CLASSES - own - 1), CLASSES - own - 2), [CLASSES - 1]]).astype(np.int64)
        totals = np.bincount(self.classes, counts, CLASSES)
        self.class_bias = np.log((totals + 1) / (totals.sum() + CLASSES)).astype(np.float32)
        #: log10 of each token's share of its class; words outside the vocabulary get theirs from the join.
        self.share = np.log10(counts / totals[self.classes])
        self.share[-1] = 0
        #: No token occurs more often than this.
        self.at_most = np.append(self.counts, self.counts[-1:].sum())


class TokenStream:
    """The tokens of several texts, each opened by context marks and closed by an end."""

    def __init__(self, texts: list[bytes], vocabulary: Vocabulary) -> None:
        self.words: list[bytes] = []
        opening = [END] * CONTEXT
        lengths = []
        for text in texts:
            split = text.lower().split()
            self.words += opening
            self.words += split
            self.words.append(END)
            lengths.append(len(split) + 1)
        outside = len(vocabulary.counts)
        number = vocabulary.number.get
        self.ids = np.fromiter((number(word, outside) for word in self.words), np.int64, len(self.words))
        self.hashes = np.fromiter(map(crc32, self.words), np.uint64, len(self.words))
        self.lengths = np.array(lengths, np.int64)
        firsts = np.cumsum(self.lengths + CONTEXT) - self.lengths
        self.text_of = np.repeat(np.arange(len(texts)), self.lengths)
        self.at = np.arange(len(self.text_of)) + np.repeat(firsts - (np.cumsum(self.lengths) - self.lengths), self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per token within each text."""
        return np.bincount(self.text_of, values, len(self.lengths))

    def contexts(self) -> np.ndarray:
        """Short hashes of the words before every token, the nearest first."""
        return np.stack([_hashed(self.hashes[self.at - back], SLOT_BITS) for back in range(1, CONTEXT + 1)]).astype(np.uint16)

    def meeting_places(self, at_most: np.ndarray, limit: float, salts: np.ndarray) -> np.ndarray:
        """A 32-bit hash of every token's context, of as few words as keep the tokens that
        share it below ``limit``. Where three frequent words don't, the texts' ``salts`` do."""
        place, count = np.zeros(len(self.at), np.uint64), np.full(len(self.at), np.inf)
        for back in range(1, CONTEXT + 1):
            place = np.where(count > limit, _hashed(place << np.uint64(32) | self.hashes[self.at - back], 32, back), place)
            count = np.minimum(count, at_most[self.ids[self.at - back]])
        ways = np.maximum(np.ceil(count / limit), 1).astype(np.uint64)
        return np.where(ways > 1, _hashed(place << np.uint64(32) | salts[self.text_of] % ways, 32), place)


def _hashed(keys: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - bits)


def context_features(contexts: np.ndarray) -> np.ndarray:
    """The slots of every token's context features, one row per kind."""
    one, two, three = contexts.astype(np.uint64)
    pairs = [_hashed(one << np.uint64(32) | other, SLOT_BITS, seed) for seed, other in enumerate((two, three))]
    return np.stack([one, two, *pairs]).astype(np.uint16)


def class_odds(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token the odds of all classes, and their sum."""
    odds, ones = np.empty((features.shape[1], CLASSES), np.float32), np.ones(CLASSES, np.float32)
    sums = np.empty((len(odds), 1), np.float32)
    for begin in range(0, len(odds), CACHED_TOKENS):
        part = slice(begin, begin + CACHED_TOKENS)
        logits = odds[part]
        np.add(weights[0].take(features[0, part], axis=0), bias, out=logits)
        for own, row in zip(weights[1:], features[1:, part], strict=True):
            logits += own.take(row, axis=0)
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        sums[part, 0] = logits @ ones
    return odds, sums


def _group_sums(rows: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``rows``, taken in ``order``, over the groups that begin at ``starts``.

    Most groups are small: their first rows are added at once, then their second ones, and so
    on. Each large group is one product with a vector of ones.
    """
    sizes = np.diff(starts, append=len(order))
    sums = rows.take(order[starts], axis=0)
    small = np.where(sizes <= SMALL_GROUP, sizes, 0)
    for place in range(1, SMALL_GROUP):
        longer = np.flatnonzero(small > place)
        sums[longer] += rows.take(order[starts[longer] + place], axis=0)
    for group in np.flatnonzero(sizes > SMALL_GROUP).tolist():
        members = order[starts[group] : starts[group] + sizes[group]]
        sums[group] = np.ones(len(members), rows.dtype) @ rows.take(members, axis=0)
    return sums


def _follow_gradient(weights: np.ndarray, squares: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """One update of the weights, in place, from a block of tokens."""
    error, sums = class_odds(weights, bias, features)
    error /= sums
    error[np.arange(len(classes)), classes] -= 1
    for own, square, row in zip(weights, squares, features, strict=True):
        order = np.argsort(row, kind="stable")  # a radix sort for 16 bits
        ordered = row[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        slope = _group_sums(error, order, starts)
        touched = ordered[starts]
        square[touched] += np.einsum("ij,ij->i", slope, slope)
        slope *= (RATE / np.sqrt(square[touched]))[:, None]
        own[touched] -= slope


def _packed(*arrays: np.ndarray) -> bytes:
    return pa.compress(b"".join(array.tobytes() for array in arrays), codec="zstd", asbytes=True)


def learn_and_score(features: np.ndarray, classes: np.ndarray, learns: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Train weights on the tokens that ``learns`` marks; return every token's log10 class probability."""
    weights = np.zeros((KINDS, 1 << SLOT_BITS, CLASSES), np.float32)
    squares = np.full((KINDS, 1 << SLOT_BITS), CAUTION, np.float32)
    order = np.random.default_rng(0).permutation(np.flatnonzero(learns))
    for begin in range(0, len(order), BLOCK_TOKENS):
        block = order[begin : begin + BLOCK_TOKENS]
        _follow_gradient(weights, squares, bias, features[:, block], classes[block])
    chances = np.empty(len(classes))
    for begin in range(0, len(classes), BLOCK_TOKENS):
        block = slice(begin, begin + BLOCK_TOKENS)
        odds, sums = class_odds(weights, bias, features[:, block])
        chances[block] = np.log10(odds[np.arange(len(odds)), classes[block]] / sums[:, 0] + 1e-30)
    return chances


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``n`` over all texts; every text also counts one end."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            count: Counter[bytes] = Counter()
            for text in utf8_texts(batch):
                count.update(text.lower().split())
            count[END] += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, size: int = MAX_VOCABULARY) -> Vocabulary:
    """The most frequent words, at most ``size``, with words of similar counts in or out together."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    # Counts in a fixed number of steps say how frequent a word must be for at most ``size`` to qualify.
    step = F.floor(8 * F.log2("n")).alias("step")
    least, room = 0, size
    for row in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            least = row["step"] + 1
            break
    frequent = sorted(counts.where(step >= least).collect(), key=lambda row: (-row["n"], row["word"]))
    number = {bytes(row["word"]): at for at, row in enumerate(frequent)}
    return Vocabulary(number, np.array([row["n"] for row in frequent], np.int64), total["n"], total["distinct"])


def _deal(batches: Iterator[pa.RecordBatch], known: Vocabulary, buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack tokens by bucket. Bucket -1 carries one row per text with all that needs no context."""
    count_logs = np.append(np.log10(known.counts + 1.0), 0)
    limit = max(known.n_tokens / buckets / 4, 1)
    for number, batch in enumerate(chunks(batches, max_bytes=DEAL_BYTES)):
        part = TaskContext.get().partitionId() << PART_BITS | number
        texts = utf8_texts(batch)
        stream = TokenStream(texts, known)
        ids = stream.ids[stream.at]
        rare = ids == len(known.counts)
        n_rare = stream.sums(rare).astype(np.int64)
        words = iter([stream.words[at] for at in stream.at[rare].tolist()])
        yield _rows(
            bucket=np.full(len(texts), -1),
            row=(part << TEXT_BITS) + np.arange(len(texts)),
            doc_id=batch.column("doc_id"),
            n_tokens=stream.lengths,
            n_rare=n_rare,
            count_logs=stream.sums(count_logs[ids]),
            share_logs=stream.sums(known.share[ids]),
            rare=pa.array([b" ".join(islice(words, n)) if n else None for n in n_rare.tolist()], pa.binary()).cast(pa.string()),
        )
        doc_ids = batch.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)
        salts = _hashed(doc_ids ^ np.fromiter(map(crc32, texts), np.uint64, len(texts)), 32)
        places = stream.meeting_places(known.at_most, limit, salts).astype(np.uint32)
        order = np.argsort(places, kind="stable")
        bucket = (places[order].astype(np.uint64) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        learns = batch.column("learn").to_numpy(zero_copy_only=False)[stream.text_of]
        contexts = stream.contexts()[:, order]
        classes = (known.classes[ids] + LEARNS * learns).astype(np.uint8)[order]
        text_of = stream.text_of.astype(np.uint32)[order].view(np.uint8).reshape(-1, 4).T
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(order)]])
        packed = [_packed(contexts[:, a:b], text_of[:, a:b], classes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield _rows(bucket=bucket[bounds[:-1]], part=np.full(len(packed), part), n=np.diff(bounds), tokens=packed)


def _rows(**columns: object) -> pa.RecordBatch:
    """A batch with the given columns and null in all others."""
    size = len(columns["bucket"])
    arrays = [columns[field.name] if field.name in columns else pa.nulls(size, field.type) for field in DEALT]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a, field.type) for a, field in zip(arrays, DEALT, strict=True)], schema=DEALT)


def _score_buckets(batches: Iterator[pa.RecordBatch], bias: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace the packed tokens of every bucket by the sums of their log probabilities per text."""
    texts_first = []

    def requests() -> Iterator[dict]:
        for batch in batches:
            dealt = pc.greater_equal(batch.column("bucket"), 0)
            texts_first.append(batch.filter(pc.invert(dealt)))
            yield from batch.filter(dealt).select(["bucket", "part", "n", "tokens"]).to_pylist()

    for bucket, group in groupby(requests(), key=lambda request: request["bucket"]):
        yield from texts_first
        texts_first.clear()
        group = list(group)
        contexts, text_of, classes = [], [], []
        for request in group:
            n = request["n"]
            data = pa.decompress(request.pop("tokens"), n * (2 * CONTEXT + 5), codec="zstd", asbytes=True)
            contexts.append(np.frombuffer(data, np.uint16, CONTEXT * n).reshape(CONTEXT, n))
            text_of.append(np.frombuffer(data, np.uint8, 4 * n, 2 * CONTEXT * n).reshape(4, n).T.copy().view(np.uint32).ravel())
            classes.append(np.frombuffer(data, np.uint8, n, (2 * CONTEXT + 4) * n))
        marked = np.concatenate(classes)
        chances = learn_and_score(context_features(np.concatenate(contexts, 1)), marked % LEARNS, marked >= LEARNS, bias)
        parts = np.split(np.rint(chances / UNIT), np.cumsum([request["n"] for request in group])[:-1])
        sums = []
        for texts, logs in zip(text_of, parts, strict=True):
            total = np.bincount(texts, logs)
            found = np.flatnonzero(total)
            sums.append((len(found), _packed(found.astype(np.uint32), total[found].astype(np.int64))))
        counts, packed = zip(*sums, strict=True)
        yield _rows(bucket=[bucket] * len(group), part=[request["part"] for request in group], n=counts, tokens=packed)
    yield from texts_first


def _text_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the buckets found for every text."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, n, packed in zip(*(batch.column(name).to_pylist() for name in ("part", "n", "tokens")), strict=True):
            data = pa.decompress(packed, n * 12, codec="zstd", asbytes=True)
            texts, logs = np.frombuffer(data, np.uint32, n), np.frombuffer(data, np.int64, n, 4 * n)
            total = totals.get(part, np.zeros(0, np.int64))
            if n and texts[-1] >= len(total):
                total = np.append(total, np.zeros(int(texts[-1]) + 1 - len(total), np.int64))
            total[texts] += logs
            totals[part] = total
    for part, total in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array((part << TEXT_BITS) + np.arange(len(total))), pa.array(total * UNIT)], ["row", "class_logs"])


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``learn_from`` says, in terms of the id column, which rows are the training corpus.
    ``score`` is the model's log10 probability of the text. ``base_score`` is that of single
    words with add-one smoothing, for comparison; ``n_known`` counts tokens that occur in the
    training corpus, and ``train_tokens`` is its size.

    Words are separated by ASCII white space and compared in lower case (A-Z). Null and empty
    texts consist of their end alone. Null ids and repeated rows are kept, rows equal in id
    and text having equal scores. An empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    folder = shared_dir(docs.sparkSession)  # as Parquet, these tables take far less room than in a checkpoint
    counts = materialize(count_words(rows.where("learn")), f"{folder}/counts")
    vocabulary = build_vocabulary(counts)
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    outside, bias = len(vocabulary.counts), vocabulary.class_bias
    buckets = math.ceil(rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] / BUCKET_BYTES) or 1

    schema = from_arrow_schema(DEALT)
    dealt = rows.mapInArrow(lambda batches: _deal(batches, known.value, buckets), schema)
    # What needs no context needs no meeting place, so it spreads over all partitions.
    place = F.when(F.col("bucket") >= 0, F.col("bucket")).otherwise(F.pmod(F.xxhash64("row"), F.lit(buckets)).cast("int"))
    met = dealt.repartition(buckets, place).sortWithinPartitions("bucket", "part")
    parts = materialize(met.mapInArrow(lambda batches: _score_buckets(batches, bias), schema), f"{folder}/parts")
    class_logs = parts.where("bucket >= 0").select("part", "n", "tokens").repartition("part").mapInArrow(_text_sums, "row long, class_logs double")
    texts = parts.where("bucket < 0")
    rare_logs = (
        texts.select("row", F.explode(F.split("rare", " ").cast("array<binary>")).alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count(F.lit(1)).alias("rare_known"))
    )
    n_rare = vocabulary.n_tokens - int(vocabulary.counts.sum())
    rare_base = math.log10(n_rare + vocabulary.n_distinct - outside + 1)
    base = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    found, rare_known = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    named = texts.select("row", "doc_id", "n_tokens", "n_rare", "count_logs", "share_logs")
    return named.join(class_logs, "row", "left").join(rare_logs, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + rare_known).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("count_logs") + found - F.col("n_tokens") * base).alias("base_score"),
        (F.coalesce("class_logs", F.lit(0.0)) + F.col("share_logs") + found - F.col("n_rare") * rare_base).alias("score"),
    )


def is_held_out(doc_id: Column) -> Column:
    """The seventh of documents that the model never learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def language_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under the model and under single-word counts."""
    held_out = is_held_out(F.col("doc_id"))
    scores = score_texts(documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
