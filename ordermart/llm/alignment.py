"""Alignment of two tokenizers over a corpus, computed once per distinct text.

Texts are shuffled whole, so that equal ones meet and are tokenised and aligned once, with
the number of their copies as a weight. Tokens of the two tokenizers are linked where their
bytes overlap. How many documents link a pair of token ids is counted over the corpus and
brought back to every text: a bounded number of the most frequent pairs travels to the tasks,
all others, each of which is rare, meet the texts in a join. The measures of each text are
then joined to the ids of the documents that have it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm.batches import chunks, documents, stored, trimmed

# Neither tokenizer joins a blank to text before it, so both can encode what lies between
# such blanks on its own.
WORD_GAP = re.compile(r"(?<=\S) ")
CACHED_STRETCHES = 200_000
CACHED_CHARS = 64  # longer stretches hardly ever repeat
BLOCK_STRETCHES = 1 << 16
PENDING_PAIRS = 1 << 21  # a task adds up its pairs once it holds this many
FREQUENT_PAIRS = 1 << 19  # this many pair counts at most travel to every task
COMMON_TEXTS = 1000  # at most this many texts are each held by more than a thousandth of the documents
ALIGNED = "digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary"
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def byte_level_values() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands: printable Latin-1
    characters for themselves, and those from U+0100 on for the other bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


def stretches(text: str) -> list[str]:
    """``text`` cut at the blanks that follow a word, without those blanks."""
    parts = WORD_GAP.split(text)
    if len(parts) > 1 and not parts[-1]:
        parts[-2:] = [parts[-2] + " "]
    return parts


class Aligner:
    """Tokenises texts, each with a blank before it, in two ways and links the tokens."""

    def __init__(self, byte_level_json: str, piece_model: bytes, block_stretches: int = BLOCK_STRETCHES) -> None:
        self.byte_level = Tokenizer.from_str(byte_level_json)
        self.byte_level.encode_special_tokens = True
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.block_stretches = block_stretches
        values = byte_level_values()
        names = {number: token for token, number in self.byte_level.get_vocab().items()}
        self.a_bytes = [bytes(values[char] for char in names.get(number, "")) for number in range(max(names) + 1)]
        self.b_bytes = [self._piece_bytes(number) for number in range(self.pieces.vocab_size())]
        self.a_sizes = np.array([len(token) for token in self.a_bytes])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        decimals = [str(number).encode() for number in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.digits = np.array([len(decimal) for decimal in decimals])
        width = int(self.digits.max())
        self.decimals = np.frombuffer(b"".join(decimal.ljust(width + 1) for decimal in decimals), np.uint8).reshape(-1, width + 1)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def _encoded(self, new: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """The packed ids of each stretch, or None where a tokenizer does not keep its bytes."""
        firsts = self.byte_level.encode_batch_fast([" " + stretch for stretch in new], add_special_tokens=False)
        for stretch, first, b in zip(new, firsts, self.pieces.encode(new, num_threads=1), strict=True):
            a, whole = first.ids, b" " + stretch.encode()
            same = whole == b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b])
            yield (array("I", a).tobytes(), array("I", b).tobytes()) if same else None

    def tokens(self, texts: list[str]) -> Iterator[list[tuple[bytes, bytes]]]:
        """The encoded stretches of each text; none where a tokenizer does not keep the text."""
        split = [stretches(text) if text else [] for text in texts]
        known = self.known = trimmed(self.known, CACHED_STRETCHES)
        new = [stretch for stretch in set().union(*split) if stretch not in known]
        found = dict(zip(new, self._encoded(new), strict=True))
        known.update((stretch, ids) for stretch, ids in found.items() if len(stretch) <= CACHED_CHARS)
        for parts in split:
            encoded = [known[part] if part in known else found[part] for part in parts]
            yield [] if None in encoded else encoded

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int, bytes]:
        """Codes of all linked id pairs, the number of groups, and the groups as text.

        Between two neighbouring token ends lies exactly one token of either kind, and no two
        such places share both, so every place is one link.
        """
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.union1d(a_ends, b_ends)
        codes = a[np.searchsorted(a_ends, ends)].astype(np.int64) * len(self.b_bytes) + b[np.searchsorted(b_ends, ends)]
        a_closes = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_closes = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        side = np.concatenate([2 * (np.cumsum(a_closes) - a_closes), 2 * (np.cumsum(b_closes) - b_closes) + 1])
        order = np.argsort(side, kind="stable")
        ids, side = np.concatenate([a, b])[order], side[order]
        last = np.append(side[1:] != side[:-1], True)
        written = self.decimals[ids]
        written[np.arange(len(ids)), self.digits[ids]] = np.where(last, np.where(side % 2, ord(";"), ord("|")), ord(","))
        text = written[np.arange(written.shape[1]) <= self.digits[ids][:, None]].tobytes()
        return codes, int(a_closes.sum()), text[:-1]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, bytes, bytes]]:
        """Per text the numbers of tokens, groups and links, the groups, and its packed pairs."""
        for encoded in self.tokens(texts):
            n_a = n_b = n_groups = 0
            codes, groups = [np.zeros(0, np.int64)], []
            for begin in range(0, len(encoded), self.block_stretches):
                block = encoded[begin : begin + self.block_stretches]
                a, b = (np.frombuffer(b"".join(ids), np.uint32) for ids in zip(*block, strict=True))
                linked, closed, text = self.links(a, b)
                codes.append(linked)
                groups.append(text)
                n_a, n_b, n_groups = n_a + len(a), n_b + len(b), n_groups + closed
            linked = np.concatenate(codes)
            yield n_a, n_b, n_groups, len(linked), b";".join(groups), pack_pairs(*np.unique(linked, return_counts=True))


def pack_pairs(codes: np.ndarray, links: np.ndarray) -> bytes:
    """Ascending pair codes and how often a text links each, compressed."""
    columns = np.stack([np.diff(codes, prepend=0), links])
    return len(codes).to_bytes(8, "little") + pa.compress(columns.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack_pairs(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = int.from_bytes(packed[:8], "little")
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = pa.decompress(packed[8:], 16 * size, codec="zstd", asbytes=True)
    steps, links = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).reshape(2, size)
    return np.cumsum(steps), links


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Aligner(byte_level_json, piece_model)


def align_texts(texts: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align each row's ``text``; ``digest`` and ``copies`` are passed on.

    ``groups`` lists the ids between common token ends, as in ``a1,a2|b1;a3|b2,b3``. ``pairs``
    packs the linked id pairs (:func:`unpack_pairs`); a pair's code is its first id times the
    size of the second vocabulary plus its second id.
    """
    context = texts.sparkSession.sparkContext
    with open(byte_level_path, encoding="utf-8") as byte_level, open(piece_path, "rb") as pieces:
        files = context.broadcast((byte_level.read(), pieces.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in chunks(batches):
            n_a, n_b, n_groups, n_links, groups, pairs = zip(*aligner.align(batch.column("text").to_pylist()), strict=True)
            counts = [pa.array(numbers, pa.int64()) for numbers in (n_a, n_b, n_groups, n_links)]
            strings = [pa.array(groups, pa.binary()).cast(pa.string()), pa.array(pairs, pa.binary())]
            columns = [batch.column("digest"), batch.column("copies"), *counts, *strings]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return texts.select("digest", "copies", "text").mapInArrow(aligned, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n``: how many documents link each pair of ids."""

    def added(codes: list[np.ndarray], copies: list[np.ndarray]) -> pa.RecordBatch:
        pairs, place = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.concatenate(copies))
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, copies, held = [], [], 0
        for batch in batches:
            for packed, times in zip(batch.column("pairs").to_pylist(), batch.column("copies").to_pylist(), strict=True):
                codes.append(unpack_pairs(packed)[0])
                copies.append(np.full(len(codes[-1]), times, np.int64))
                held += len(codes[-1])
                if held > PENDING_PAIRS:
                    yield added(codes, copies)
                    codes, copies, held = [], [], 0
        if codes:
            yield added(codes, copies)

    return aligned.select("copies", "pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def frequent_pairs(counts: DataFrame, limit: int = FREQUENT_PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """Codes, ascending, and counts of the most frequent pairs: at most ``limit``, pairs of
    similar counts being in or out together."""
    step = F.floor(8 * F.log2("n")).alias("step")
    least, room = 0, limit
    for row in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            least = row["step"] + 1
            break
    table = counts.where(step >= least).orderBy("pair").toArrow()
    return table.column("pair").to_numpy(), table.column("n").to_numpy()


def score_links(aligned: DataFrame, n_second: int) -> DataFrame:
    """``row``, ``n_best``, ``count_sum`` per row with links: its links whose pair is the most
    frequent one of the first id, and the sum of the counts of all its links.

    ``n_second`` is the size of the second vocabulary.
    """
    counts = stored(count_pairs(aligned))
    first = F.floor(F.col("pair") / n_second).cast("int")
    tops = counts.groupBy(first.alias("first")).agg(F.max("n").alias("n")).toArrow()  # one row per id of the vocabulary
    top_of = np.zeros(max(tops.column("first").to_pylist(), default=0) + 1, np.int64)
    top_of[tops.column("first").to_numpy()] = tops.column("n").to_numpy()
    shared = aligned.sparkSession.sparkContext.broadcast((*frequent_pairs(counts), top_of))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, numbers, top_of = shared.value
        codes, numbers = np.append(codes, -1), np.append(numbers, 0)
        for batch in batches:
            rows = batch.column("row").to_numpy()
            unpacked = [unpack_pairs(packed) for packed in batch.column("pairs").to_pylist()]
            text_of = np.repeat(np.arange(len(rows)), [len(pairs) for pairs, _ in unpacked])
            pairs, links = (np.concatenate(part) for part in zip(*unpacked, strict=True))
            at = np.searchsorted(codes[:-1], pairs)
            known, n, top = codes[at] == pairs, numbers[at], top_of[pairs // n_second]
            sums = np.zeros((2, len(rows)), np.int64)
            np.add.at(sums[0], text_of, np.where(known & (n == top), links, 0))
            np.add.at(sums[1], text_of, np.where(known, n * links, 0))
            rare, nothing = ~known, pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(rows), nothing, nothing, nothing, pa.array(sums[0]), pa.array(sums[1])], names)
            nothing = pa.nulls(int(rare.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(pa.array, (rows[text_of[rare]], pairs[rare], links[rare], top[rare])), nothing, nothing], names)

    names = ["row", "pair", "links", "top", "n_best", "count_sum"]
    parts = stored(aligned.where("n_links > 0").select("row", "pairs").mapInArrow(scored, ", ".join(f"{name} long" for name in names)))
    rare = parts.where("pair is not null").select("row", "pair", "links", "top").join(counts, "pair")
    rare_sums = rare.select("row", F.when(F.col("n") == F.col("top"), F.col("links")).otherwise(0).alias("n_best"), (F.col("n") * F.col("links")).alias("count_sum"))
    sums = parts.where("pair is null").select("row", "n_best", "count_sum").unionByName(rare_sums)
    return sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(
    docs: DataFrame, byte_level_path: str, piece_path: str, groups: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups``.

    ``n_a`` and ``n_b`` count the tokens of either tokenizer, ``n_groups`` the places where both
    end one, and ``n_links`` the pairs of tokens that share bytes. A pair of ids counts as often
    as documents link it: ``count_sum`` adds that up over the links, and ``n_best`` counts links
    whose pair is the most frequent one of its first id. ``groups`` lists the ids of each group,
    as in ``a1,a2|b1;a3|b2,b3``, or what the given expression makes of that list.

    Null and empty texts, and those whose bytes a tokenizer changes, have no tokens: all numbers
    are 0 and the list is empty. Null ids and repeated rows are kept, and repeated rows count as
    documents of their own. An empty table gives an empty result; other columns of ``docs`` are
    ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    texts = rows.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(digest, "copies", "text")
    kept = F.col("groups") if groups is None else groups
    aligned = stored(align_texts(texts, byte_level_path, piece_path).withColumns({"groups": kept, "row": F.monotonically_increasing_id()}))
    scores = score_links(aligned, SentencePieceProcessor(model_file=piece_path).vocab_size())
    measured = aligned.drop("pairs").join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])
    # A text that many documents have is dealt to several tasks.
    share = max(aligned.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0] / COMMON_TEXTS, 1)
    ways = F.ceil(F.col("copies") / share)
    common = aligned.where(F.col("copies") > share).select("digest", ways.alias("ways"))
    dealt = rows.select("doc_id", digest).join(F.broadcast(common), "digest", "left")
    dealt = dealt.withColumn("way", F.pmod(F.xxhash64("doc_id"), F.coalesce("ways", F.lit(1))))
    return dealt.join(measured.withColumn("way", F.explode(F.sequence(F.lit(0).cast("long"), ways - 1))), ["digest", "way"]).select("doc_id", *MEASURES)


def tokenizer_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer, in the folder that
    ``TOKENIZER_DIR`` names, line up in every document, with a digest of the groups."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return align_documents(documents(spark, tables_dir), byte_level, pieces, digest).withColumnRenamed("groups", "groups_sha256")
