"""How the vocabulary of each source of documents departs from that of others in its language.

Only terms that enough documents of a language hold are compared. They are found by their
byte prefixes, level by level: a prefix that too few documents hold rules out every term that
begins with it, so long and rare terms are never counted whole. Which prefixes go on travels
to the tasks as a bitmap of fixed size; a bit that two prefixes share only causes another
count. Then each source's counts of the kept terms are compared, term by term, in tasks that
hold a share of the terms and add up the differences between all sources.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.batches import chunks, documents, stored, utf8_texts

MIN_DOCUMENTS = 10
TOP_TERMS = 10
FIRST_LEVEL_BYTES = 8
LEVEL_GROWTH = 3  # how many times longer the prefixes of the next level are
BITMAP_BITS = 1 << 25
KNOWN_TERMS = 250_000  # a task passes its counts on once it knows this many terms
PENDING_COUNTS = 1 << 20  # or holds this many counts
REMEMBERED_BYTES = 64  # longer terms hardly ever repeat
BUCKET_COUNTS = 500_000  # counts of terms that one task compares at once
BLOCK_CELLS = 1 << 20  # of these, one for each pair of source and term
COMPARED = pa.schema({"lang": pa.string(), "source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()})
OPEN = b"*"  # follows a prefix that is not a whole term; no term contains it
# ASCII letters become lower case and all other ASCII characters blanks; other bytes stay.
TERM_BYTES = bytes(byte if byte >= 0x80 else byte | 0x20 if chr(byte).isalpha() else 0x20 for byte in range(256))


def terms_of(text: bytes, least_bytes: int = 1) -> list[bytes]:
    """The runs of letters and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    runs = text.translate(TERM_BYTES)
    return runs.split() if least_bytes == 1 else re.findall(b"[^ ]{%d,}" % least_bytes, runs)


class Bitmap:
    """A set of (language, prefix) keys that may hold a few more than were put in."""

    def __init__(self, keys: DataFrame) -> None:
        slot = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "key")) % BITMAP_BITS + 1
        rows = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
        )
        self.parts = {row["bucket"]: bytes(row["bits"]) for row in rows.collect()}

    def __contains__(self, key: bytes) -> bool:
        bucket, position = divmod(crc32(key) % BITMAP_BITS, 8 * 4096)
        bits = self.parts.get(bucket + 1)
        return bits is not None and bool(bits[position >> 3] >> (position & 7) & 1)


@dataclass
class Level:
    """One level of the search: whole terms up to ``size`` bytes, and the prefixes of longer ones."""

    size: int
    alive: Bitmap | None = None  # prefixes of the level before that go on; None at the first level

    @property
    def shorter(self) -> int:
        """The size that the level before has dealt with."""
        return self.size // LEVEL_GROWTH if self.alive else 0

    def key(self, lang: bytes, term: bytes) -> bytes | None:
        """What ``term`` counts as: itself, its prefix, or nothing."""
        if self.alive and lang + b"\0" + term[: self.shorter] + OPEN not in self.alive:
            return None
        return term if len(term) <= self.size else term[: self.size] + OPEN


class KeyNumbers(dict):
    """Numbers for the keys of one language's terms, looked up by term; -1 where there is none."""

    def __init__(self, lang: str, level: Level) -> None:
        self.lang, self.level, self.numbers = lang.encode(), level, {}

    def __missing__(self, term: bytes) -> int:
        key = self.level.key(self.lang, term)
        number = -1 if key is None else self.numbers.setdefault(key, len(self.numbers))
        if len(term) <= REMEMBERED_BYTES:
            self[term] = number
        return number


def _summed(codes: np.ndarray, docs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each code once, with the sums of its values."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return (codes[starts], *(np.add.reduceat(values[order], starts) if len(starts) else values for values in (docs, n)))


def _counted(batches: Iterator[pa.RecordBatch], level: Level) -> Iterator[pa.RecordBatch]:
    """How many of this task's texts hold each key of the level, and how often, per language and source."""
    numbers: dict[str, KeyNumbers] = {}
    groups: dict[tuple[str, str], int] = {}
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def rows() -> Iterator[pa.RecordBatch]:
        """Everything counted so far, which is then forgotten."""
        codes, docs, n = _summed(*(np.concatenate(part) for part in zip(*held, strict=True)))
        keys = {lang: pa.array(list(known.numbers), pa.binary()) for lang, known in numbers.items()}
        bounds = np.searchsorted(codes, np.arange(len(groups) + 1) << 32)
        for (lang, source), begin, end in zip(groups, bounds, bounds[1:], strict=False):
            labels = [pa.repeat(pa.scalar(label, pa.string()), end - begin) for label in (lang, source)]
            found = keys[lang].take(pa.array(codes[begin:end] & 0xFFFFFFFF))
            yield pa.RecordBatch.from_arrays([*labels, found, pa.array(docs[begin:end]), pa.array(n[begin:end])], ["lang", "source", "key", "docs", "n"])
        for state in (numbers, groups, held):
            state.clear()

    for batch in chunks(batches):
        labels = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
        found = []
        for (lang, _), text in zip(labels, utf8_texts(batch), strict=True):
            if lang not in numbers:
                numbers[lang] = KeyNumbers(lang, level)
            found.append(np.fromiter(map(numbers[lang].__getitem__, terms_of(text, level.shorter + 1)), np.int64))
        keys, text_of = np.concatenate(found), np.repeat(np.arange(len(found)), [len(terms) for terms in found])
        in_text = np.sort(text_of[keys >= 0] << 32 | keys[keys >= 0])
        starts = np.flatnonzero(np.diff(in_text, prepend=-1))
        group_of = np.array([groups.setdefault(label, len(groups)) for label in labels])
        codes = group_of[in_text[starts] >> 32] << 32 | in_text[starts] & 0xFFFFFFFF
        held.append(_summed(codes, np.ones_like(codes), np.diff(starts, append=len(in_text))))
        if sum(map(len, numbers.values())) > KNOWN_TERMS or sum(len(codes) for codes, _, _ in held) > PENDING_COUNTS:
            yield from rows()
    if held:
        yield from rows()


def kept_term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, first_bytes: int = FIRST_LEVEL_BYTES) -> DataFrame:
    """``lang``, ``source``, ``key``, ``n``: how often each source has the terms that at least
    ``min_documents`` rows of its language hold."""
    context, found, level = docs.sparkSession.sparkContext, [], Level(first_bytes)
    in_lang = Window.partitionBy("lang", "key")
    while True:
        shared = context.broadcast(level)
        counts = docs.mapInArrow(lambda batches, shared=shared: _counted(batches, shared.value), "lang string, source string, key binary, docs long, n long")
        # Tasks have added up their own counts, so all rows of a term can meet at once.
        sums = counts.repartition("lang", "key").groupBy("lang", "key", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
        frequent = stored(sums.withColumn("docs", F.sum("docs").over(in_lang)).where(F.col("docs") >= min_documents).drop("docs"))
        is_open = F.endswith("key", F.lit(OPEN))
        found.append(frequent.where(~is_open))
        alive = Bitmap(frequent.where(is_open))
        if not alive.parts:
            return reduce(DataFrame.unionByName, found)
        level = Level(level.size * LEVEL_GROWTH, alive)


def scaled_share(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * counts / total), three decimals at a time so that 64 bits suffice."""
    share = np.zeros_like(counts)
    for _ in range(3):
        whole, counts = np.divmod(counts * 1000, total)
        share = share * 1000 + whole
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_sources(rows: pa.Table) -> pa.Table:
    """Differences between the sources of one language over some of its terms.

    Rows without a ``key`` list the sources with their totals, all others hold counts.
    """
    listed = rows.filter(rows.column("key").is_null())
    sources, totals, n_terms = listed.column("source"), listed.column("n").to_numpy(), listed.column("n_terms").to_numpy()
    counts = rows.filter(rows.column("key").is_valid())
    number = {source: at for at, source in enumerate(sources.to_pylist())}
    source_of = np.array([number[source] for source in counts.column("source").to_pylist()], np.int64)
    keys = counts.column("key").combine_chunks().dictionary_encode()
    term_of, terms, n = keys.indices.to_numpy(), keys.dictionary, counts.column("n").to_numpy()
    own, all_sources = (totals + 2 * n_terms)[:, None], totals.sum() + 2 * n_terms[0]

    between = np.zeros((len(totals), len(totals)), np.int64)
    above = []
    width = max(BLOCK_CELLS // len(totals), 1)
    order = np.argsort(term_of, kind="stable")
    for begin in range(0, len(terms), width):
        first, last = np.searchsorted(term_of, [begin, begin + width], sorter=order)
        at = order[first:last]
        block = np.zeros((len(totals), min(width, len(terms) - begin)), np.int64)
        block[source_of[at], term_of[at] - begin] = n[at]
        p, q = scaled_share(block + 2, own), scaled_share(block.sum(axis=0) + 2, all_sources)
        for source, shares in enumerate(p):
            between[source] += difference(shares, p).sum(axis=1)
        found = np.nonzero((block > 0) & (p > q))
        above.append((found[0], found[1] + begin, difference(p, q)[found]))

    one, other = np.nonzero(~np.eye(len(totals), dtype=bool))
    source, term, value = (np.concatenate(part) for part in zip(*above, strict=True)) if above else (np.zeros(0, np.int64),) * 3
    columns = {
        "lang": [rows.column("lang")[0].as_py()] * (len(one) + len(source)),
        "source": pa.concat_arrays([sources.combine_chunks().take(pa.array(at)) for at in (one, source)]),
        "part": ["pair"] * len(one) + ["term"] * len(source),
        "item": pa.concat_arrays([sources.combine_chunks().take(pa.array(other)), terms.take(pa.array(term)).cast(pa.string())]),
        "value": np.concatenate([between[one, other], value]),
    }
    return pa.table(columns, schema=COMPARED)


def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, first_bytes: int = FIRST_LEVEL_BYTES
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``: how far each source is from others.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a language keeps
    those in at least ``min_documents`` of its documents. A source's share of a term is smoothed
    by two occurrences, and two shares p and q differ by (p - q)^2 / (p + q), in whole billionths.

    Rows of part ``pair`` compare the source with every other one of its language, over all kept
    terms. Rows of part ``term`` are the ``top_terms`` terms that the source uses most above its
    language as a whole. Ranks start at 1 with the greatest value; ties follow the item's bytes.

    A null text, language or source reads as empty. Repeated rows count as documents of their
    own. A source without kept terms is compared like any other; a language that keeps none
    gives differences of 0. An empty table gives an empty result; other columns are ignored.

    A task holds the squared number of a language's sources, as the result itself does.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = kept_term_counts(texts, min_documents, first_bytes)
    buckets = counts.count() // BUCKET_COUNTS + 1

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = counts.select("lang", "key").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["n", "n_terms"])
    everywhere = groups.select("lang", "source", F.lit(None).cast("binary").alias("key"), "n", "n_terms", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    dealt = counts.select("lang", "source", "key", "n", F.lit(0).cast("long").alias("n_terms"), F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int").alias("bucket"))
    compared = stored(
        everywhere.unionByName(dealt).groupBy("lang", "bucket").applyInArrow(compare_sources, from_arrow_schema(COMPARED))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", rank)
    return pairs.unionByName(compared.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of each language differ most in their words, and by which words."""
    return source_divergence(documents(spark, tables_dir))
