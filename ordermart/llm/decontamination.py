"""Benchmark decontamination with a generalised suffix automaton.

The words of all benchmark items form one automaton. Streaming a document's words through
it tracks, at every word, the longest run that ends there and also occurs in some item.
Runs that reach the window length, or the whole of a shorter item, mark their words as
leaked. Marked spans are cut out, and a document that is mostly leaked is rejected.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm.batches import chunks, documents, utf8_texts

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM_BLOCK_BYTES = 512 << 10  # items per automaton; its states take about 100 times as much memory
RESULT = "clean_text string, n_words long, n_hit long, item_ids array<string>, contaminated boolean, rejected boolean"


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items that each window occurs in."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        self.window = window
        self.words: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, [self.words.setdefault(word, len(self.words)) for word in words_of(text)]) for item, text in items]
        for _, sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        #: Per state, the items whose windows of a given length end there.
        self.found: dict[int, dict[int, set[str]]] = {}
        for item, sequence in sequences:
            self._mark(item, sequence)
        self.shortest = self._shortest_window()

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = -1 if known is not None else self._state(self.length[last] + 1, {}, 0)
        state = last
        while known is None and state != -1 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state == -1:
            return new
        target = self.step[state][word]
        if self.length[target] != self.length[state] + 1:
            copy = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
            while state != -1 and self.step[state].get(word) == target:
                self.step[state][word] = copy
                state = self.link[state]
            self.link[target] = copy
            target = copy
        if new == -1:
            return target
        self.link[new] = target
        return new

    def _mark(self, item: str | None, sequence: list[int]) -> None:
        size, state = min(self.window, len(sequence)), 0
        for end, word in enumerate(sequence, 1):
            state = self.step[state][word]
            if end >= size:
                at = state
                while self.length[self.link[at]] >= size:
                    at = self.link[at]
                self.found.setdefault(at, {}).setdefault(size, set()).update([] if item is None else [item])

    def _shortest_window(self) -> list[int]:
        """Per state, the least match length at which some window ends there."""
        shortest = [math.inf] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            shortest[state] = min(shortest[self.link[state]], *self.found.get(state, [math.inf]))
        return shortest

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of word positions (end exclusive) that windows cover, and the items they are from."""
        step, link, length, shortest = self.step, self.link, self.length, self.shortest
        spans, ends = [], set()
        state = matched = 0
        for position, word in enumerate(map(self.words.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = step[state].get(word)
            if following is None:
                continue
            state = following
            matched += 1
            if matched >= shortest[state]:
                ends.add((state, matched))
                spans.append((position, state, matched))
        covers, items = {}, set()
        for state, matched in ends:
            at, sizes = state, set()
            while at > 0:
                for size, ids in self.found.get(at, {}).items():
                    if size <= matched:
                        sizes.add(size)
                        items |= ids
                at = link[at]
            covers[state, matched] = max(sizes)
        return [(position - covers[state, matched], position) for position, state, matched in spans], items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _without(text: bytes, spans: list[tuple[int, int]], min_words: int) -> bytes:
    """``text`` without the words of spans of at least ``min_words``."""
    places = [match.span() for match in WORD.finditer(text.lower())]
    kept, begin = [], 0
    for first, end in spans:
        if end - first >= min_words:
            kept.append(text[begin : places[first][0]])
            begin = places[end - 1][1]
    return b"".join([*kept, text[begin:]])


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    min_span_words: int = 1,
    max_coverage: float = 0.5,
) -> DataFrame:
    """``docs`` with ``clean_text``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated``, ``rejected``.

    A word is hit when it lies in an occurrence of ``window`` consecutive item words, or of
    a whole shorter item. Hit spans of ``min_span_words`` or more are missing from
    ``clean_text``; a document is ``rejected`` when more than ``max_coverage`` of its words
    are hit. ``item_ids`` are the items found, sorted as strings.

    Null and empty texts have no words and stay as they are; so do documents when there are
    no items. Items without words are ignored, items without an id mark words but are not
    listed, and repeated items count once. Columns of ``docs`` that bear a result's name are
    replaced; all others are kept.
    """
    spark = docs.sparkSession
    named = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    total = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = math.ceil(total / ITEM_BLOCK_BYTES)
    automata = []
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        automaton = ItemAutomaton([(row["id"], row["text"].encode()) for row in part], window)
        automata.append(spark.sparkContext.broadcast(pickle.dumps(automaton)))

    results = StructType.fromDDL(RESULT)
    kept = docs.drop(*results.fieldNames())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = (None, None)  # one automaton at a time
        for batch in chunks(batches, text_col):
            texts = utf8_texts(batch, text_col)
            words = [words_of(text) for text in texts]
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            found: list[set[str]] = [set() for _ in texts]
            for number, automaton in enumerate(automata):
                if loaded[0] != number:
                    loaded = (number, pickle.loads(automaton.value))
                for row, sequence in enumerate(words):
                    hits, ids = loaded[1].matches(sequence)
                    spans[row] += hits
                    found[row] |= ids
            spans = [_merged(hits) for hits in spans]
            n_words = [len(sequence) for sequence in words]
            n_hit = [sum(end - first for first, end in hits) for hits in spans]
            nulls = batch.column(text_col).is_null().to_pylist()
            clean = [None if null else _without(text, hits, min_span_words) if hits else text for text, hits, null in zip(texts, spans, nulls, strict=True)]
            columns = [
                pa.array(clean, pa.binary()).cast(pa.string()),
                pa.array(n_words, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array([sorted(ids) for ids in found], pa.list_(pa.string())),
                pa.array([hit > 0 for hit in n_hit]),
                pa.array([hit > max_coverage * count for hit, count in zip(n_hit, n_words, strict=True)]),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *results.fieldNames()])

    return kept.mapInArrow(scan, StructType([*kept.schema.fields, *results.fields]))


def decontamination_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words come from benchmark items, and from which items."""
    scanned = decontaminate(documents(spark, tables_dir).select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
