"""Secret scanning: fixed patterns, widened by a linear-chain conditional random field.

The patterns find well-known forms. The field tags every token of a line as begin, inside or
outside of a secret, from its shape, its neighbours' words and the kind of file, and is
decoded by Viterbi. It learns from the pattern matches of a bounded sample, with the
pattern's own clues hidden in half of the lines, and so also finds secrets that no pattern
names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import chunks, documents, hash_share, trimmed

#: Kinds of fixed patterns in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_DIGITS = bytes(49 if chr(byte) in "0123456789abcdef" else 48 for byte in range(256))

TOKEN = re.compile(r"[A-Za-z0-9+/_.-]+=*|[^\sA-Za-z0-9+/_.-]+")
SHAPES = 1 << 12  # slots for shapes; as many again for a word itself, before and after
SLOTS = 4 * SHAPES
CLASSES = {code: "0" if chr(code).isdigit() else "A" if chr(code).isupper() else "a" for code in range(128) if chr(code).isalnum()}
OUTSIDE, BEGIN, INSIDE = range(3)
MAX_TRAINING_DOCS = 4000
CACHED_TOKENS = 150_000
RESULT = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost first and not overlapping within a kind."""
    spans = []
    data = text.encode()
    lowered = data.lower()
    if any(word.encode() in lowered for word in ASSIGN_WORDS):
        spans += [(match.start(), 0, match.end()) for match in ASSIGN.finditer(text) if len(match[1]) >= 6]
    if b"AKIA" in data:
        spans += [(match.start(), 1, match.end()) for match in ACCESS.finditer(text)]
    if b"1" * 24 in data.translate(HEX_DIGITS):
        spans += [(match.start(), 2, match.end()) for match in HEX.finditer(text)]
    return sorted(spans)


def _slot(*parts: object) -> int:
    return crc32(repr(parts).encode()) % SHAPES


@lru_cache(maxsize=100_000)
def _pattern_slots(pattern: str, variety: int) -> tuple[int, ...]:
    length = min(len(pattern).bit_length(), 7)
    changes = sum(a != b for a, b in zip(pattern, pattern[1:], strict=False))
    return (_slot("classes", "".join(sorted(set(pattern))), length), _slot("changes", min(changes, 8), length), _slot("variety", variety, length))


def shape_slots(token: str) -> tuple[int, ...]:
    """Hashed features of a token's own shape: character classes, changes between them, length
    and, for long tokens, how many different characters there are."""
    return _pattern_slots(token.translate(CLASSES), min(len(set(token)) // 4, 4) if len(token) >= 12 else 0)


def word_slots(token: str) -> tuple[int, int, int]:
    """Slots of a token as the word itself, as the word before and as the word after. Long
    tokens count as one word: what a secret spells must not be learned."""
    code = crc32(token.lower().encode() if len(token) < 16 else b"")
    return SHAPES + code % SHAPES, 2 * SHAPES + (code >> 8) % SHAPES, 3 * SHAPES + (code >> 16) % SHAPES


def file_slot(text: str) -> int:
    """The kind of file, judged by how often signs of code or settings occur."""
    signs = sum(map(text.count, "={};:"))
    return _slot("file", min(int(50 * signs / (len(text) + 1)), 5))


@dataclass
class ChainModel:
    weights: np.ndarray  # (slot, tag)
    moves: np.ndarray  # (from tag, to tag)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def fit_chain(lines: list[tuple[list[list[int]], list[int]]], steps: int = 80, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Maximise the likelihood of tagged lines, each a list of feature slots and one of tags."""
    weights, moves = np.zeros((SLOTS, 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -1e3  # a secret begins before it goes on
    lines = sorted((line for line in lines if line[1]), key=lambda line: -len(line[1]))
    if not lines:
        weights[:, OUTSIDE] = 1.0
        return ChainModel(weights, moves)
    longest, count = len(lines[0][1]), len(lines)
    active = [sum(len(tags) > at for _, tags in lines) for at in range(longest)]
    row, column, slot, tag = [], [], [], np.full((count, longest), -1)
    for number, (features, tags) in enumerate(lines):
        tag[number, : len(tags)] = tags
        for at, slots in enumerate(features):
            row += [number] * len(slots)
            column += [at] * len(slots)
            slot += slots
    cell, slot = np.array(row) * longest + np.array(column), np.array(slot)
    there = tag >= 0
    truth = np.eye(3)[tag] * there[..., None]
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps):
        score = np.stack([np.bincount(cell, weights[slot, k], count * longest) for k in range(3)], 1).reshape(count, longest, 3)
        ahead, behind = score.copy(), np.zeros_like(score)
        ahead[:, 0, INSIDE] = -1e3
        for at in range(1, longest):
            n = active[at]
            ahead[:n, at] += _log_sum(ahead[:n, at - 1, :, None] + moves, 1)
        for at in range(longest - 2, -1, -1):
            n = active[at + 1]
            behind[:n, at] = _log_sum(moves + (score[:n, at + 1] + behind[:n, at + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, 0] + behind[:, 0], 1)
        belief = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
        error = (truth - belief).reshape(-1, 3)[cell]
        slope = np.stack([np.bincount(slot, error[:, k], SLOTS) for k in range(3)], 1) / count - decay * weights
        both = there[:, 1:]
        joint = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None]) * both[..., None, None]
        observed = np.einsum("nta,ntb->ab", truth[:, :-1] * both[..., None], truth[:, 1:])
        move_slope = (observed - joint.sum((0, 1))) / count
        squares += slope**2
        move_squares += move_slope**2
        weights += rate * slope / np.sqrt(squares)
        moves += rate * move_slope / np.sqrt(move_squares)
        moves[OUTSIDE, INSIDE] = -1e3
    return ChainModel(weights, moves)


def viterbi(score: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tags of one run of tokens with outside tokens around it."""
    best, back = score[0] + moves[OUTSIDE], []
    for row in score[1:]:
        options = best[:, None] + moves
        back.append(options.argmax(0))
        best = options.max(0) + row
    tags = [int((best + moves[:, OUTSIDE]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


class Tagger:
    """Applies a :class:`ChainModel` to whole texts."""

    def __init__(self, model: ChainModel) -> None:
        self.model = model
        finite = model.moves[model.moves > -100]
        #: With this lead an outside tag cannot lose, whatever its neighbours are.
        self.safe = 2 * float(finite.max() - finite.min()) + 1e-9
        self.shapes: dict[tuple[int, ...], np.ndarray] = {}
        self.known: dict[str, int] = {}
        self.parts = np.zeros((CACHED_TOKENS, 9))

    def _number(self, token: str) -> int:
        number = self.known.get(token)
        if number is None:
            number = self.known[token] = len(self.known)
            if number >= len(self.parts):
                self.parts = np.concatenate([self.parts, np.zeros_like(self.parts)])
            weights = self.model.weights
            shape, (word, before, after) = shape_slots(token), word_slots(token)
            if shape not in self.shapes:
                self.shapes[shape] = weights[list(shape)].sum(0)
            self.parts[number, :3] = self.shapes[shape] + weights[word]
            self.parts[number, 3:6] = weights[before]
            self.parts[number, 6:] = weights[after]
        return number

    def spans(self, text: str) -> list[Span]:
        self.known = trimmed(self.known, CACHED_TOKENS)
        found = []
        file = self.model.weights[file_slot(text)]
        tokens = TOKEN.findall(text)
        if not tokens:
            return found
        known = self.known
        numbers = np.array([known[token] if token in known else self._number(token) for token in tokens])
        parts = self.parts[numbers]
        score = parts[:, :3] + file
        score[1:] += parts[:-1, 3:6]
        score[:-1] += parts[1:, 6:]
        unsure = np.flatnonzero(score[:, OUTSIDE] - score[:, BEGIN:].max(1) <= self.safe)
        if not len(unsure):
            return found
        places = [match.span() for match in TOKEN.finditer(text)]
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) != 1) + 1):
            for tag, at in zip(viterbi(score[run[0] : run[-1] + 1], self.model.moves), run.tolist(), strict=True):
                if tag == BEGIN:
                    found.append((places[at][0], 3, places[at][1]))
                elif tag == INSIDE:
                    found[-1] = (found[-1][0], 3, places[at][1])
        return found


def training_lines(text: str) -> list[tuple[list[list[int]], list[int]]]:
    """Tagged lines around the pattern matches of a text, with as many other lines."""
    secrets = []
    for start, kind, end in pattern_spans(text):
        match = ASSIGN.match(text, start) if kind == 0 else None
        secrets.append(match.span(1) if match else (start, end))
    file, lines, begin, plain = file_slot(text), [], 0, 1
    for line in text.splitlines(keepends=True):
        tokens = [(match[0], match.start() + begin, match.end() + begin) for match in TOKEN.finditer(line)]
        begin += len(line)
        tags, inside = [], None
        for _, start, end in tokens:
            at = next((secret for secret in secrets if start < secret[1] and secret[0] < end), None)
            tags.append(OUTSIDE if at is None else INSIDE if at == inside else BEGIN)
            inside = at
        near = [at for at, tag in enumerate(tags) if tag]
        if not near:
            plain -= 1
            if plain < 0:
                continue
        first = max(near[0] - 12, 0) if near else 0
        window = slice(first, first + 40)
        words = [token for token, _, _ in tokens]
        hide = bool(near) and crc32(line.encode()) % 2 == 0  # shape alone must do in half of the lines
        features = []
        for at in range(len(words))[window]:
            slots = [*shape_slots(words[at]), file]
            if not hide:
                slots += [word_slots(words[at])[0]]
                slots += [word_slots(words[at - 1])[1]] if at else []
                slots += [word_slots(words[at + 1])[2]] if at + 1 < len(words) else []
            features.append(slots)
        lines.append((features, tags[window]))
    return lines


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = MAX_TRAINING_DOCS) -> ChainModel:
    """Learn from a repeatable sample of about ``max_docs`` texts, which bounds what the driver gets."""

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            lines = [line for text in batch.column("text").to_pylist() for line in training_lines(text or "")]
            arrays = [pa.array([line[0] for line in lines], pa.list_(pa.list_(pa.int32()))), pa.array([line[1] for line in lines], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["slots", "tags"])

    share = max_docs / max(docs.count(), 1)
    sample = docs.where(hash_share(F.col(id_col)) < share).select(F.col(text_col).alias("text")).limit(2 * max_docs)
    rows = sample.mapInArrow(tagged, "slots array<array<int>>, tags array<int>").toArrow()
    return fit_chain(list(zip(rows.column("slots").to_pylist(), rows.column("tags").to_pylist(), strict=True)))


@lru_cache(maxsize=1)
def _tagger(weights: bytes, moves: bytes) -> Tagger:
    return Tagger(ChainModel(np.frombuffer(weights).reshape(SLOTS, 3), np.frombuffer(moves).reshape(3, 3)))


def find_secrets(docs: DataFrame, model: ChainModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), sorted.

    Positions count characters; ``end`` is exclusive. Pattern matches are all kept; spans of
    the model are added, as kind ``tagged``, where they overlap none of them.

    Null and empty texts have no spans. Null ids and repeated rows are kept; an empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.tobytes(), model.moves.tobytes()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = _tagger(*shared.value)
        for batch in chunks(batches):
            found = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                added = [new for new in tagger.spans(text or "") if not any(new[0] < end and start < new[2] for start, _, end in spans)]
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans + added)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, RESULT)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def secret_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of secrets of each fixed kind and all spans found."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, fit_tagger(docs))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter("spans", lambda span: span["kind"] != "tagged")
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
