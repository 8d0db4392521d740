"""BPE encoding and decoding of whole texts, with tree concatenation for long unsplit text.

For tokenizers that drop white space, text between blanks encodes on its own, so short
stretches are encoded once per task and reused. A stretch that stays long without any blank
is halved down to leaves, the leaves are encoded as one parallel batch, and neighbours are
joined in a tree: the text around each join is encoded again, in growing windows, until the
result meets the token boundaries of both sides.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.batches import chunks, documents, trimmed

LEAF_CHARS = 4096
MARGIN_CHARS = 32  # longer than any special token or contraction that a cut can split
CACHED_STRETCHES = 200_000
RESULT = "doc_id long, n_tokens long, tokens binary, decoded string"


@dataclass
class Encoded:
    """A stretch of text, its token ids, and where its pre-tokens begin (character, token)."""

    text: str
    ids: np.ndarray
    chars: np.ndarray
    tokens: np.ndarray


class TreeEncoder:
    """Encodes texts to packed little-endian 32-bit ids, exactly as the tokenizer would."""

    def __init__(self, tokenizer_json: str, leaf_chars: int = LEAF_CHARS) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[Encoded]:
        found = []
        for text, encoding in zip(texts, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            words = np.array([-1 if word is None else word for word in encoding.word_ids], np.int64)
            heads = np.flatnonzero(np.diff(words, prepend=-2))
            starts = np.array([start for start, _ in encoding.offsets], np.int64)
            found.append(Encoded(text, np.array(encoding.ids, "<u4"), starts[heads], heads))
        return found

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of both texts together."""
        margin = MARGIN_CHARS
        while True:
            before = int(np.searchsorted(left.chars, len(left.text) - margin, "right")) - 1
            begin, kept = (int(left.chars[before]), int(left.tokens[before])) if before > 0 else (0, 0)
            after = int(np.searchsorted(right.chars, margin))
            whole = after == len(right.chars)
            end = len(right.text) if whole else int(right.chars[after])
            (middle,) = self._encoded([left.text[begin:] + right.text[: end + margin]])
            meeting = len(left.text) - begin + end
            at = int(np.searchsorted(middle.chars, meeting))
            if whole or at < len(middle.chars) and middle.chars[at] == meeting:
                break
            margin *= 4
        taken = len(middle.ids) if whole else int(middle.tokens[at])
        heads = len(middle.chars) if whole else at
        rest = len(right.ids) if whole else int(right.tokens[after])
        following = slice(len(right.chars) if whole else after, None)
        first = max(before, 0) if begin else 0
        return Encoded(
            left.text + right.text,
            np.concatenate([left.ids[:kept], middle.ids[:taken], right.ids[rest:]]),
            np.concatenate([left.chars[:first], middle.chars[:heads] + begin, right.chars[following] + len(left.text)]),
            np.concatenate([left.tokens[:first], middle.tokens[:heads] + kept, right.tokens[following] - rest + kept + taken]),
        )

    def _long(self, text: str) -> bytes:
        size = self.leaf_chars
        parts = self._encoded([text[begin : begin + size] for begin in range(0, len(text), size)])
        while len(parts) > 1:
            joined = [self.join(left, right) for left, right in zip(parts[::2], parts[1::2], strict=False)]
            parts = joined + parts[len(parts) & ~1 :]
        return parts[0].ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ") for text in texts]
        known = self.known = trimmed(self.known, CACHED_STRETCHES)
        new = [stretch for stretch in set().union(*split) if stretch not in known]
        short = [stretch for stretch in new if len(stretch) <= self.leaf_chars]
        for stretch, encoding in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False), strict=True):
            known[stretch] = np.array(encoding.ids, "<u4").tobytes()
        long = {stretch: self._long(stretch) for stretch in new if len(stretch) > self.leaf_chars}
        return [b"".join([known[s] if s in known else long[s] for s in stretches]) for stretches in split]

    def decode(self, packed: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(ids, "<u4").tolist() for ids in packed], skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TreeEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return TreeEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``tokens``, ``decoded``.

    ``tokens`` packs the ids as little-endian unsigned 32-bit integers; ``decoded`` is the
    text that they decode to. The tokenizer must be one that drops white space.

    Null and empty texts have no tokens and decode to an empty text. Null ids and repeated
    rows are kept; an empty table gives an empty result; other columns of ``docs`` are
    ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in chunks(batches):
            packed = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            arrays = [
                batch.column("doc_id"),
                pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                pa.array(packed, pa.binary()),
                pa.array(encoder.decode(packed), pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "tokens", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encoded, RESULT)


def word_tokenizer_path() -> str:
    """The lower-case word BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the decoded text."""
    return encode_texts(documents(spark, tables_dir), word_tokenizer_path()).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
