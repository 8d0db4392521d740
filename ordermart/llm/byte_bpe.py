"""Byte-level BPE encoding and decoding with tiktoken and a local file of token ranks.

A long text is encoded in pieces, cut only where the split pattern always ends a match:
after a letter or digit that a blank or a punctuation mark follows. Long runs of white
space, which the pattern search cannot take in one go, are encoded as the single match that
they form. The ids are therefore those of the text as a whole, and decoding returns its bytes.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import chunks, documents

# How the rank files expect a text to be split before its parts are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE_SPACE = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
SAFE_CUT = re.compile(r"[^\W_](?=[ \t\n.,;:!?、。，])")
PIECE_CHARS = 1 << 16
RUN_CHARS = 1 << 10
RESULT = "doc_id long, n_tokens long, tokens array<int>, decoded binary"


class ByteEncoder:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, rank_file: bytes, piece_chars: int = PIECE_CHARS, run_chars: int = RUN_CHARS) -> None:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.piece_chars = piece_chars
        self.long_run = re.compile(f"{WHITE_SPACE}{{{run_chars},}}")

    def _pieces(self, text: str, begin: int, end: int) -> Iterator[str]:
        while end - begin > self.piece_chars:
            found = SAFE_CUT.search(text, begin + self.piece_chars - 1, end)
            cut = found.end() if found else end
            yield text[begin:cut]
            begin = cut
        yield text[begin:end]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        begin = 0
        for run in self.long_run.finditer(text):
            # The last character of a run belongs to the match of the word after it.
            end = run.end() if run.end() == len(text) else run.end() - 1
            for piece in self._pieces(text, begin, run.start()):
                ids += self.split.encode_ordinary(piece)
            ids += self.whole.encode_ordinary(text[run.start() : end])
            begin = end
        for piece in self._pieces(text, begin, len(text)):
            ids += self.split.encode_ordinary(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self.split.decode_bytes(ids)


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> ByteEncoder:
    return ByteEncoder(rank_file)


def encode_bytes(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``tokens``, ``decoded``.

    ``tokens`` holds the ids by the ranks in the file ``rank_path``, without special tokens;
    ``decoded`` is what they decode to, as raw bytes.

    Null and empty texts have no tokens and decode to no bytes. Null ids and repeated rows
    are kept; an empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in chunks(batches):
            tokens = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            arrays = [
                batch.column("doc_id"),
                pa.array([len(ids) for ids in tokens], pa.int64()),
                pa.array(tokens, pa.list_(pa.int32())),
                pa.array([encoder.decode(ids) for ids in tokens], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_tokens", "tokens", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encoded, RESULT)


def byte_token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the decoded bytes, with
    the multilingual ranks in the folder that ``TOKENIZER_DIR`` names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_bytes(documents(spark, tables_dir), ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
