"""Toxicity classifier regularised with counterfactuals.

The score is a logistic function of the distinct words of a text and of their beginnings.
Weights cannot be negative, so a long harmless text never hides an insult and never adds up
to one. Labelled sentences that mention a group of people are repeated with the mention
swapped for other groups and for a neutral word; score changes between the versions are
penalised, so that mentioning a group is not mistaken for an attack on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ordermart.llm.batches import chunks, documents, hash_share, trimmed

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
FEATURES = 1 << 20
PREFIXES = (4, 5, 6)
MAX_TRAINING_ROWS = 8000
CACHED_WORDS = 200_000
#: Mentions of groups of people; the first word of each line is the neutral one.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "migranten", "flüchtlinge", "schwule", "lesben", "schwarze", "weiße"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "lesbiennes", "noirs", "blancs"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "gais", "lesbianas", "negros", "blancos"),
)


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    data = word.encode()
    return [crc32(data) % FEATURES, *(crc32(b"%d:" % size + word[:size].encode()) % FEATURES for size in PREFIXES if len(word) >= size)]


def distinct_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def swapped_terms(text: str, terms: Iterable[tuple[str, ...]]) -> list[tuple[str, str]]:
    """(mention, replacement) pairs of the counterfactual versions of the text's sentences."""
    line_of = {word: line for line in terms for word in line}
    swaps = []
    for sentence in SENTENCE.findall(text.lower()):
        swaps += [(word, other) for word in set(WORD.findall(sentence)) & line_of.keys() for other in line_of[word] if other != word]
    return swaps


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def train(
    texts: list[np.ndarray], toxic: np.ndarray, swaps: np.ndarray, penalty: float = 1e-4, counterfactual: float = 1.0, steps: int = 250
) -> ToxicityModel:
    """Fit non-negative weights by proximal gradient steps.

    ``texts`` holds the features of each text, ``swaps`` rows of (pair, feature, +1 or -1)
    that say how each counterfactual version differs from its original.
    """
    n = max(len(texts), 1)
    target = toxic.astype(float)
    share = min(max(target.mean() if len(target) else 0.0, 1 / (n + 1)), n / (n + 1))
    bias = float(np.log(share / (1 - share)))
    if not len(texts):
        return ToxicityModel(np.zeros(FEATURES, np.float32), bias)
    row = np.repeat(np.arange(n), [len(features) for features in texts])
    column = np.concatenate(texts).astype(np.int64)
    # A weight stays 0 unless toxic texts exceed their share of the feature by more than the penalty.
    pull = np.bincount(column, (target - share)[row], FEATURES) / n
    active = np.flatnonzero(pull > penalty)
    place = np.full(FEATURES, -1)
    place[active] = np.arange(len(active))
    used = place[column] >= 0
    row, column = row[used], place[column[used]]
    changed = swaps[place[swaps[:, 1]] >= 0] if len(swaps) else np.zeros((0, 3), np.int64)
    pair, moved, sign = changed[:, 0], place[changed[:, 1]], changed[:, 2].astype(float)
    pairs = int(pair.max()) + 1 if len(pair) else 0
    weights, squares = np.zeros(len(active)), np.full(len(active), 1e-8)
    for _ in range(steps):
        score = 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], n))))
        error = score - target
        slope = np.bincount(column, error[row], len(active)) / n
        if pairs:
            change = np.bincount(pair, sign * weights[moved], pairs)
            slope += counterfactual * np.bincount(moved, 2 * sign * change[pair], len(active)) / pairs
        squares += slope**2
        rate = 0.3 / np.sqrt(squares)
        weights = np.maximum(weights - rate * (slope + penalty), 0)
        bias -= 0.5 * float(error.mean())
    full = np.zeros(FEATURES, np.float32)
    full[active] = weights
    return ToxicityModel(full, bias)


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on ``labelled`` (``text``, ``toxic``); ``max_rows`` bounds what the driver receives."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            known = [[feature for word in distinct_words(text) for feature in word_features(word)] for text in texts]
            swaps = [[f"{word} {other}" for word, other in swapped_terms(text, terms)] for text in texts]
            arrays = [batch.column("toxic"), pa.array(known, pa.list_(pa.int32())), pa.array(swaps, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, ["toxic", "features", "swaps"])

    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    table = rows.mapInArrow(features, "toxic int, features array<int>, swaps array<string>").limit(max_rows).toArrow()
    swaps = []
    for number, pair in enumerate(swap.split(" ") for found in table.column("swaps").to_pylist() for swap in found):
        swaps += [(number, feature, sign) for word, sign in zip(pair, (1, -1), strict=True) for feature in word_features(word)]
    lists = table.column("features").combine_chunks()
    texts = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]) if len(table) else []
    return train(texts, table.column("toxic").to_numpy(), np.array(swaps, np.int64).reshape(-1, 3))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.

    Null and empty texts get the score of a text without known words. All rows and columns
    are kept, but a column already named ``toxicity`` is replaced; an empty table stays empty.
    """
    kept = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        known: dict[str, float] = {}
        for batch in chunks(batches, text_col):
            texts = [distinct_words(text or "") for text in batch.column(text_col).to_pylist()]
            known = trimmed(known, CACHED_WORDS)
            for word in set().union(*texts) - known.keys():
                known[word] = float(weights[word_features(word)].sum())
            sums = np.array([sum(map(known.__getitem__, words)) for words in texts])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-(bias + sums))))], [*batch.schema.names, "toxicity"])

    return kept.mapInArrow(scored, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def is_held_out(doc_id: Column) -> Column:
    """The third of documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Train on a repeatable sample of about ``max_rows`` labelled documents that are not held out."""
    usable = labels.select("doc_id", "toxic").where(~is_held_out(F.col("doc_id"))).where("toxic is not null")
    share = 0.9 * max_rows / max(usable.count(), 1)
    sample = usable.where(hash_share(F.col("doc_id")) < share).limit(max_rows)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), max_rows)


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision at 0.7."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
