"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes the documents that its predecessor kept and returns those that stay, with
the columns of ``documents``; the last one returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.batches import documents, shared_dir
from ordermart.llm.bpe import encode_texts, word_tokenizer_path
from ordermart.llm.decontamination import decontaminate
from ordermart.llm.exact_dedup import exact_duplicates
from ordermart.llm.simhash import simhash_components
from ordermart.llm.toxicity import fit_on_labels, score_toxicity

MAX_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below ``MAX_TOXICITY``."""
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("toxicity") < MAX_TOXICITY).drop("toxicity")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped, "doc_id", "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest original of each group of texts that are equal without white space."""
    return _without(docs, exact_duplicates(docs).where("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _without(docs, simhash_components(docs).where("doc_id <> component_id").select("doc_id"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items; mostly leaked ones go as a whole."""
    scanned = decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("not rejected")
    cleaned = scanned.withColumns({"text": F.col("clean_text"), "n_chars": F.when(F.col("contaminated"), F.length("clean_text")).otherwise(F.col("n_chars"))})
    return cleaned.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    return encode_texts(docs, word_tokenizer_path()).select("doc_id", "n_tokens", "tokens", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing each stage's result."""
    folder, docs = shared_dir(spark), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
