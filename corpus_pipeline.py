"""From raw documents to a clean, tokenized training corpus, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the one before it kept;
``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import bpe, decontamination, line_dedup, minhash, toxicity
from lapsewise.llm.queries import table
from lapsewise.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    network = toxicity.train_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, network).where(~toxicity.is_toxic(network)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each repeated line in the first document that has it."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, other than one so short that chance may explain it."""
    items = table(spark, folder, "benchmark")
    found = decontamination.find_whole_items(decontamination.find_leaks(docs, items), items)
    return found.where("size(leaks) = 0 AND NOT exists(whole, x -> x.kind != 'chance')").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids and the text that they decode to."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written to the shared folder first."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
