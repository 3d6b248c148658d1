"""Corpus jobs over a folder of tables: each applies one operator to its whole table and returns a digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import bpe, decontamination, embedding_dedup, fill_middle, html_text, line_dedup, minhash, repeated_passages, sharding, toxicity, url_rules

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))

SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Where the session has Spark's default of 64 MB, texts go to Python in batches of 4 MB from now on."""
    if spark.conf.get(BATCH_BYTES) == "67108864b":
        spark.conf.set(BATCH_BYTES, "4m")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; unwritten cases follow rules mined from the labelled documents.

    A page shows the document whose id is the number that starts a path segment of its URL.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/([0-9]{1,18})", 1)
    labels = table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.withColumn("doc_id", number.try_cast("bigint")).join(labels, "doc_id").select("url", "bad")
    mined = url_rules.mine_block_rules(labelled, "url", "bad")
    return url_rules.judge_urls(pages, "url", URL_RULES, mined).select("page_id", "host", "path", "rule", "verdict", "confidence")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of the ids and of the decoded text."""
    encoded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many lines it had, how many an earlier document already held, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of at least 0.85."""
    return minhash.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def held_out() -> Column:
    """Whether a document belongs to the quarter whose labels are kept for tests."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; labels of held-out documents are never learned from."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = toxicity.train_toxicity(documents, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(documents.drop("lang"), network)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the share of it that was found and the kind of match."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    items = table(spark, folder, "benchmark")
    leaks = decontamination.find_whole_items(decontamination.find_leaks(documents, items), items)
    whole = F.expr("filter(whole, w -> NOT exists(leaks, x -> x.item_id = w.item_id))")
    matches = F.concat(F.transform("leaks", lambda x: F.struct(x.item_id.alias("item_id"), x.share.alias("share"), F.lit("shingles").alias("kind"))),
                       F.transform(whole, lambda x: F.struct(x.item_id.alias("item_id"), F.lit(1.0).alias("share"), x.kind.alias("kind"))))
    return leaks.select("doc_id", F.explode(matches).alias("leak")).select("doc_id", "leak.item_id", "leak.share", "leak.kind")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document, with its size, so that shards can be checked for balance."""
    documents = table(spark, folder, "documents").select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"))
    return sharding.assign_shards(documents, "doc_id", SHARDS).select("doc_id", "shard", "slot", "n_bytes")


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings of each label that have a cosine of at least 0.98."""
    return embedding_dedup.similar_vectors(table(spark, folder, "embeddings"), 0.98)


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its bytes repeat an earlier passage of 100 bytes, in how many runs, and a digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fill-in-middle form, and digests of the rearranged text and of the text restored from that."""
    return fill_middle.output_and_restored_digests(fill_middle.output_pieces(table(spark, folder, "documents")))
