"""Predefined corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.corpus import read_table, text_bytes
from meterflow.llm.decontamination import flag_contamination
from meterflow.llm.language import identify_languages, train_language_models
from meterflow.llm.near_duplicates import group_near_duplicates
from meterflow.llm.packing import pack_documents, explode_pieces
from meterflow.llm.quality import score_quality
from meterflow.llm.sharding import assign_shards, rendezvous_shard
from meterflow.llm.suffix_dedup import find_repeated_spans
from meterflow.llm.token_files import read_token_files, write_token_files
from meterflow.llm.tokenizer import TextEncoder
from meterflow.llm.toxicity import score_toxicity, train_toxicity_model
from meterflow.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from meterflow.sources.scratch import scratch_folder

SHARDS = 16
SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter decision."""
    scored = score_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read back and summarize each document."""
    path = scratch_folder(spark, "token-files")
    write_token_files(_read_documents(spark, data_dir), path, TextEncoder())
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and summarize what remains of each document."""
    return find_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from their verdicts."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models on two thirds of the documents and predict every document's language."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~_is_held_out()))
    )
    held_out = _is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing an exact or edited benchmark item, to prevent test set leakage."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity of four-word shingles, keeping one per group."""
    return group_near_duplicates(_read_documents(spark, data_dir), shingle_words=4)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for spam, then for toxicity conditioned on the spam prediction."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    scores = score_toxicity(docs, train_toxicity_model(docs, labels, ["spam", "toxic"]))
    is_toxic = (F.col("toxic_probability") > 0.5).alias("toxic")
    return scores.select("doc_id", is_toxic, "toxic_probability", "spam_probability")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 equally weighted shards, and report their shard if a 17th is added."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard("doc_id", [1] * (SHARDS + 1))
    return assign_shards(records, [1] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    return explode_pieces(
        pack_documents(_read_documents(spark, data_dir), TextEncoder())
    ).drop("ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
