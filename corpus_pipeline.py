"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the input columns.

The first stage drops null, empty and very short texts, and the second drops duplicate rows. Texts
are evaluated without truncation, ties are broken by id, and empty input produces empty output.
Extra columns are passed through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.corpus import read_table
from meterflow.llm.decontamination import drop_contaminated
from meterflow.llm.near_duplicates import drop_near_duplicates
from meterflow.llm.packing import pack_documents, explode_pieces
from meterflow.llm.quality import drop_low_quality
from meterflow.llm.suffix_dedup import remove_repeated_spans
from meterflow.llm.tokenizer import TextEncoder
from meterflow.sources.scratch import IterationCheckpointer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers flagged by the isolation forest."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id and blank texts."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and drop documents left blank as a result."""
    return remove_repeated_spans(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain all or part of a benchmark item. Blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each piece's ids and position."""
    return explode_pieces(pack_documents(docs, TextEncoder()))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    checkpointer = IterationCheckpointer("pipeline", keep=1)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = checkpointer.save(stage(spark, docs, sf_dir))
    return docs
