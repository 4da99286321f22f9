"""Shared helpers for reading, projecting, joining and sampling corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.scratch import prepare_lookup

# Row limit for broadcasting a narrow table (an id and a few numbers) to avoid shuffling text.
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as binary, the schema that tasks expect."""
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))


def join_by_id(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join a narrow table to the documents using null-safe equality on ``doc_id``."""
    lookup = prepare_lookup(annotations, "verdicts", BROADCAST_IDS)
    joined = docs.join(lookup, docs["doc_id"].eqNullSafe(lookup["doc_id"]), how)
    return joined if how in ("semi", "anti") else joined.drop(lookup["doc_id"])


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of a narrow table, regardless of partitioning."""
    sample_key = uniform(*df.columns)
    return (
        df.filter(sample_key < 2 * max_rows / max(row_count, 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
