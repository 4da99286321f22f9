"""Intermediate results on shared cluster storage, where they survive executor loss."""

import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.folders import Folder

# Broadcast row limits: the default, and a higher one for rows with only a few numeric columns.
BROADCAST_ROWS = 200_000
BROADCAST_NUMBER_ROWS = 4_000_000

_SCOPE_SETTING = "meterflow.scratch.scope"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    base_path = spark.conf.get(_SCOPE_SETTING, "") or application_folder(spark)
    return f"{base_path}/{label}-{uuid.uuid4().hex}"


def application_folder(spark: SparkSession) -> str:
    """The folder under ``spark.checkpoint.dir`` that belongs to this application."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/meterflow-{sc.applicationId}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    DataFrames created in the block may read from it, so write out any results before exiting.
    """
    outer_scope = spark.conf.get(_SCOPE_SETTING, "")
    scope_dir = Folder(spark, scratch_folder(spark, "scope"))
    scope_dir.fill(lambda _: scope_dir.create())
    spark.conf.set(_SCOPE_SETTING, scope_dir.path)
    try:
        yield
    finally:
        spark.conf.set(_SCOPE_SETTING, outer_scope)
        scope_dir.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to Parquet, so later passes avoid recomputation and prune columns."""
    return IterationCheckpointer(label).save(rows)[0]


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def prepare_lookup(rows: DataFrame, label: str, limit: int | None = None) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if its row count is small enough."""
    return broadcast_if_small(*IterationCheckpointer(label).save_counted(rows), limit)


def broadcast_if_small(
    rows: DataFrame, size: int, limit: int | None = None
) -> DataFrame:
    """Choose a join strategy from a known row count.

    Inputs above the broadcast limit use a sort-merge join, so AQE can split skewed partitions.
    """
    return (
        F.broadcast(rows) if size <= (limit or BROADCAST_ROWS) else rows.hint("merge")
    )


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation to truncate its lineage.

    If ``keep`` is set, only that many of the latest checkpoints are retained on disk.
    """

    def __init__(
        self, label: str, keep: int | None = None, compression: str | None = None
    ):
        self._label = label
        self._keep = keep
        self._compression = compression
        self._folders: deque[Folder] = deque()

    def save(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the rows and read them back, observing aggregate ``metrics`` during the write."""
        spark = rows.sparkSession
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        folder = Folder(spark, scratch_folder(spark, self._label))
        folder.fill(
            lambda path: rows.write.parquet(path, compression=self._compression)
        )
        self._folders.append(folder)
        if self._keep and len(self._folders) > self._keep:
            self._folders.popleft().discard()
        checkpoint_df = spark.read.schema(rows.schema).parquet(folder.path)
        return checkpoint_df, observation.get if metrics else {}

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Checkpoint a DataFrame and return it with its row count."""
        checkpoint_df, metrics = self.save(rows, size=F.count("*"))
        return checkpoint_df, metrics["size"]

    def discard(self) -> None:
        """Delete all checkpoints. Call only once nothing reads from them."""
        while self._folders:
            self._folders.popleft().discard()
