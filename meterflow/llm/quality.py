"""Quality filter: two fixed rules, then an isolation forest over the rule statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import sizes_to_offsets
from meterflow.llm.corpus import bounded_sample, join_by_id
from meterflow.llm.isolation_forest import IsolationForest
from meterflow.llm.rule_statistics import COUNT_COLUMNS, compute_rule_statistics
from meterflow.llm.tasks import Batches, Columns, collect_batch, map_partitions
from meterflow.sources.scratch import IterationCheckpointer

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_EXAMPLES = 32
UNCALIBRATED_THRESHOLD = 0.85

_SCORE_STEPS = 1000
# Pseudocounts added before computing ratios, so that short texts are not outliers by chance.
_PRIOR = {"n_words": 20, "word_chars": 100, "n_lines": 20}
# Isolation forest features as (numerator, denominator) pairs. All ratios are between 0 and 1.
_RATIOS = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_letterless_words", "n_words"),
    ("n_doubled_words", "n_words"),
)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = 100,
    samples_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each row's rule statistics, with ``base_failed``, ``anomaly_score`` and ``kept``.

    A text fails the base rules if it has fewer than ten words, or over 20% of them are in repeated
    n-grams. Other texts are kept if their anomaly score is below a threshold, chosen to minimize
    misclassifications on all ``labels`` (``doc_id``, and ``quality`` as 1 for good or 0 for bad).
    The forest is trained on at most ``num_trees * samples_per_tree`` documents labeled good, because
    common kinds of low-quality text would otherwise be scored as inliers.

    Null and empty texts fail the base rules. Duplicate rows and null ids each get an output row.
    Null labels are ignored. With fewer than ``MIN_EXAMPLES`` good examples the forest is trained on
    documents regardless of label, and unless both classes are present the threshold is
    ``UNCALIBRATED_THRESHOLD``. A score equal to the threshold is rejected. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    word_count = F.col("n_words")
    checkpointer = IterationCheckpointer("quality", keep=1)
    fails_base_rules = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    passes_base_rules = ~F.col("base_failed")
    stats, _ = checkpointer.save(
        compute_rule_statistics(docs).withColumn("base_failed", fails_base_rules)
    )
    sample = _sample_inliers(
        stats.filter(passes_base_rules), labels, num_trees * samples_per_tree
    )
    forest = IsolationForest.fit(
        _extract_features(collect_batch(sample)), num_trees, samples_per_tree, seed
    )

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            columns = dict(zip(batch.column_names, batch.columns))
            yield columns | {"anomaly_score": forest.score(_extract_features(batch))}

    schema = f"{stats.schema.toDDL()}, anomaly_score double"
    scored, _ = checkpointer.save(map_partitions(stats, score_batches, schema))
    threshold = calibrate_threshold(scored.filter(passes_base_rules), labels)
    return scored.withColumn(
        "kept", passes_base_rules & (F.col("anomaly_score") < threshold)
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that ``score_quality`` rejects, along with any rows that share their ids."""
    return join_by_id(
        docs, score_quality(docs, labels).filter("not kept").select("doc_id"), "anti"
    )


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the median of the ``anomaly_score`` thresholds that minimize misclassifications."""
    quality = F.col("quality").cast("int")
    histogram = (
        scored.select("doc_id", "anomaly_score")
        .join(labels.select("doc_id", "quality"), "doc_id")
        .groupBy(F.floor(F.col("anomaly_score") * _SCORE_STEPS))
        .agg(F.count_if(quality == 1), F.count_if(quality == 0))
    )
    good_counts, bad_counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for score_bin, good_count, bad_count in histogram.collect():
        good_counts[score_bin], bad_counts[score_bin] = good_count, bad_count
    if not good_counts.any() or not bad_counts.any():
        return UNCALIBRATED_THRESHOLD
    error_counts = (
        sizes_to_offsets(bad_counts) + good_counts.sum() - sizes_to_offsets(good_counts)
    )
    best_bins = np.flatnonzero(error_counts == error_counts.min())
    return float(best_bins[len(best_bins) // 2]) / _SCORE_STEPS


def _sample_inliers(
    candidates: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    good_ids = labels.filter(F.col("quality").cast("int") == 1).select("doc_id")
    inliers = candidates.join(
        F.broadcast(bounded_sample(good_ids, good_ids.count(), sample_size)),
        "doc_id",
        "semi",
    )
    count = inliers.count()
    if count < MIN_EXAMPLES:
        inliers, count = candidates, candidates.count()
    return bounded_sample(inliers, count, sample_size)


def _extract_features(batch: pa.RecordBatch) -> np.ndarray:
    counts = {
        name: batch[name].to_numpy() + _PRIOR.get(name, 0) for name in COUNT_COLUMNS
    }
    return np.column_stack(
        [counts[numerator] / counts[denominator] for numerator, denominator in _RATIOS]
    )
