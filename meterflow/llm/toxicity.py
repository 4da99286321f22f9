"""Toxicity classifier chain that predicts each category from words and the preceding categories."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import (
    from_lists,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    unique_per_row,
    row_sums,
    to_lists,
)
from meterflow.llm.classifier_chain import (
    Examples,
    LinearClassifier,
    fit_chain,
    predict_chain,
)
from meterflow.llm.corpus import bounded_sample, select_id_and_bytes
from meterflow.llm.tasks import Columns, collect_batch, map_chunks
from meterflow.llm.texts import DIGITS, LETTERS, Spans, Texts, ngrams
from meterflow.sources.scratch import IterationCheckpointer

# Word prefixes of these byte lengths are also used as terms, so inflected forms share features.
STEM_BYTES = range(4, 9)

_STYLE_BYTES = 3
_WORD_SHAPE_TABLE = bytes.maketrans(
    LETTERS + DIGITS, bytes(b"aA"[bytes([byte]).isupper()] for byte in LETTERS + DIGITS)
)


@dataclass(frozen=True)
class ToxicityModel:
    categories: Sequence[str]
    vocabulary: pd.Index
    chain: Sequence[LinearClassifier]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    max_terms: int = 50_000,
    folds: int = 3,
) -> ToxicityModel:
    """Train a classifier chain on the 0/1 ``categories`` columns of ``labels``, in that order.

    At most ``max_examples`` label rows are sampled by hash. Spark counts the terms in their texts
    and selects the ``max_terms`` most predictive of any category; the linear models are fitted on
    those terms only. Identical texts are deduplicated to prevent leakage across folds, and
    conflicting labels resolve to 1. A null label excludes the example from that category only.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    labeled = labels.select(
        "doc_id", *(F.col(name).cast("double") for name in categories)
    )
    labeled = labeled.toDF("doc_id", *label_cols).dropna(how="all", subset=label_cols)
    checkpointer = IterationCheckpointer("toxicity")
    sample, base_rates = checkpointer.save(
        select_id_and_bytes(docs)
        .join(
            F.broadcast(bounded_sample(labeled, labeled.count(), max_examples)),
            "doc_id",
        )
        .groupBy("text")
        .agg(*(F.max(name).alias(name) for name in label_cols))
        .withColumn("draw", F.xxhash64("text")),
        **{name: F.avg(name) for name in label_cols},
    )
    vocabulary = _choose_vocabulary(sample, base_rates, max_terms)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        batch_examples = _build_examples(vocabulary, batch)
        terms = to_lists(batch_examples.terms.astype(np.int32), batch_examples.offsets)
        return {"terms": terms} | {name: batch[name] for name in ("draw", *label_cols)}

    schema = ", ".join(
        ["terms array<int>", "draw bigint", *(f"{name} double" for name in label_cols)]
    )
    rows = collect_batch(map_chunks(sample, featurize_batch, schema)).sort_by("draw")
    checkpointer.discard()
    targets = [rows[name].to_numpy(zero_copy_only=False) for name in label_cols]
    examples = Examples(*from_lists(rows["terms"]))
    fold_ids = rows["draw"].to_numpy() % folds
    chain = fit_chain(examples, targets, fold_ids, len(vocabulary))
    return ToxicityModel(tuple(categories), vocabulary, chain)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id`` and the ``<category>_probability`` columns.

    A null or empty text scores the same as a text with no in-vocabulary terms. A category with no
    training labels scores 0.5. Duplicate rows and rows with null ids are preserved. Other columns
    are ignored, and empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    probability_cols = [f"{category}_probability" for category in model.categories]

    def score_batch(batch: pa.RecordBatch) -> Columns:
        examples = _build_examples(model_bc.value.vocabulary, batch)
        probabilities = predict_chain(model_bc.value.chain, examples)
        return {"doc_id": batch["doc_id"]} | dict(zip(probability_cols, probabilities))

    schema = ", ".join(
        ["doc_id bigint", *(f"`{name}` double" for name in probability_cols)]
    )
    return map_chunks(select_id_and_bytes(docs), score_batch, schema)


def _choose_vocabulary(
    sample: DataFrame, base_rates: dict[str, float | None], max_terms: int
) -> pd.Index:
    """Select the terms whose positive rate most exceeds any category's base rate, by z-score."""

    def z_score(name: str) -> Column:
        rate = base_rates[name] or 0.0
        doc_freq = F.col("texts")
        return F.try_divide(
            F.col(name) - doc_freq * rate, F.sqrt(doc_freq * rate * (1 - rate))
        )

    count_cols = ("texts", *base_rates)
    schema = ", ".join(["term bigint", *(f"{name} double" for name in count_cols)])
    top_terms = (
        map_chunks(sample, partial(_count_terms, list(base_rates)), schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("z_score", F.array_max(F.array(*map(z_score, base_rates))))
        .where("texts > 1 and z_score > 0")
        .orderBy(F.desc("z_score"), "term")
        .limit(max_terms)
    )
    return pd.Index(
        np.sort(collect_batch(top_terms.select("term"))["term"]).view(np.uint64)
    )


def _count_terms(names: Sequence[str], batch: pa.RecordBatch) -> Columns:
    terms, offsets = unique_per_row(*_extract_terms(batch))
    (inverse, unique_terms), row_indices = pd.factorize(terms), offsets_to_row_indices(
        offsets
    )
    positives = {
        name: np.bincount(inverse, batch[name].fill_null(0).to_numpy()[row_indices])
        for name in names
    }
    return {
        "term": unique_terms.view(np.int64),
        "texts": np.bincount(inverse),
        **positives,
    }


def _build_examples(vocabulary: pd.Index, batch: pa.RecordBatch) -> Examples:
    terms, offsets = _extract_terms(batch)
    term_ids = vocabulary.get_indexer(terms)
    in_vocabulary = term_ids >= 0
    return Examples(
        *unique_per_row(
            term_ids[in_vocabulary], sizes_to_offsets(row_sums(in_vocabulary, offsets))
        )
    )


def _extract_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed word, stem and style features, with per-text offsets."""
    texts = Texts.of(batch)
    words = texts.bare_words()
    terms = np.column_stack(
        [
            words.hashes,
            *_extract_stems(texts, words),
            _extract_style_features(texts, words),
        ]
    )
    return terms.ravel(), terms.shape[1] * words.offsets


def _extract_stems(texts: Texts, words: Spans) -> Iterator[np.ndarray]:
    """Yield stem hashes for each prefix length, falling back to the word hash for shorter words.

    One word may share a prefix with an insult by chance, but several rarely do. A stem that already
    occurred in a different word of the same text is therefore emitted as a separate term.
    """
    prefixes = texts.lowered().eights()[words.starts]
    lengths = words.ends - words.starts
    row_salts = mix64(offsets_to_row_indices(words.offsets).view(np.uint64))

    def is_duplicate_in_text(hashes: np.ndarray) -> np.ndarray:
        return pd.Series(hashes + row_salts).duplicated().to_numpy()

    is_new_word = ~is_duplicate_in_text(words.hashes)
    for size in STEM_BYTES:
        stems = np.where(
            lengths >= size, mix64((prefixes << 64 - 8 * size) + size), words.hashes
        )
        yield stems + (is_new_word & is_duplicate_in_text(stems))


def _extract_style_features(texts: Texts, words: Spans) -> np.ndarray:
    """Hash each word's final-letter case, trailing punctuation and its text's repetition flag."""
    bigrams = ngrams(words.hashes, words.offsets, 2)
    is_repetitive = 2 * np.diff(
        unique_per_row(bigrams.hashes, bigrams.offsets)[1]
    ) < np.diff(bigrams.offsets)
    row_indices = offsets_to_row_indices(words.offsets)
    ending_lengths = np.minimum(
        texts.offsets[row_indices + 1] - words.ends + 1, _STYLE_BYTES
    ).view(np.uint64)
    endings = (
        texts.translated(_WORD_SHAPE_TABLE).eights()[words.ends - 1]
        << 64 - 8 * ending_lengths
    )
    return mix64(endings + is_repetitive[row_indices])
