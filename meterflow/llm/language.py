"""Language identification by selecting the PPM model that encodes a text in the fewest bits."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import sizes_to_offsets, row_sums
from meterflow.llm.corpus import text_bytes
from meterflow.llm.ppm import MAX_ORDER, ContextTree, encode_byte_ngrams
from meterflow.llm.tasks import CHUNK_BYTES, Columns, collect_batch, map_chunks
from meterflow.llm.texts import LETTERS, Texts
from meterflow.operators.ordered import add_row_numbers
from meterflow.sources.scratch import IterationCheckpointer

UNDETERMINED = "und"

_NODE_BITS = 8 * (MAX_ORDER + 1) + 1
_LOWERCASE_LETTER_TABLE = bytes(
    byte if byte in LETTERS else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length in bits for each text (rows) and language (columns)."""
        node_indices, nodes = pd.factorize(
            encode_byte_ngrams(texts, self.order), sort=True
        )
        costs = (tree.code_lengths(nodes) for tree in self.trees.values())
        return np.column_stack(
            [row_sums(cost[node_indices], texts.offsets) for cost in costs]
        )


def train_language_models(
    docs: DataFrame, order: int = 3, max_nodes: int = 4_000_000
) -> LanguageModels:
    """Train one PPM model per ``lang`` by counting the byte contexts in each full ``text``.

    All byte n-grams are kept if the trees fit within ``max_nodes`` in total. Otherwise the largest
    trees are pruned just enough to fit, least frequent n-grams first. Rows with a null language or
    no letters are ignored, and duplicate rows are counted each time they occur.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    examples = docs.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    schema = "lang string, node bigint, count bigint"
    markers = F.array(
        *(F.lit(256**size).cast("bigint") for size in range(1, order + 2))
    )
    total_count = F.sum("count").alias("count")
    checkpointer = IterationCheckpointer("contexts")
    counts, _ = checkpointer.save(
        map_chunks(examples, partial(_count_nodes, order), schema, size=2 * CHUNK_BYTES)
        .groupBy("lang", "node")
        .agg(total_count)
        .withColumn("marker", F.explode(markers))
        .where("node >= marker")
        .groupBy("lang", F.expr("node % marker + marker as node"))
        .agg(total_count)
    )
    tree_sizes = dict(counts.groupBy("lang").count().take(max_nodes))
    if sum(tree_sizes.values()) > max_nodes:
        counts = _select_top_nodes(counts, tree_sizes, max_nodes)
    counts_batch = collect_batch(counts)
    checkpointer.discard()
    trees = {}
    for language in sorted(tree_sizes):
        lang_counts = counts_batch.filter(pc.equal(counts_batch["lang"], language))
        trees[language] = ContextTree(
            lang_counts["node"].to_numpy(), lang_counts["count"].to_numpy()
        )
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Classify each full ``text``, returning ``doc_id``, ``lang_pred``, ``score`` and ``bits``.

    ``bits`` is the exact code length of the text's words in the predicted language, and ``score``
    is that language's posterior probability under a uniform prior. Ties resolve to the first
    language by name. Null texts and texts without letters are ``UNDETERMINED`` with a score of 0,
    as are all texts if no language was trained. Duplicate rows and null ids each produce their own
    row. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    has_letter = F.col("text").rlike(r"\p{L}").eqNullSafe(True).alias("has_letter")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text"), has_letter
    )
    schema = "doc_id bigint, lang_pred string, score double, bits double"
    return map_chunks(
        texts,
        lambda batch: _predict(broadcast_models.value, batch),
        schema,
        size=2 * CHUNK_BYTES,
    )


def _count_nodes(order: int, batch: pa.RecordBatch) -> Columns:
    texts = _normalize_texts(batch)
    languages = batch["lang"].dictionary_encode()
    language_ids = languages.indices.to_numpy().astype(np.int64) << _NODE_BITS
    keys = encode_byte_ngrams(texts, order) | np.repeat(
        language_ids, np.diff(texts.offsets)
    )
    keys, counts = pc.value_counts(keys).flatten()
    language_ids, nodes = np.divmod(keys.to_numpy(), 1 << _NODE_BITS)
    return {
        "lang": languages.dictionary.take(language_ids),
        "node": nodes,
        "count": counts,
    }


def _select_top_nodes(
    counts: DataFrame, tree_sizes: Mapping[str, int], max_nodes: int
) -> DataFrame:
    """Keep the most frequent nodes of each language, up to ``max_nodes`` in total.

    Languages get equal quotas, and quota unused by small trees is redistributed to the others.
    Ties favor the shorter n-gram, so all substrings of a retained node are also retained.
    """
    quotas, remaining = {}, max_nodes
    for language in sorted(tree_sizes, key=lambda name: (tree_sizes[name], name)):
        quotas[language] = min(
            tree_sizes[language], remaining // (len(tree_sizes) - len(quotas))
        )
        remaining -= quotas[language]
    quotas_df = counts.sparkSession.createDataFrame(
        list(quotas.items()), "lang string, share bigint"
    )
    ranked = counts.withColumn("rarity", -F.col("count"))
    ranked = add_row_numbers(ranked, ["lang"], ["rarity", "node"], "place")
    return (
        ranked.join(F.broadcast(quotas_df), "lang")
        .where("place <= share")
        .select(*counts.columns)
    )


def _predict(models: LanguageModels, batch: pa.RecordBatch) -> Columns:
    labels = np.array([*models.trees, UNDETERMINED], object)
    is_classifiable = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
        models.trees
    )
    bits = (
        models.code_lengths(_normalize_texts(batch))
        if models.trees
        else np.zeros((len(batch), 1))
    )
    min_bits = bits.min(axis=1)
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": labels[np.where(is_classifiable, bits.argmin(axis=1), -1)],
        "score": is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits": pa.array(min_bits, mask=~is_classifiable),
    }


def _normalize_texts(batch: pa.RecordBatch) -> Texts:
    """Lowercase and collapse non-letters to single spaces, as markup carries no language signal."""
    texts = Texts.of(batch).translated(_LOWERCASE_LETTER_TABLE)
    is_letter = texts.data != ord(" ")
    follows_letter = np.append(False, is_letter)
    follows_letter[texts.offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    return Texts(texts.data[keep_mask], sizes_to_offsets(texts.count(keep_mask)))
