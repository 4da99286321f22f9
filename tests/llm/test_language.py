from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import queries
from meterflow.llm.corpus import read_table
from meterflow.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_models,
)
from tests.llm.brute_force import ppm_bits
from tests.llm.builders import TextGenerator, documents, make_edge_case_texts, make_df
from tests.support import collect_sorted_tuples


def make_examples_df(spark, rows):
    return make_df(spark, {"lang": pa.string(), "text": pa.string()}, rows)


@pytest.mark.parametrize("order", [0, 3, 5])
def test_code_lengths_match_brute_force_ppm(spark, order):
    generators = {"aa": TextGenerator(1), "bb": TextGenerator(2)}
    training = {
        lang: [gen.text(n) for n in (1, 40, 300)] for lang, gen in generators.items()
    }
    rows = [(lang, text) for lang, texts in training.items() for text in texts]
    models = train_language_models(
        make_examples_df(spark, [*rows, (None, "zz"), ("cc", None)]), order
    )
    texts = [generators["aa"].text(50), generators["bb"].text(50), "q", "zq日 ab"]
    actual = collect_sorted_tuples(identify_languages(documents(spark, texts), models))
    for (_, lang_pred, score, bits), text in zip(actual, texts, strict=True):
        costs = {
            lang: ppm_bits(
                [example.encode() for example in examples], text.encode(), order
            )
            for lang, examples in training.items()
        }
        assert lang_pred == min(costs, key=costs.get) and bits == pytest.approx(
            costs[lang_pred]
        )
        assert score == pytest.approx(
            1 / sum(2 ** (bits - cost) for cost in costs.values())
        )


def test_pruned_tree_probabilities_sum_to_one(spark):
    gen = TextGenerator(3)
    models = train_language_models(
        make_examples_df(spark, [("aa", gen.text(5000))]), max_nodes=2000
    )
    for context in (
        b"",
        b"a",
        b"zzz",
        *(word.encode()[:3] for word in gen.vocabulary[:20]),
    ):
        nodes = int.from_bytes(b"\1" + context) * 256 + np.arange(256)
        assert np.exp2(-models.trees["aa"].code_lengths(nodes)).sum() == pytest.approx(
            1
        )


def test_prunes_only_nodes_in_excess_of_max_nodes(spark):
    texts = {"aa": TextGenerator(5).text(3000), "bb": "a tiny tree"}
    encoded = {lang: text.encode() for lang, text in texts.items()}
    sizes = {
        lang: len(
            {data[n : n + size] for size in range(1, 5) for n in range(len(data))}
        )
        for lang, data in encoded.items()
    }
    training_df = make_examples_df(spark, texts.items())
    total_nodes = sum(sizes.values())
    unpruned = train_language_models(training_df, max_nodes=total_nodes)
    sample = TextGenerator(5).text(20)
    [(bits,)] = collect_sorted_tuples(
        identify_languages(documents(spark, [sample]), unpruned), "bits"
    )
    assert bits == pytest.approx(ppm_bits([encoded["aa"]], sample.encode(), 3))
    pruned = train_language_models(training_df, max_nodes=total_nodes - 10)
    pruned_sizes = {lang: len(tree._nodes) - 1 for lang, tree in pruned.trees.items()}
    assert pruned_sizes == {"aa": sizes["aa"] - 10, "bb": sizes["bb"]}


def test_handles_edge_case_texts_ties_and_empty_training_set(spark):
    texts = [*make_edge_case_texts(), "12 € 😀"]
    docs = documents(spark, texts, [None, 0, 0, *range(3, len(texts))])
    models = train_language_models(
        make_examples_df(spark, [("bb", "the same"), ("aa", "THE, same")])
    )
    actual = [
        row[1:3] for row in collect_sorted_tuples(identify_languages(docs, models))
    ]
    letter_flags = [any(map(str.isalpha, text or "")) for text in texts]
    assert actual == [
        ("aa", 0.5) if has_letter else (UNDETERMINED, 0) for has_letter in letter_flags
    ]
    untrained_df = identify_languages(
        docs, train_language_models(make_examples_df(spark, []))
    )
    assert set(collect_sorted_tuples(untrained_df, "lang_pred", "score", "bits")) == {
        (UNDETERMINED, 0, None)
    }


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.language_id(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    outcomes = Counter(
        pred == label
        for pred, label in collect_sorted_tuples(joined_df, "lang_pred", "lang")
    )
    assert outcomes.total() > 250 and outcomes[True] > 0.99 * outcomes.total()
