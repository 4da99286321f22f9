"""Tests for the toxicity classifier. All insults and threats are synthetic nonsense words."""

from collections import Counter

import numpy as np

from meterflow.llm.classifier_chain import Examples, fit_chain, predict_chain
from meterflow.llm.corpus import read_table
from meterflow.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.builders import TextGenerator, documents, labels, make_edge_case_texts
from tests.support import collect_sorted_tuples

INSULTS = [f"{stem}wax" for stem in ("zy", "qu", "vh", "jj", "cw", "xy")]
THREATS = ["zzhackz", "qqchopq"]


def make_labelled_comments(gen, count):
    """Yield (text, insult, threat, toxic) tuples with 0/1 labels; toxic means insult or threat."""
    for _ in range(count):
        has_insult = gen.dice.random() < 0.2
        has_threat = gen.dice.random() < 0.1
        words = gen.words(gen.dice.randint(5, 80))
        words += gen.dice.sample(INSULTS, 2 * has_insult) + gen.dice.sample(
            THREATS, has_threat
        )
        yield " ".join(words), int(has_insult), int(has_threat), int(
            has_insult or has_threat
        )


def test_predicts_each_category_on_unseen_and_edge_case_texts(spark):
    gen = TextGenerator(1)
    categories = ("insult", "threat", "toxic")
    texts, *columns = zip(
        *make_labelled_comments(gen, 600), (None, 0, None, 0), ("", None, None, None)
    )
    labels_df = labels(spark, **dict(zip(categories, columns)))
    model = train_toxicity_model(
        documents(spark, texts), labels_df, categories, max_examples=500
    )
    assert min(model.chain[-1].weights[-2:]) > 1

    padded_insult = f"{'1 2 3 ' * 300_000} {INSULTS[0].upper()}ES, {INSULTS[1]}ing!"
    cases = [
        *make_labelled_comments(gen, 200),
        (padded_insult, 1, 0, 1),
        *((t, 0, 0, 0) for t in make_edge_case_texts(100)),
    ]
    ids = [*range(201), *[999] * len(make_edge_case_texts())]
    scores = collect_sorted_tuples(
        score_toxicity(documents(spark, [case[0] for case in cases], ids), model)
    )
    assert [tuple(round(p) for p in row[1:]) for row in scores] == [
        case[1:] for case in cases
    ]


def test_stem_in_distinct_words_scores_higher_than_in_one_repeated_word(spark):
    gen = TextGenerator(2)

    def make_comment(is_toxic):
        first, second = (f"qxzzvwkj{gen.dice.getrandbits(40):x}" for _ in range(2))
        return f"{gen.text(20)} {first} {gen.text(20)} {second if is_toxic else first}"

    targets = [int(i % 4 == 0) for i in range(300)]
    docs = documents(spark, [make_comment(target) for target in targets])
    model = train_toxicity_model(docs, labels(spark, toxic=targets[:200]), ["toxic"])
    assert [
        round(probability)
        for _, probability in collect_sorted_tuples(score_toxicity(docs, model))
    ] == targets


def test_chain_gives_low_weight_to_overfitted_upstream_classifier():
    rng, count = np.random.default_rng(0), 240
    groups = np.arange(count) // 4
    noise = rng.integers(2, size=count // 4)[groups].astype(float)
    examples = Examples(groups, np.arange(count + 1))
    chain = fit_chain(examples, [noise, noise], groups % 3, vocabulary_size=count // 4)
    assert (predict_chain(chain, examples)[0].round() == noise).all()
    assert chain[1].weights[-1] < 1
    leaky_chain = fit_chain(
        examples, [noise, noise], np.arange(count) % 4, vocabulary_size=count // 4
    )
    assert leaky_chain[1].weights[-1] > 3


def test_all_predictive_terms_get_nonzero_weights_in_large_vocabulary():
    n_predictive, repeats = 2000, 6
    terms = np.repeat(np.arange(3 * n_predictive), repeats)
    examples = Examples(terms, np.arange(len(terms) + 1))
    targets = 1.0 * (terms < n_predictive)
    [classifier] = fit_chain(
        examples, [targets], terms % 3, vocabulary_size=3 * n_predictive
    )
    assert np.count_nonzero(classifier.weights[:-1]) == n_predictive
    assert (classifier.predict(examples).round() == targets).all()


def test_probability_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, ["some words", None], [None, 1])
    model = train_toxicity_model(docs, labels(spark, toxic=[]), ["toxic"])
    assert collect_sorted_tuples(score_toxicity(docs, model)) == [(None, 0.5), (1, 0.5)]


def test_held_out_accuracy(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    docs, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.selectExpr("doc_id", "1 - quality as spam", "toxic")
    model = train_toxicity_model(
        docs, labels_df.filter("doc_id % 5 > 0"), ["spam", "toxic"]
    )
    scores_df = score_toxicity(docs, model).join(
        labels_df.filter("doc_id % 5 = 0"), "doc_id"
    )
    for name in ("spam", "toxic"):
        confusion = Counter(
            collect_sorted_tuples(
                scores_df.selectExpr(name, f"{name}_probability > 0.5")
            )
        )
        assert confusion[1, True] > 0.8 * (
            confusion[1, True] + confusion[1, False]
        ), confusion
        assert confusion[0, True] < 0.01 * confusion[0, False], confusion
