import numpy as np
import pytest

from meterflow.llm import queries
from meterflow.llm.alignment import align
from meterflow.llm.corpus import read_table
from meterflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.llm.brute_force import alignment_score
from tests.llm.builders import TextGenerator, benchmark, documents, make_edge_case_texts
from tests.support import collect_sorted_tuples


def test_alignment_scores_match_brute_force():
    rng = np.random.default_rng(0)
    items = rng.integers(6, size=(200, 12))
    passages = rng.integers(6, size=(200, 30))
    for item, passage, score, start, end in zip(
        items, passages, *align(items, passages)
    ):
        assert (
            score
            == alignment_score(item, passage)
            == alignment_score(item, passage[start:end])
        )


def test_detects_edited_copies_with_scores_matching_full_alignment(spark):
    gen = TextGenerator(1)
    items = [gen.words(40) for _ in range(20)]
    copies = [
        items[0],
        gen.edited(" ".join(items[1]), 10).split(),
        [word for index, word in enumerate(items[2]) if index % 5],
        [
            token
            for n, word in enumerate(items[3])
            for token in ([word] if n % 4 else ["also", word])
        ],
        items[4][20:] + items[4][:20],
        items[5][10:23],
    ]
    clean = [items[6][10:18], items[7][::-1], *(gen.words(300) for _ in range(100))]
    texts = [
        [*gen.words(50), "x", *words, "x", *gen.words(50)] for words in copies + clean
    ]
    docs = documents(spark, [" ".join(words) for words in texts])
    benchmark_df = benchmark(spark, [" ".join(item) for item in items])
    expected = [(n, n, alignment_score(items[n], texts[n])) for n in range(len(copies))]
    for block_bytes in (2000, 10**6):
        matches_df = find_contamination(docs, benchmark_df, block_bytes=block_bytes)
        assert (
            collect_sorted_tuples(matches_df, "doc_id", "item_id", "score") == expected
        )


def test_detects_item_present_in_most_documents(spark):
    gen = TextGenerator(2)
    item = gen.words(40)
    texts = [f"{gen.text(20)} {' '.join(item[:15])}" for _ in range(500)]
    matches_df = find_contamination(
        documents(spark, texts), benchmark(spark, [" ".join(item)])
    )
    assert collect_sorted_tuples(matches_df, "doc_id") == [
        (doc_id,) for doc_id in range(500)
    ]


@pytest.mark.parametrize(("verbatim", "repeats"), [(300, 1), (0, 100)])
def test_detects_edited_copies_regardless_of_item_frequency(spark, verbatim, repeats):
    # The benchmark items and their corrupted copies are synthetic.
    items = {step: [f"item{step}word{n}" for n in range(40)] for step in range(4, 9)}
    texts, expected = [], []
    for step, item in items.items():
        edited = [word if (n + 1) % step else "changed" for n, word in enumerate(item)]
        for words, n_copies in ((item, verbatim), (edited, repeats)):
            score = alignment_score(item, words)
            expected += [(len(texts) + n, step, score) for n in range(n_copies)]
            texts += [" ".join(words)] * n_copies
    docs = documents(spark, [*texts, TextGenerator(4).text(40)])
    benchmark_df = benchmark(
        spark, [" ".join(item) for item in items.values()], list(items)
    )
    assert (
        collect_sorted_tuples(
            find_contamination(docs, benchmark_df), "doc_id", "item_id", "score"
        )
        == expected
    )
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark_df), "doc_id") == [
        (len(texts),)
    ]


def test_handles_edge_cases_and_long_items_and_reports_match_offsets(spark):
    gen = TextGenerator(3)
    long_item = gen.words(1000)
    question = "Which made-up river crosses Öland?"
    variant = "WHICH made up\nriver, crosses Öland"
    tail = " ".join(long_item[-20:])
    texts = [
        f"é {variant}!",
        f"{make_edge_case_texts()[-1]} {tail}",
        question,
        *make_edge_case_texts(),
    ]
    docs = documents(spark, texts, [0, 1, None, *range(2, len(texts) - 1)])
    items = [question, question, " ".join(long_item), None, "", "one two", question]
    benchmark_df = benchmark(spark, items, [5, 5, 6, 7, 8, 9, None])
    actual = collect_sorted_tuples(flag_contamination(docs, benchmark_df))
    n_bytes = len(texts[1].encode())
    assert actual[:3] == [
        (None, True, 5, 12, 1, 0, len(question.encode()) - 1),
        (0, True, 5, 12, 1, 3, 3 + len(variant.encode())),
        (1, True, 6, 40, 20 / 128, n_bytes - len(tail.encode()), n_bytes),
    ]
    assert [row[1] for row in actual[3:]] == [False] * len(make_edge_case_texts())
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_tuples(docs.filter("doc_id > 1"))
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(texts)


def test_query_flags_only_documents_containing_a_benchmark_item(spark, data_dir):
    items = [
        text
        for (text,) in collect_sorted_tuples(
            read_table(spark, data_dir, "benchmark"), "text"
        )
    ]
    docs = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        collect_sorted_tuples(
            queries.decontamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_finds_all_pairs_when_many_items_and_documents_share_a_preamble(spark):
    gen = TextGenerator(11)
    preamble = " ".join(f"instruction{i}" for i in range(16))
    benchmark_df = benchmark(spark, [f"{preamble} question{i}" for i in range(500)])
    docs = documents(
        spark, [f"{preamble} {gen.text(3)}" for _ in range(200)] + [gen.text(50)]
    )
    counts_df = (
        find_contamination(docs.coalesce(1), benchmark_df)
        .groupBy("doc_id", "score")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [(i, 32, 500) for i in range(200)]
