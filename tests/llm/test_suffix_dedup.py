import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import queries, suffix_dedup
from meterflow.llm.corpus import read_table
from meterflow.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans
from meterflow.llm.suffix_sort import multikey_quicksort
from tests.llm.brute_force import repeated_spans
from tests.llm.builders import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    documents,
    make_edge_case_texts,
)
from tests.support import collect_dicts, collect_sorted_tuples


def assert_dedup_matches_brute_force(spark, texts, length, **kwargs):
    actual = collect_dicts(
        find_repeated_spans(documents(spark, texts), length, **kwargs)
    )
    actual.sort(key=lambda row: row["doc_id"])
    spans = [[(span["start"], span["end"]) for span in row["spans"]] for row in actual]
    assert list(zip(spans, (row["kept"] for row in actual))) == repeated_spans(
        texts, length
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
def test_multikey_quicksort_orders_by_bytes(count):
    tokens = np.random.default_rng(count).choice(
        np.array([0, 1, 2**63], "u8"), (count, 6)
    )
    rows = tokens.view(np.uint8)
    order = multikey_quicksort(rows)
    assert sorted(order) == list(range(count))
    assert [rows[index].tobytes() for index in order] == sorted(
        row.tobytes() for row in rows
    )


def test_handles_edge_case_texts(spark):
    assert_dedup_matches_brute_force(spark, make_edge_case_texts(), 200)


def test_matches_require_min_length_and_do_not_cross_document_boundaries(spark):
    rng = TextGenerator(3).dice

    def random_hex(size):
        return rng.randbytes(size).hex()[:size]

    short = random_hex(199)
    exact = random_hex(200)
    split = random_hex(300)
    intra_doc = random_hex(230)
    boundary = random_hex(200)
    texts = [
        f"<{short}>",
        f"[{short}]",
        f"<{exact}>",
        exact,
        split,
        split[:150],
        split[150:],
    ]
    texts += [
        f"{intra_doc}-{intra_doc}",
        random_hex(65_536 - 100) + f"<{boundary}>" + random_hex(70_000),
        f"[{boundary}]",
    ]
    assert [len(spans) for spans, _ in repeated_spans(texts, 200)] == [
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        2,
        1,
        1,
    ]
    assert_dedup_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("length, max_splitters", [(13, 1000), (60, 3)])
def test_matches_across_many_bucket_boundaries(
    spark, monkeypatch, length, max_splitters
):
    monkeypatch.setattr(suffix_dedup, "MAX_SPLITTERS", max_splitters)
    monkeypatch.setattr(suffix_dedup, "BROADCAST_IDS", 1)
    rng = TextGenerator(length).dice
    parts = [
        "".join(rng.choices("ab\0", k=rng.randint(2, length // 2))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(60)]
    assert_dedup_matches_brute_force(spark, texts, length, bucket_suffixes=64)


def test_duplicates_and_frequent_passages_do_not_skew_buckets(spark, monkeypatch):
    gen = TextGenerator(4)
    bucket_sizes = []
    map_groups = suffix_dedup.map_groups

    def record_bucket_sizes(blocks_df, *args):
        bucket_sizes.extend(
            size
            for _, size in collect_sorted_tuples(
                blocks_df.groupBy("bucket").sum("count")
            )
        )
        return map_groups(blocks_df, *args)

    monkeypatch.setattr(suffix_dedup, "map_groups", record_bucket_sizes)
    passage, original = gen.text(25), gen.text(45)
    texts = [original] * 900 + [
        f"{gen.text(9)} {passage} {gen.text(9)}" for _ in range(900)
    ]
    assert_dedup_matches_brute_force(spark, texts, 200, bucket_suffixes=256)
    # A bucket between two frequent suffixes gets some occurrences of each, but never all 900 of one.
    assert max(bucket_sizes) < 3 * 256


def test_deduplicates_by_text_regardless_of_null_or_duplicate_ids(spark):
    gen = TextGenerator(5)
    duplicate, unique = gen.text(50), gen.text(50)
    docs = documents(
        spark, [duplicate, duplicate, unique, duplicate, "short"], [0, 0, 0, None, None]
    )
    expected = [(None, b""), (None, b"short"), (0, b""), (0, b""), (0, unique.encode())]
    assert (
        collect_sorted_tuples(find_repeated_spans(docs), "doc_id", "kept") == expected
    )
    with pytest.raises(ValueError, match="length must be"):
        find_repeated_spans(docs, length=7)


def test_removal_preserves_character_boundaries_and_columns(spark, plan_of):
    passage = TextGenerator(6).text(60)
    texts = [f"é{passage}é", f"©{passage}è", f" {passage}\n", None, "", " "]
    docs = documents(spark, texts).withColumn("n_chars", F.lit(-1).cast("bigint"))
    deduped_df = remove_repeated_spans(docs)
    assert deduped_df.dtypes == docs.dtypes and "Python" not in plan_of(deduped_df)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_chars") == [
        (0, "éé", 2),
        (1, "©è", 2),
        *((doc_id, texts[doc_id], -1) for doc_id in (3, 4, 5)),
    ]
    assert set(collect_sorted_tuples(deduped_df, *CONFLICTING_COLUMN_NAMES)) == {
        ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    }


def test_removal_does_not_split_three_or_four_byte_characters(spark):
    passage = TextGenerator(7).text(60)
    boundary_chars = [
        ("\U0001f600", "\U0001f600"),
        ("\U0005f600", "\U0001f601"),
        ("€", "€"),
        ("Ⴌ", "₭"),
    ]
    docs = documents(spark, [first + passage + last for first, last in boundary_chars])
    expected = [
        (doc_id, first + last) for doc_id, (first, last) in enumerate(boundary_chars)
    ]
    assert (
        collect_sorted_tuples(remove_repeated_spans(docs), "doc_id", "text") == expected
    )


def test_handles_long_text_with_thousands_of_spans(spark):
    rng = TextGenerator(8).dice
    text = "é repeated passage é".join(rng.randbytes(15).hex() for _ in range(5000))
    assert len(repeated_spans([text], 20)[0][0]) > 4000
    assert_dedup_matches_brute_force(spark, [text], 20)


def test_query_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(
        *collect_sorted_tuples(
            read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    sizes = [len(text.encode()) for text in texts]
    assert collect_sorted_tuples(queries.suffix_dedup(spark, tiny_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, (spans, deduped) in zip(
            ids, sizes, repeated_spans(texts, 200)
        )
    ]
