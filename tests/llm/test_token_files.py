import heapq
import os
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import queries, tokenizer
from meterflow.llm.arrays import sizes_to_offsets
from meterflow.llm.corpus import read_table
from meterflow.llm.huffman import HuffmanCode, code_lengths
from meterflow.llm.texts import Texts
from meterflow.llm.token_files import read_token_files, write_token_files
from meterflow.llm.tokenizer import TOKENIZER_FILE, TextEncoder
from tests.llm.brute_force import token_ids
from tests.llm.builders import TextGenerator, documents, make_edge_case_texts
from tests.support import collect_sorted_tuples


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("step", [300, 2**20])
@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, step, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 3000)
    monkeypatch.setattr(tokenizer, "BYTES_PER_STEP", step)
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = TextGenerator(0).dice
    fragments = [*"aZs't.,!|<>=7 \n ̸́ΣİßK", "<|endoftext|>", "'ll", "re"]
    for _ in range(3):
        texts = make_edge_case_texts(2000) + [
            "".join(rng.choices(fragments, k=40)) for _ in range(500)
        ]
        batch = pa.record_batch({"text": [(text or "").encode() for text in texts]})
        ids, offsets = encoder.encode(Texts.of(batch))
        actual = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        assert actual == [token_ids(text, name) for text in texts]


def test_unconstrained_code_lengths_match_huffman_cost():
    counts = np.random.default_rng(0).integers(0, 1000, 300)
    heap, cost = sorted(counts[counts > 0]), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert code_lengths(counts, 24) @ counts == cost


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_codes_are_optimal(max_bits):
    counts = np.array([1, 1, 2, 4, 8, 16, 90])
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    feasible = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert lengths @ counts == (feasible @ counts).min()
    with pytest.raises(ValueError, match="cannot code"):
        code_lengths(counts, 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_ids=2)
    content, offsets, checkpoints = code.encode(
        np.array([1, 4, 0, 3, 3, 4]), sizes_to_offsets([5, 1])
    )
    assert content.tobytes() == bytes([0b0_10_110_11, 0b1_111_0000, 0b10_000000])
    assert (offsets.tolist(), checkpoints.tolist()) == ([0, 2, 3], [0, 3, 9, 0])
    assert code.decode(content.tobytes(), checkpoints[1:2], np.array([2])).tolist() == [
        0,
        3,
    ]


def test_edge_case_rows_round_trip_in_order_across_small_files(spark, tmp_path):
    gen = TextGenerator(2)
    texts = make_edge_case_texts() + [
        gen.text(gen.dice.randint(1, 200)) for _ in range(200)
    ]
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        9,
        8,
        7,
        5,
        5,
        *gen.dice.sample(range(10, 999), 207),
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, texts, ids), output_dir, TextEncoder(), 12, 16, file_bytes=4000
    )
    rows = sorted(
        zip(ids, map(token_ids, texts)), key=lambda row: (row[0] is not None, row[0])
    )
    offsets = accumulate((len(tokens) for _, tokens in rows), initial=0)
    assert collect_sorted_tuples(read_token_files(spark, output_dir)) == [
        (doc_id, offset, len(tokens), as_bytes(tokens))
        for (doc_id, tokens), offset in zip(rows, offsets)
    ]
    part_files = sorted(output_dir.glob("*.tokens"))
    assert len(part_files) > 8
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), output_dir, TextEncoder())
    part_files[0].write_bytes(part_files[0].read_bytes()[:-1])
    with pytest.raises(Exception, match="size in the manifest"):
        read_token_files(spark, output_dir).count()


def test_corpus_with_one_distinct_token_id_round_trips(spark, tmp_path):
    write_token_files(documents(spark, [None, ""]), tmp_path / "tokens", TextEncoder())
    expected = [(i, i, 1, as_bytes([1])) for i in range(2)]
    assert (
        collect_sorted_tuples(read_token_files(spark, tmp_path / "tokens")) == expected
    )


def test_query_round_trips_every_document(spark, tiny_dir):
    ids, texts = zip(
        *collect_sorted_tuples(
            read_table(spark, tiny_dir, "documents"), "doc_id", "text"
        )
    )
    rows = [token_ids(text) for text in texts]
    sizes = [len(row) for row in rows]
    checksums = [zlib.crc32(as_bytes(row)) for row in rows]
    expected = list(zip(ids, accumulate(sizes, initial=0), sizes, checksums))
    assert collect_sorted_tuples(queries.token_files(spark, tiny_dir)) == expected
