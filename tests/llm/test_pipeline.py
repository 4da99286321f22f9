import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterflow.llm import queries
from meterflow.llm.__main__ import main
from tests.llm.brute_force import group_rows_by, token_ids
from tests.llm.builders import (
    TextGenerator,
    benchmark,
    documents,
    labels,
    make_edge_case_texts,
)
from tests.support import collect_dicts, collect_sorted_tuples

JOBS = [
    queries.quality_rules,
    queries.token_files,
    queries.suffix_dedup,
    queries.url_filter,
    queries.language_id,
    queries.decontamination,
    queries.near_dedup,
    queries.toxicity,
    queries.sharding,
    queries.packing,
    corpus_pipeline.run,
]


def store(output_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    gen = TextGenerator(1)
    clean = [gen.text(gen.dice.randint(200, 400)) for _ in range(60)]
    passage, item = gen.text(60), gen.text(30)
    contexts = [
        (f"{gen.text(90)} {marker}", f"{marker} {gen.text(90)}") for marker in "xy"
    ]
    dropped = [None, "", "too short", " | ".join(gen.words(99)), "again and " * 50]
    dropped += [
        clean[0],
        gen.edited(clean[1], 1),
        f"{gen.text(99)} {gen.edited(item, 3)}",
    ]
    texts = [*clean, *(passage.join(context) for context in contexts), *dropped]
    docs = documents(spark, [*texts, clean[2]], [*range(len(texts)), 2])
    labels_df = labels(spark, quality=[1] * 62 + [None, 0, 0, 0, 0])
    store(
        tmp_path, documents=docs, labels=labels_df, benchmark=benchmark(spark, [item])
    )

    chunks_by_doc = group_rows_by(
        collect_dicts(corpus_pipeline.run(spark, tmp_path).orderBy("start")), "doc_id"
    )
    packed = {
        n: b"".join(chunk["ids"] for chunk in chunks)
        for n, chunks in chunks_by_doc.items()
    }
    expected_texts = [*clean, *map("".join, contexts)]
    assert packed == {
        n: np.array(token_ids(text), "<u4").tobytes()
        for n, text in enumerate(expected_texts)
    }


@pytest.mark.parametrize(
    "name, stays",
    [
        ("near_dedup", {0, 1, 2, 3, 4, 6, 8, 9, 10, 11, 12, 13, 14}),
        ("suffix_dedup", {0, 1, 2, 3, 4, 5, 11, 12, 13, 14}),
        ("decontamination", set(range(15)) - {6, 7}),
        ("packing", set(range(15))),
    ],
)
def test_downstream_stages_handle_edge_case_texts(spark, tmp_path, name, stays):
    docs = documents(spark, make_edge_case_texts())
    store(tmp_path, benchmark=benchmark(spark, [None, make_edge_case_texts()[6]]))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tmp_path)
    assert {doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")} == stays
    assert name == "packing" or result_df.dtypes == docs.dtypes


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "pages"):
        empty_table = pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_job_runs_from_cli(spark, tiny_dir, tmp_path):
    main(["toxicity", tiny_dir, "--output", f"{tmp_path}/scores"])
    scores = pq.read_table(tmp_path / "scores")
    assert len(scores) == pq.read_metadata(f"{tiny_dir}/documents.parquet").num_rows
    assert set(scores["toxic"].to_pylist()) == {False, True}
