import gzip
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow.functions.time import DAY_MS
from meterflow.jobs.serving import compact_archive
from meterflow.session import releasing_shuffles
from meterflow.sources import journal, scratch, tables
from meterflow.sources.captures import read_capture
from meterflow.sources.folders import Folder
from meterflow.sources.journal import Journal
from meterflow.sources.tables import Table, serving_table
from tests.support import collect_sorted_tuples

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "string"}


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key long, value string")


def test_writes_are_idempotent_per_token(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA).setup()
    for token in ("a-1", "a-1", "1"):
        table.deliver(create_key_value_df(spark, (1, token)), token)
    assert collect_sorted_tuples(table.read()) == [(1, "1"), (1, "a-1")]
    with pytest.raises(ValueError):
        table.deliver(create_key_value_df(spark, (1, "x")), "../elsewhere")


def test_upserts_replace_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_SEGMENTS", 3)
    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA, key=["key"]).setup()
    for step in range(6):
        table.deliver(
            create_key_value_df(
                spark, (step, "first"), (step - 1, None), (None, str(step))
            )
        )
    updated_rows = [(key, None) for key in range(-1, 5)]
    assert collect_sorted_tuples(table.read()) == [
        (None, "5"),
        *updated_rows,
        (5, "first"),
    ]
    assert len(list(tmp_path.glob("data/*"))) <= 3


def windows(spark, *ends_and_counts):
    df = spark.createDataFrame(
        ends_and_counts, "window_end_ms long, events long"
    ).coalesce(1)
    return df.selectExpr("*", "0d tip_sum", "0d total_sum", "0d tip_percent")


def test_compaction_skips_unchanged_date_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_SEGMENTS", 3)
    table = serving_table(spark, tmp_path, "statistics")
    table.deliver(windows(spark, (-1, 1), (DAY_MS, 1)))
    unchanged_files = table.read([-1]).inputFiles()
    for count in (2, 3):
        table.deliver(windows(spark, (DAY_MS, count)))
    assert table.days() == [-1, 1] and table.days(0, DAY_MS) == [1]
    assert (
        table.read([-1]).inputFiles() == unchanged_files
        and len(table.read([1]).inputFiles()) == 1
    )
    assert collect_sorted_tuples(table.read(), "window_end_ms", "events") == [
        (-1, 1),
        (DAY_MS, 3),
    ]
    assert [path.rpartition("=")[2] for path in table.obsolete()] == ["1970-01-02"] * 3


def test_small_segments_are_compacted_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_SEGMENTS", 3)
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA, key=["key"])
    table.deliver(spark.range(50_000).selectExpr("id key", "md5(string(id)) value"))
    base_files = set(table.read().inputFiles())
    for value in "abc":
        table.deliver(create_key_value_df(spark, (7, value)))
    assert len(set(table.read().inputFiles()) ^ base_files) == 1
    assert collect_sorted_tuples(table.read().filter("key = 7")) == [(7, "c")]


@pytest.mark.parametrize(
    "write",
    [Table.compact, lambda t: t.deliver(create_key_value_df(t.spark, (2, "b")))],
)
def test_concurrent_writes_lose_no_rows(spark, tmp_path, monkeypatch, write):
    first_writer, second_writer = (
        Table(spark, tmp_path, KEY_VALUE_SCHEMA, key=["key"]) for _ in range(2)
    )
    first_writer.deliver(create_key_value_df(spark, (1, "old")))
    first_writer.deliver(create_key_value_df(spark, (2, "b")))
    original_append = Journal.append

    def append_after_concurrent_commit(*args):
        monkeypatch.undo()
        second_writer.deliver(create_key_value_df(spark, (1, "new"), (3, "c")))
        return original_append(*args)

    monkeypatch.setattr(Journal, "append", append_after_concurrent_commit)
    write(first_writer)
    assert collect_sorted_tuples(first_writer.read()) == [
        (1, "new"),
        (2, "b"),
        (3, "c"),
    ]


def test_journal_version_is_committed_once_despite_existence_check_race(
    spark, tmp_path, monkeypatch
):
    commit_log = Journal(Folder(spark, tmp_path))
    assert commit_log.append(1, lambda _: {"by": "first"})
    assert not commit_log.append(1, lambda _: {"by": "second"})
    monkeypatch.setattr(Folder, "exists", lambda _: False)
    assert not commit_log.append(1, lambda _: {"by": "third"})
    assert commit_log.last() == (1, {"by": "first"})


def test_write_avoids_listing_all_segments_or_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "PAGES_PER_GROUP", 3)
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    listings = []
    original_matches = Folder._matches
    df = spark.sql("select 1L as key, 'a' as value")
    for _ in range(7):
        table.deliver(df)
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda *args: listings.append(original_matches(*args)) or listings[-1],
    )
    table.deliver(df, "query-1")
    assert max(map(len, listings)) == 3 and table.read().count() == 8


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path, KEY_VALUE_SCHEMA).read()


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA).setup()
    for batch_id in range(3):
        table.deliver(create_key_value_df(spark, (batch_id, "a")), f"query-{batch_id}")
    table.compact()
    table.deliver(create_key_value_df(spark, (2, "a")), "query-2")
    assert collect_sorted_tuples(table.read()) == [(0, "a"), (1, "a"), (2, "a")]
    assert len(table.read().inputFiles()) == 1


def test_compaction_rejects_schema_mismatch(spark, tmp_path):
    for value in "ab":
        Table(spark, tmp_path, KEY_VALUE_SCHEMA).deliver(
            create_key_value_df(spark, (1, value))
        )
    with pytest.raises(ValueError, match="other columns"):
        serving_table(spark, tmp_path, "statistics").compact()


def test_setup_preserves_rows_unless_reset(spark, tmp_path):
    table = Table(spark, tmp_path / "absent", KEY_VALUE_SCHEMA).setup(reset=True)
    table.deliver(create_key_value_df(spark, (1, "a")))
    progress = table.companion("progress")
    assert collect_sorted_tuples(table.setup().read()) == [(1, "a")]
    assert collect_sorted_tuples(table.setup(reset=True).read()) == []
    assert table.companion("progress") != progress


def test_unknown_schema_name_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown schema"):
        serving_table(spark, tmp_path, "invoices")


@pytest.mark.parametrize("write", [Table.replace, Table.deliver])
def test_failed_write_preserves_existing_rows(spark, tmp_path, write):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA).replace(
        create_key_value_df(spark, (1, "a"))
    )
    failing_col = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise("b")
    with pytest.raises(Exception, match="stopped"):
        write(
            table,
            spark.range(100).select(
                F.col("id").alias("key"), failing_col.alias("value")
            ),
        )
    assert collect_sorted_tuples(table.read()) == [(1, "a")]
    assert collect_sorted_tuples(
        table.replace(create_key_value_df(spark, (2, "c"))).read()
    ) == [(2, "c")]


def test_in_place_archive_compaction_is_idempotent(spark, rough_dir, tmp_path):
    events_df = read_capture(spark, rough_dir, "trip_events")
    compacted_df = compact_archive(events_df, tmp_path)
    columns = ("event_seq", "copies", "last_arrival_ms")
    assert collect_sorted_tuples(
        compact_archive(compacted_df, tmp_path), *columns
    ) == collect_sorted_tuples(compacted_df, *columns)
    assert (
        compacted_df.count()
        < compacted_df.agg(F.sum("copies")).first()[0]
        == events_df.count()
    )
    assert set(events_df.columns) < set(compacted_df.columns)


def test_folder_can_only_be_deleted_by_instance_that_created_it(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).fill(print)
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).discard()


def test_replaced_folder_is_kept_as_hidden_backup(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/notes.txt").write_text("mine")
    Folder(spark, tmp_path / "out").publish(
        create_key_value_df(spark, (1, "a")).write.parquet, replace=True
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    ) == [(1, "a")]
    assert [path.read_text() for path in tmp_path.glob("_replaced-*/*")] == ["mine"]


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    outer_df = scratch.materialize(spark.range(3), "before")
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3), "within").inputFiles()[0]
    assert outer_df.count() == 3 and not Folder(spark, scoped_file).exists()


def test_scratch_folders_are_under_shared_checkpoint_dir(spark):
    first_path, second_path = (scratch.scratch_folder(spark, "label") for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_shuffle_files_are_cleaned_up_while_dataframe_is_still_referenced(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for local_dir in block_manager.localDirsString()
            for path in Path(local_dir).rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    with releasing_shuffles(spark):
        scoped_df = spark.range(1000).repartition(4)
        assert len(scoped_df.collect()) == 1000
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    unscoped_df = spark.range(1000).repartition(4)
    assert len(unscoped_df.collect()) == 1000 and list_shuffle_files() - initial_files
