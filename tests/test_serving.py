"""Tests for dashboards, searches, backfills and retention on the serving tables."""

import re
from datetime import date

import pytest
from meterflow.jobs import serving
from meterflow.sources.tables import Table, companion_table
from tests.support import events, log, collect_sorted_tuples


def get_input_days(df):
    return sorted(set(re.findall(r"date=1970-01-(\d\d)", " ".join(df.inputFiles()))))


def corrupt_files(directory, pattern):
    """Corrupt the matching part files so that any job reading them fails."""
    for part_file in directory.rglob(f"{pattern}/part-*"):
        part_file.write_bytes(b"made-up damage")


def test_backfill_applies_same_validation_as_streaming_job(spark, tmp_path):
    # The malformed records are synthetic.
    reading = {"trip_id": "a", "timestamp": 0, "total_amount": 5}
    log_df = log(
        spark, [reading | {"passenger_count": "many"}, reading | {"tip_amount": "n/a"}]
    )
    with pytest.raises(ValueError, match="refused: unconvertible_field"):
        serving.backfill_from_log(log_df, tmp_path, strict=True)
    table = serving.backfill_from_log(log_df, tmp_path)
    assert collect_sorted_tuples(table.read(), "events", "total_sum") == [(1, 5)]
    quarantine_table = companion_table(
        table, "backfill-quarantine", {"log_offset": "bigint"}
    )
    assert collect_sorted_tuples(quarantine_table.read()) == [(2,)]
