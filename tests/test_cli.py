import json
import re
import subprocess
import sys
from pathlib import Path

import pytest

from meterflow.cli import main
from meterflow.sources.tables import Table, serving_table
from tests.support import read_part_lines, collect_sorted_tuples

NOW_MS = 1_704_866_400_000
TRIPS_CSV = """header
1,2015-03-01 00:00:00,2015-03-01 00:10:00,1,2,-74,40.7,1,N,-73.9,40.8,1,9,0,0,1,0,0,10
2,2015-03-01 00:05:00,2015-03-01 01:10:00,1,9,-74,40.7,1,N,-73.8,40.6,1,40,0,0,10,0,0,50
"""


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a working directory with two trips recorded, rebased, posted and ingested."""
    work_dir = tmp_path_factory.mktemp("commands")
    (work_dir / "trips.csv").write_text(TRIPS_CSV)
    run(f"prepare {work_dir}/trips.csv --output {work_dir}/recording")
    run(
        f"rebase {work_dir}/recording --output {work_dir}/wire --from-first-event --now-ms {NOW_MS}"
    )
    run(f"post {work_dir}/wire --output {work_dir}/posts")
    path_args = f"--source {work_dir}/posts --log {work_dir}/log"
    run(f"ingest {path_args} --routing-field trip_id --until-caught-up")
    return work_dir


def run(command, status=0):
    assert main(command.split()) == status


def test_log_to_dashboards_end_to_end(spark, home):
    process_cmd = f"process --log {home}/log --until-caught-up"
    run(f"{process_cmd} --target {home}/archive")
    run(f"{process_cmd} --target {home}/statistics --run-mode statistics")
    run(f"backfill --log {home}/log --target {home}/statistics")
    for table in ("archive", "statistics"):
        run(f"compact --target {home}/{table} --schema {table}")
    table_args = f"--archive {home}/archive --statistics {home}/statistics --output {home}/panels"
    run(f"dashboards {table_args} --from-ms {NOW_MS} --to-ms {NOW_MS + 7_200_000}")
    counts = Table(
        spark, home / "panels/counts", {"event_type": "string", "events": "bigint"}
    )
    route_count = len(read_part_lines(home / "recording")) - 4
    assert collect_sorted_tuples(counts.read()) == [
        ("dropoff", 2),
        ("pickup", 2),
        ("route", route_count),
    ]
    assert collect_sorted_tuples(
        Table(spark, home / "panels/pickup", {"events": "bigint"}).read()
    ) == [(2,)]
    windows = collect_sorted_tuples(
        serving_table(spark, home / "statistics", "statistics").read(), "total_sum"
    )
    assert sum(total for (total,) in windows) == pytest.approx(60, abs=1e-3)


def test_audit_latest_and_expire(spark, home, tmp_path, capsys):
    recorded_count = len(read_part_lines(home / "recording"))
    run(f"audit --source {home}/posts --output {tmp_path}")
    audit_table = Table(
        spark, tmp_path / "audit", {"archived": "bigint", "late": "bigint"}
    )
    assert collect_sorted_tuples(audit_table.read()) == [(recorded_count, 0)]
    run(f"latest --archive {tmp_path}/archive --limit 1")
    assert f"|{NOW_MS + 4_200_000}|dropoff" in capsys.readouterr().out
    run(
        f"expire --archive {tmp_path}/archive --summary {tmp_path}/days --first-day 2024-01-11"
    )
    assert capsys.readouterr().out.endswith("event_date=2024-01-10\n")
    summary = collect_sorted_tuples(
        Table(spark, tmp_path / "days", {"events": "bigint"}).read()
    )
    assert sum(event_count for (event_count,) in summary) == recorded_count


def test_statistics_with_filter_and_zero_idle_timeout(spark, home, tmp_path):
    process_cmd = f"process --log {home}/log --target {tmp_path} --until-caught-up --idle-minutes 0"
    run(f"{process_cmd} --run-mode statistics --where vendor_id=1")
    recorded_events = [json.loads(line) for line in read_part_lines(home / "recording")]
    amounts = [
        event["total_amount"] for event in recorded_events if event["VendorID"] == 1
    ]
    windows = collect_sorted_tuples(
        serving_table(spark, tmp_path, "statistics").read(), "events", "total_sum"
    )
    event_count, total = map(sum, zip(*windows))
    assert event_count > 2 and total == pytest.approx(
        sum(amounts[:event_count]), abs=1e-4
    )
    with pytest.raises(ValueError, match="does not take idle_ms"):
        run(process_cmd)


def test_load_merge_and_replay(spark, home, tmp_path):
    run(f"load {home}/trips.csv --output {tmp_path}/trips")
    run(f"merge {home}/recording --output {tmp_path}/merged")
    run(f"replay {home}/trips.csv --output {tmp_path}/all --now-ms {NOW_MS}")
    assert collect_sorted_tuples(
        Table(spark, tmp_path / "trips", {"vendor_id": "int"}).read()
    ) == [(1,), (2,)]
    assert read_part_lines(tmp_path / "merged") == read_part_lines(home / "recording")
    hourly = Table(
        spark, tmp_path / "all/hourly", {"hour_ms": "bigint", "dropoff_total": "double"}
    )
    assert collect_sorted_tuples(hourly.read()) == [
        (NOW_MS, 10),
        (NOW_MS + 3_600_000, 50),
    ]


def test_runs_query_by_name(spark, tiny_dir, tmp_path):
    run(f"query trip_preview {tiny_dir} --output {tmp_path}")
    assert Table(spark, tmp_path, {"row_no": "int"}).read().count() == 5


def test_validation_sets_exit_status_and_writes_no_events(home, tmp_path):
    (tmp_path / "reversed.json").write_text(
        "\n".join(reversed(read_part_lines(home / "recording")))
    )
    run(f"rebase {home}/recording --validate --output {tmp_path}/reports")
    run(
        f"rebase {tmp_path}/reversed.json --validate --output {tmp_path}/reports",
        status=1,
    )
    assert {path.name for path in tmp_path.glob("reports/*")} == {
        "files",
        "problems",
        "recordings",
    }


def test_rows_can_be_printed_without_being_stored(home, tmp_path):
    options = "--until-caught-up --print-rows --no-store"
    command = f"process --log {home}/log --target {tmp_path}/t {options}"
    result = subprocess.run(
        [sys.executable, "-m", "meterflow", *command.split()],
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    lines = re.findall(r'\{"log_offset".*', result.stderr)
    offsets = sorted(json.loads(line)["log_offset"] for line in lines)
    assert len(set(offsets)) == len(offsets) == len(read_part_lines(home / "recording"))
    assert not (tmp_path / "t").exists()
