"""End-to-end CLI tests, from landing fetched files to querying the reports with SQL."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from reeltally.catalog import QUERIES
from reeltally.cli import main as cli
from reeltally.sources.tables import SourceTables
from tests.comparison import assert_same_rows
from tests.tables import RULES, append_rows, item, snapshot, write_tables

DAY = date(2026, 4, 3)


@pytest.fixture
def data_dir(tmp_path):
    snapshots = [snapshot("v", DAY, 10)]
    return write_tables(
        tmp_path / "my data", video_snapshots=snapshots, channel_rules=RULES
    )


@pytest.fixture
def run(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--data", data_dir])


def save_pages(folder, pages):
    """Write synthetic pages as a fetcher would and return their ``feed=path`` CLI arguments."""
    for name, items in pages.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"sources": items}, indent=1))
    return [
        f"{feed}={folder}/{feed}"
        for feed in dict.fromkeys(Path(n).parent for n in pages)
    ]


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(QUERIES)


def test_land_refresh_and_sql_end_to_end(spark, run, data_dir, tmp_path):
    pages = {
        "Hardware/2.json": [item("a", amount=300, log_date=str(DAY))],
        "Hardware/10.json": [item("a", amount=999)],
        "Bundle/1.json": [item("b", "IG Mây", 20)],
        "Rental/1.json": [],
    }
    feed_args = save_pages(tmp_path / "fetched", pages)
    warehouse_dir = tmp_path / "my warehouse"
    for _ in range(2):
        assert (
            run(
                "land",
                *feed_args,
                "--snapshot",
                1,
                "--run-at",
                "2026-04-03T15:00+07:00",
            )
            == 0
        )
    tables = SourceTables(spark, data_dir)
    assert tables.read("feed_responses").count() == 4
    assert_same_rows(
        tables.read("feed_runs").select("run_at"), [(datetime(2026, 4, 3, 8),)]
    )

    assert run("refresh", "--warehouse", warehouse_dir) == 0
    statement = """
        SELECT channel_key, revenue FROM daily_performance
        UNION ALL SELECT product_type, revenue FROM instagram_sales"""
    assert (
        run(
            "sql", statement, "--warehouse", warehouse_dir, "--output", tmp_path / "out"
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), [("ch000", 300.0), ("Bundle", 20.0)]
    )


def test_retry_is_ordered_after_failed_page_for_any_snapshot_id(
    spark, run, data_dir, tmp_path
):
    feed_args = save_pages(
        tmp_path, {"A/10.json": [], "A/7.json": [], "A/7.503.json": []}
    )
    snapshot_ids = [2026050108, 2**63 - 1]
    for snapshot_id in snapshot_ids * 2:
        assert run("land", *feed_args, "--snapshot", snapshot_id, "--run-at", DAY) == 0
    responses = sorted(SourceTables(spark, data_dir).read("feed_responses").collect())
    assert len({row.response_id for row in responses}) == 6
    expected = [
        (snapshot_id, status)
        for snapshot_id in snapshot_ids
        for status in (503, 200, 200)
    ]
    assert [(row.snapshot_id, row.status) for row in responses] == expected


def test_load_targets_uses_latest_fetch(run, tmp_path, warehouse):
    for name in ("old", "new"):
        save_pages(
            tmp_path,
            {f"{name}/1.json": [{"channel_name": name}], f"{name}/1.500.json": []},
        )
        assert run("land-targets", tmp_path / name) == 0
    assert run("load-targets", "--warehouse", warehouse.location) == 0
    assert_same_rows(warehouse.read("channel_targets"), [("new",)])


def test_ingest_fails_on_failed_response(run, tmp_path, caplog):
    pages = {"A/1.json": [item("a")], "B/1.503.json": [], "C/1.json": []}
    run(
        "land",
        *save_pages(tmp_path / "fetched", pages),
        "--snapshot",
        1,
        "--run-at",
        DAY,
    )
    assert run("ingest", "--warehouse", tmp_path / "warehouse") == 1
    assert "failed_response" in caplog.text


def test_ingest_fails_on_zero_byte_page(run, tmp_path, caplog):
    feed_args = save_pages(
        tmp_path, {"A/1.json": [item("a")], "B/1.json": [], "C/1.json": []}
    )
    (tmp_path / "A/2.json").touch()
    run("land", *feed_args, "--snapshot", 1, "--run-at", DAY)
    assert run("ingest", "--warehouse", tmp_path / "warehouse") == 1
    assert "malformed" in caplog.text


def test_strict_check_fails_on_duplicate_key(run, data_dir, warehouse):
    assert run("check", "--strict", "--warehouse", warehouse.location) == 0
    append_rows(data_dir, "video_snapshots", [snapshot("v", DAY, 11)])
    assert run("check", "--strict", "--warehouse", warehouse.location) == 1
    assert_same_rows(warehouse.read("repeated_keys"), [("video_day", "v", str(DAY), 2)])


def test_query_prints_results(run, capsys):
    assert run("query", "stage_video_stats") == 0
    assert "ch000" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "build --warehouse",
        "load-targets --warehouse",
        "upgrade-schema --warehouse",
        "predict quota_misses --cutoff 2026-04-01 --warehouse",
        "forecast-revenue --cutoff 2026-04-01 --warehouse",
        "segment --warehouse",
        "update-report --location",
        "backfill --first 2026-04-01 --last 2026-04-05 --location",
        "merge-scrapes --location",
        "merge-sales --location",
        "extend-history --location",
        "stream posting_quota --location",
    ],
)
def test_jobs_run_on_new_location(run, tmp_path, command):
    assert run(*command.split(), tmp_path / "new") == 0
