"""End-to-end CLI tests, from input files to published tables."""

import json
import shlex

import pytest

from stocktide.cli import main
from stocktide.plans import metrics_sql
from tests.support import assert_matches_sql, run_sql


@pytest.fixture
def run(spark, messy_dir, tmp_path, capsys):
    """Return a CLI runner that expands the ``{data}`` and ``{out}`` directory placeholders and returns stdout."""

    def run_command(command):
        main(
            [arg.format(data=messy_dir, out=tmp_path) for arg in shlex.split(command)],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_end_to_end_pipeline_from_files_through_topic_and_archive_to_metrics(
    spark, run, messy_dir, tmp_path
):
    event_count = len(run_sql(messy_dir, "FROM inventory_events"))
    run(
        "export-events --source table --input {data}/inventory_events.parquet --output {out}/files"
    )
    assert (
        run("replay --input {out}/files --topic-folder {out}/topic --strict")
        == f"sent: {event_count}, bad lines: 0\n"
    )
    run(
        "archive --topic-folder {out}/topic --output {out}/raw --checkpoint {out}/state --from-beginning --once"
    )
    run("compact --archive {out}/raw --output {out}/compacted")
    run("daily --archive {out}/raw --output {out}/daily")
    run("publish --source archive --input {out}/compacted --output {out}/metrics")
    run("live backorders --topic-folder {out}/topic --folder {out}/live --once")
    run("read-live backorders --folder {out}/live --output {out}/backorders")

    for table, sql_name in {
        "backorders": "BACKORDERS",
        "metrics/allocation_lag": "ALLOCATION_LAG",
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{table}"),
            messy_dir,
            getattr(metrics_sql, sql_name),
        )
    assert list((tmp_path / "daily/daily_metrics").glob("event_date=*"))
    assert len(run("tables --metrics {out}/metrics").split()) == 5
    assert (
        json.loads(run("top backorders --metrics {out}/metrics --limit 7"))["count"]
        == 7
    )


def test_exported_counts_can_be_reloaded(run, tmp_path):
    event = {
        "event_type": "STOCK_UPDATE",
        "inventory_snapshot_id": 'count "7", north',
        "available_qty": 3,
    }
    (tmp_path / "events.jsonl").write_text(json.dumps(event))
    run("export-counts --input {out}/events.jsonl --output {out}/csv")
    assert (
        run("load-counts --input {out}/csv --output {out}/counts")
        == "loaded: 1, quarantined: 0\n"
    )
    report = run(
        "load-lines --input {out}/events.jsonl --centers {data}/fulfillment_centers.parquet --output {out}/in"
    )
    assert report == "loaded: 0, quarantined: 1\n"


def test_query_command_prints_named_query_result(run):
    assert "stock_out_count" in run("query stock_outs --data {data}")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("top sales --metrics {out}", "no metric 'sales'"),
        ("top backorders --metrics {out}", "not been published"),
        ("top backorders --metrics {out} --limit 501", "from 1 to 500"),
        ("read-live backorders --folder {out}", "Nothing has been stored"),
    ],
)
def test_failed_command_exits_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert complaint in capsys.readouterr().err
