"""End-to-end tests for the CLI commands."""

import json
import shlex
from datetime import date

import pytest

from hourlake.cli import COMMANDS, main
from hourlake.operators.hours import Hour
from hourlake.plans.events import get_event_table
from hourlake.queries import get_all_queries
from hourlake.sources.hour_folders import Lake
from hourlake.streaming.job_log import board_table
from hourlake.streaming.redeliveries import passed_rows_table
from hourlake.streaming.site_totals import site_totals_table
from hourlake.streaming.visits import visits_table
from tests.compare import count_rows_per_hour
from tests.rows import (
    NOW,
    ONE,
    THREE,
    TWO,
    add_parquet_file,
    change,
    load,
    request,
    requests,
    make_running_load,
    staged,
    write_tables,
)

EXPORT_COMMAND = (
    "export --raw @ad_log.parquet --job-log @log --stage @stage --lake @lake"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to the test's temp directory and returns stdout."""
    fields = {
        "userid": "u",
        "sess": "s",
        "impressions": "1",
        "click": "0",
        "ctmap": '{"k":["v"]}',
    }
    write_tables(
        tmp_path,
        ad_log=requests(ONE, 3, **fields) + requests(TWO, 2, revenue="", **fields),
        ad_stage_old=[staged()],
        job_log=[load(1, ONE), load(2, TWO), make_running_load(3, TWO, "stopped")],
        job_log_changes=[change(1, load(4, THREE))],
    )

    def run_command(command, status=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
            == status
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stored_rows(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name)).count()


@pytest.mark.parametrize("command", COMMANDS)
def test_help_shows_command_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__[:40] in capsys.readouterr().out


def test_list_queries_shows_all_names_and_descriptions(run):
    lines = run("list-queries").splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_recover_all_publishes_hours_and_writes_rejects(run, stored_rows):
    run("add-loads --job-log @log --loads @job_log.parquet")
    assert (
        len(
            json.loads(run(f"{EXPORT_COMMAND} --recover-all --rejects @rejects"))[
                "published"
            ]
        )
        == 2
    )
    assert stored_rows("rejects") == 2


def test_export_recover_verify_and_requeue(run, tmp_path):
    run("add-loads --job-log @log --loads @job_log.parquet")
    report = json.loads(run(f"{EXPORT_COMMAND} --run-id first --now 2024-04-09T12:00"))
    assert (report["published"], report["skipped"]) == (
        {"2024-04-08T01": 3},
        ["2024-04-08T02"],
    )
    assert "stopped" in run("status --job-log @log")
    run(f"{EXPORT_COMMAND} --recover stopped")

    add_parquet_file(tmp_path / "ad_log.parquet", [request(ONE, loaded_at=NOW)])
    assert "different" in run("verify --raw @ad_log.parquet --lake @lake", status=1)
    run("requeue --job-log @log --hours .. --raw @ad_log.parquet")
    assert json.loads(run(EXPORT_COMMAND))["published"] == {"2024-04-08T01": 4}
    run("rebuild --job-log @log --stage @stage --lake @rebuilt")
    run("compact --lake @rebuilt")
    run("verify --raw @ad_log.parquet --lake @rebuilt")

    run("requeue --job-log @log --hours 2024-04-08T02")
    pending_sql = (
        "SELECT concat('hour ', data_hour) FROM {job_log} WHERE status IS NULL"
    )
    assert "hour 2" in run(f'job-log-sql --job-log @log --sql "{pending_sql}"')


def test_failed_hour_sets_exit_code_and_trials_read_debug_copy(run, stored_rows):
    run("add-loads --job-log @log --loads @job_log.parquet")
    run("merge-changes --job-log @log --changes @job_log_changes.parquet")
    report = json.loads(
        run(
            f"{EXPORT_COMMAND} --debug-copy @copy --debug-hours 2024-04-08T01..",
            status=1,
        )
    )
    assert report["failed"] == {"2024-04-08T03": "missing slice"}
    run("trial --staged @copy --output @trial --hour 2024-04-08T01 --variant str")
    assert stored_rows("trial") == 3
    candidate_sql = "SELECT upper(sess) AS sess FROM trial_input"
    stdout = run(f"trial-sql --staged @copy --output @tried --sql '{candidate_sql}'")
    assert "sess\tstring\tstring\t3\t3\t3" in stdout


def test_status_shows_all_pending_hours(run, stored_rows, tmp_path):
    loads = [load(n, Hour(date(2024, 3, 1 + n // 24), n % 24)) for n in range(240)]
    write_tables(tmp_path / "long", job_log=loads)
    run("add-loads --job-log @log --loads @long/job_log.parquet")
    assert run("status --job-log @log").count("2024-03-") == 240
    run("status --job-log @log --output @status")
    assert stored_rows("status/backlog") == 240


def test_forecast_accepts_arbitrary_date(run, tmp_path):
    add_parquet_file(tmp_path / "ad_log.parquet", requests(ONE, 100, adunitname="top"))
    assert run("forecast --raw @ad_log.parquet --day 2024-05-01").count("True") == 1


def test_batch_commands_write_output_tables(spark, run, stored_rows, tmp_path):
    run("backfill --raw @ad_log.parquet --lake @lake --rejects @rejects --promote k")
    assert (
        len(json.loads(run("erase --lake @lake --users @ad_log.parquet"))["erased"])
        == 2
    )
    run("targeting-pairs --raw @ad_log.parquet --output @pairs --hours 2024-04-08T01")
    run("sample --raw @ad_log.parquet --output @sample --fraction 1")
    run("query --name export_backlog --data @ --output @backlog")
    output_args = "--events @events --set-aside @eventless"
    run(f"merge-events --raw @ad_log.parquet {output_args} --loaded-since 2024-04-08")
    assert "hb_crid" in run("migrate --staged @ad_stage_old.parquet --output @migrated")
    expected = {
        "lake": 5,
        "rejects": 2,
        "pairs": 3,
        "sample": 5,
        "backlog": 2,
        "migrated": 1,
    }
    assert {name: stored_rows(name) for name in expected} == expected
    assert get_event_table(spark, tmp_path / "events").read().count() == 5


def test_train_and_score(run, stored_rows):
    run(
        "train --outcome click --raw @ad_log.parquet --model @model --hours ..2024-04-08T01"
    )
    run("score --outcome click --raw @ad_log.parquet --model @model --output @scores")
    assert stored_rows("scores") == 5


@pytest.mark.parametrize(
    "line",
    [
        "stream-publish --arrivals @ad_log.parquet --lake @lake",
        "stream-routing --arrivals @ad_log.parquet --lake @lake --late @late",
        "stream-export --loads @job_log.parquet --raw @ad_log.parquet --lake @lake --handled @seen",
    ],
)
def test_streaming_commands_write_to_lake(spark, run, tmp_path, line):
    run(line)
    assert count_rows_per_hour(Lake(spark, tmp_path / "lake").read()) == {
        ONE: 3,
        TWO: 2,
    }


@pytest.mark.parametrize(
    "line, table, rows",
    [
        (
            "stream-board --changes @job_log_changes.parquet --job-log @log",
            board_table,
            1,
        ),
        ("stream-distinct --arrivals @ad_log.parquet", passed_rows_table, 5),
        ("stream-totals --arrivals @ad_log.parquet", site_totals_table, 2),
        ("stream-visits --arrivals @ad_log.parquet", visits_table, 2),
    ],
)
def test_streaming_commands_write_output_tables(
    spark, run, tmp_path, line, table, rows
):
    run(f"{line} --output @result")
    assert table(spark, tmp_path / "result").read().count() == rows
