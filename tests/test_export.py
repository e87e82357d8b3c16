"""End-to-end export tests: late-arriving loads, failures, crash recovery and concurrency."""

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from hashlib import sha512
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from hourlake.fields import FIELD_NAMES, lake_schema, stage_schema
from hourlake.operators.hours import Hour, HourRange
from hourlake.operators.transform import add_missing_fields
from hourlake.plans.export import (
    DebugCopyConfig,
    ExportRun,
    ExportSettings,
    Locations,
    export_concurrent_runs_query,
)
from hourlake.sources.hour_folders import HourFolders, Lake
from hourlake.sources.job_log import JobLog
from hourlake.sources.stage import RunStage
from hourlake.sources.tables import AD_LOG_SCHEMA, JOB_LOG_SCHEMA
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    count_rows_per_hour,
    run_duckdb_query,
)
from tests.faults import SimulatedCrash, failing
from tests.rows import (
    DAY,
    FOUR,
    NOW,
    ONE,
    THREE,
    TWO,
    add_parquet_file,
    list_data_files,
    frame,
    load,
    request,
    requests,
    make_running_load,
)


class ExportHarness:
    """Test harness with a raw log, job log, staging area and lake under one directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.locations = Locations.below(str(base_dir), str(base_dir / "raw"))
        self.job_log = JobLog(spark, self.locations.job_log)
        self.lake = Lake(spark, self.locations.lake)

    def receive(self, rows, *loads):
        add_parquet_file(self.locations.raw, rows)
        self.job_log.add_loads(frame(self.spark, loads, JOB_LOG_SCHEMA))

    def run(self, run_id, **settings):
        settings = ExportSettings(**settings)
        return ExportRun(
            self.spark, self.locations, run_id, settings, clock=lambda: NOW
        )

    def statuses(self):
        return dict(self.job_log.read().select("log_id", "status").collect())

    def published(self):
        return count_rows_per_hour(self.lake.read())


@pytest.fixture
def site(spark, tmp_path):
    site = ExportHarness(spark, tmp_path)
    site.receive(requests(ONE, 3) + requests(TWO, 2), load(1, ONE), load(2, TWO))
    return site


def tamper_with_slice(monkeypatch, hour, tamper):
    """Patch ``RunStage.unload`` to apply ``tamper`` to each file staged for ``hour``."""
    original_unload = RunStage.unload

    def unload_and_tamper(stage, raw, hours, max_file_bytes):
        row_counts = original_unload(stage, raw, hours, max_file_bytes)
        for file in list_data_files(stage.folder(hour)) if hour in hours else []:
            file.with_name(f".{file.name}.crc").unlink()
            tamper(file)
        return row_counts

    monkeypatch.setattr(RunStage, "unload", unload_and_tamper)


def test_each_claimed_hour_is_published_skipped_or_rolled_back(site):
    site.receive(
        requests(THREE, 1), load(3, THREE), make_running_load(4, THREE), load(5, FOUR)
    )
    report = site.run("a").run()
    assert report.published == site.published() == {ONE: 3, TWO: 2}
    assert (report.skipped, report.failed) == ([THREE], {FOUR: "missing slice"})
    assert site.statuses() == {1: "Done", 2: "Done", 3: None, 4: "Running", 5: None}

    (staged_file,) = list_data_files(
        f"{site.locations.stage}/date=2024-04-08/hour=1/job_run_id=a"
    )
    (lake_file,) = list_data_files(f"{site.locations.lake}/date=2024-04-08/hour=1")
    assert site.spark.read.parquet(str(staged_file)).schema == stage_schema()
    assert site.spark.read.parquet(str(lake_file)).schema == lake_schema()


def test_late_load_overwrites_only_its_partition(site):
    site.run("a").run()
    files = list_data_files(site.lake.path)
    assert site.run("idle").run().published == {}
    assert list_data_files(site.lake.path) == files

    site.receive(requests(ONE, 4), load(3, ONE))
    assert site.run("b").run().published == {ONE: 7}
    assert site.published() == {ONE: 7, TWO: 2}
    assert set(files) & set(list_data_files(site.lake.path)) == set(
        list_data_files(site.lake.folder(TWO))
    )


def test_status_is_running_during_write_and_done_before_next_batch(site, monkeypatch):
    status_snapshots = []
    original_replace = Lake.replace

    def spy_replace(lake, df):
        original_replace(lake, df)
        status_snapshots.append(site.statuses())

    monkeypatch.setattr(Lake, "replace", spy_replace)
    site.run("a", batch_hours=1).run()
    assert status_snapshots == [{1: "Running", 2: "Started"}, {1: "Done", 2: "Running"}]


def test_missing_column_in_staged_file_fails_only_its_hour(site, monkeypatch):
    def drop_click(file):
        pq.write_table(pq.ParquetFile(file).read().drop_columns("click"), file)

    tamper_with_slice(monkeypatch, ONE, drop_click)
    assert site.run("a").run().failed == {ONE: "missing fields: click"}
    assert (site.published(), site.statuses()) == ({TWO: 2}, {1: None, 2: "Done"})


@pytest.mark.parametrize("narrow_first", [True, False])
def test_missing_column_in_raw_file_fails_only_its_hour(spark, tmp_path, narrow_first):
    site = ExportHarness(spark, tmp_path / "a site")
    narrow = requests(ONE, 1), StructType(
        [c for c in AD_LOG_SCHEMA if c.name != "revenue"]
    )
    full = requests(ONE, 1) + requests(TWO, 2, revenue="0.5"), AD_LOG_SCHEMA
    for rows_and_schema in (narrow, full) if narrow_first else (full, narrow):
        add_parquet_file(site.locations.raw, *rows_and_schema)
    site.job_log.add_loads(frame(spark, [load(1, ONE), load(2, TWO)], JOB_LOG_SCHEMA))
    assert site.run("a").run().failed == {ONE: "missing fields: revenue"}
    assert (site.published(), site.statuses()) == ({TWO: 2}, {1: None, 2: "Done"})
    assert site.lake.read().first().revenue == 0.5


def test_crash_in_second_batch_keeps_first_batch_committed(site):
    second_batch_crash = failing(
        RunStage, "unload", SimulatedCrash, when=lambda *args: TWO in args[2]
    )
    with second_batch_crash, pytest.raises(SimulatedCrash):
        site.run("stopped", batch_rows=150).run()
    assert site.statuses() == {1: "Done", 2: "Running"}
    assert site.run("next").recover(["stopped"]).published == {TWO: 2}


def test_promoted_key_persists_when_omitted_from_later_export(site):
    site.run("a", promoted_keys=["topic"]).run()
    site.receive(requests(ONE, 1, ctmap='{"topic":["a"]}'), load(3, ONE))
    site.run("b").run()
    partition_df = site.spark.read.parquet(site.lake.folder(ONE))
    assert [row.topic for row in partition_df.dropna(subset="topic").collect()] == [
        ["a"]
    ]


def test_corrupt_staged_file_fails_only_its_hour_and_preserves_existing_rows(
    site, monkeypatch
):
    site.run("a").run()
    site.receive(requests(ONE, 1) + requests(TWO, 1), load(3, ONE), load(4, TWO))

    def corrupt_pages(file):
        # Inject corruption but keep the Parquet footer intact, so only the cast step fails.
        content = file.read_bytes()
        file.write_bytes(content[:4] + b"\xff" * 400 + content[404:])

    tamper_with_slice(monkeypatch, ONE, corrupt_pages)
    assert list(site.run("b").run().failed) == [ONE]
    assert site.published() == {ONE: 3, TWO: 3}
    assert site.statuses() == {1: "Done", 2: "Done", 3: None, 4: "Done"}


def test_failed_status_update_releases_all_claimed_hours(site):
    with failing(JobLog, "finish"), pytest.raises(OSError):
        site.run("a").run()
    assert site.statuses() == {1: None, 2: None}


@pytest.mark.parametrize(
    "owner, step",
    [
        (JobLog, "claim"),
        (JobLog, "start_running"),
        (RunStage, "unload"),
        (Lake, "replace"),
    ],
)
def test_recovery_completes_export_after_crash_at_any_step(site, owner, step):
    with failing(owner, step, SimulatedCrash, after=True), pytest.raises(
        SimulatedCrash
    ):
        site.run("stopped").run()
    assert site.run("bystander").recover(["another"]).published == {}
    site.run("next").recover(["stopped"])
    assert (site.published(), site.statuses()) == (
        {ONE: 3, TWO: 2},
        {1: "Done", 2: "Done"},
    )


def test_concurrent_run_skips_partition_being_written(site, monkeypatch):
    original_replace, reports = Lake.replace, []

    def run_second_export_then_replace(lake, df):
        monkeypatch.undo()
        site.receive(
            requests(ONE, 1) + requests(THREE, 1), load(3, ONE), load(4, THREE)
        )
        reports.append(site.run("b").run())
        original_replace(lake, df)

    monkeypatch.setattr(Lake, "replace", run_second_export_then_replace)
    site.run("a").run()
    assert (reports[0].skipped, reports[0].published) == ([ONE], {THREE: 1})
    assert site.statuses() == {1: "Done", 2: "Done", 3: None, 4: "Done"}
    site.run("c").run()
    assert site.published() == {ONE: 4, TWO: 2, THREE: 1}


def test_runs_write_disjoint_partitions_concurrently(spark, tmp_path, monkeypatch):
    site = ExportHarness(spark, tmp_path)
    hours = [Hour(DAY, n) for n in range(10)]
    site.receive(
        [row for hour in hours for row in requests(hour, hour.hour + 1)],
        *(load(n, hour, 100, "Started", f"r{n}", NOW) for n, hour in enumerate(hours)),
    )
    barrier = Barrier(len(hours), timeout=300)
    original_replace = Lake.replace
    monkeypatch.setattr(JobLog, "claim", lambda *args: True)
    monkeypatch.setattr(
        Lake, "replace", lambda lake, df: (barrier.wait(), original_replace(lake, df))
    )
    with ThreadPoolExecutor(len(hours)) as pool:
        reports = list(pool.map(lambda n: site.run(f"r{n}").run(), range(len(hours))))
    assert [list(report.published) for report in reports] == [[hour] for hour in hours]
    assert site.published() == {hour: hour.hour + 1 for hour in hours}
    assert set(site.statuses().values()) == {"Done"}


def test_debug_copy_contains_raw_fields_for_selected_hours(site, tmp_path):
    copy_config = DebugCopyConfig(str(tmp_path / "copy"), HourRange(TWO, FOUR))
    site.run("a", debug_copy=copy_config).run()
    (file,) = list_data_files(copy_config.path)
    assert file.parent == Path(copy_config.path, "date=2024-04-08/hour=2")
    assert pq.read_schema(file).names == list(FIELD_NAMES)


def test_debug_copy_failure_is_reported_without_failing_export(site, tmp_path):
    (tmp_path / "a-file").touch()
    copy_config = DebugCopyConfig(
        str(tmp_path / "a-file" / "copy"), HourRange(TWO, TWO)
    )
    report = site.run("a", debug_copy=copy_config).run()
    assert (list(report.failed_copies), report.published) == ([TWO], {ONE: 3, TWO: 2})


def test_reads_raw_log_from_catalog_table_with_uppercase_columns(site):
    raw_df = site.spark.read.parquet(site.locations.raw)
    raw_df.toDF(*map(str.upper, raw_df.columns)).createOrReplaceTempView(
        "warehouse_log"
    )
    site.locations = replace(site.locations, raw="table:warehouse_log")
    site.run("a").run()
    assert site.published() == {ONE: 3, TWO: 2}


def test_rejects_unsafe_arguments_before_claiming_loads(site):
    with pytest.raises(ValueError, match="run id"):
        site.run("../a")
    with pytest.raises(ValueError, match="apart"):
        site.run(
            "a", debug_copy=DebugCopyConfig(f"{site.locations.lake}/copy", HourRange())
        )
    assert site.statuses() == {1: None, 2: None}


def test_repeated_unload_clears_only_its_own_staged_partitions(spark, tmp_path):
    own_stage, other_stage = (
        RunStage(spark, tmp_path, run_id) for run_id in ("7", "007")
    )
    for stage in (own_stage, other_stage):
        stage.unload(frame(spark, requests(ONE, 3) + requests(TWO, 2)), [ONE, TWO])
    assert own_stage.unload(frame(spark, requests(ONE, 1)), [ONE, TWO]) == {ONE: 1}
    assert own_stage.unload(frame(spark, requests(ONE, 1)), [THREE]) == {}
    assert count_rows_per_hour(own_stage.read()) == {ONE: 1}
    assert count_rows_per_hour(other_stage.read()) == {ONE: 3, TWO: 2}


def test_staged_files_respect_max_size_with_wide_rows(spark, tmp_path, monkeypatch):
    def make_long_string(n):
        return json.dumps(
            [sha512(f"{n} {part}".encode()).hexdigest() for part in range(20)]
        )

    rows = [
        request(ONE, refererurl=make_long_string(n)) for n in range(300)
    ] + requests(TWO, 5)
    raw_df = spark.read.parquet(add_parquet_file(tmp_path / "raw", rows))
    stage = RunStage(spark, tmp_path / "stage", "a")
    written_dfs = []
    original_replace = RunStage.replace
    monkeypatch.setattr(
        RunStage,
        "replace",
        lambda *args: (written_dfs.append(args[1]), original_replace(*args)),
    )
    assert stage.unload(raw_df, [ONE, TWO], 80_000) == {ONE: 300, TWO: 5}
    assert max(file.stat().st_size for file in list_data_files(stage.path)) <= 80_000
    assert re.search(
        r"PushedFilters: .*EqualTo\(data_hour,1\)", get_physical_plan(written_dfs[1])
    )
    assert stage.read().select("refererurl").dropna().distinct().count() == 300


def test_rejects_max_file_size_too_small_for_one_row(spark, tmp_path):
    table = HourFolders(spark, tmp_path, stage_schema())
    with pytest.raises(ValueError, match="one row"):
        table.replace_capped(lambda hours: frame(spark, requests(ONE, 2)), [ONE], 100)


def test_concurrent_runs_publish_each_due_hour_exactly_once(spark, awkward_dir):
    expected_sql = """
        WITH exported AS (FROM source_hours SEMI JOIN due_hours USING (data_date, data_hour))
        SELECT data_date, data_hour, count(source_rows), coalesce(max(source_rows), 0)
        FROM loads LEFT JOIN exported USING (data_date, data_hour) WHERE claimable GROUP BY ALL"""
    results = export_concurrent_runs_query(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:4] for row in results], run_duckdb_query(awkward_dir, expected_sql)
    )
    assert all(
        (row.owner_run in ("run_a", "run_b")) == (row.lake_rows > 0) for row in results
    )


@pytest.mark.parametrize("clustered", [True, False])
def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path, clustered):
    num_partitions = 2 * spark.sparkContext.defaultParallelism

    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 3 == 0
        ):
            raise OSError("made to fail")

    hour_expr = f"id * 24 DIV {num_partitions * 240}" if clustered else "id % 24"
    raw_df = spark.range(0, num_partitions * 240, 1, num_partitions).mapInArrow(
        fail_first_attempt, "id long"
    )
    raw_df = raw_df.selectExpr(
        f"DATE'{DAY}' data_date", f"int({hour_expr}) data_hour", "string(id) keypart"
    )
    stage = RunStage(spark, tmp_path, "a")
    stage.unload(add_missing_fields(raw_df), [Hour(DAY, n) for n in range(24)])
    staged_rows = stage.read().select("keypart").collect()
    assert sorted(int(row.keypart) for row in staged_rows) == list(
        range(num_partitions * 240)
    )


def test_cast_step_uses_one_task_per_large_staged_file(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    written_dfs = []
    original_replace = Lake.replace
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll
    site = ExportHarness(session, tmp_path)
    # Use synthetic random hex IDs so that each hour stages about 3 MB.
    rng, hours = random.Random(0), [ONE, TWO, THREE]
    rows = [request(hour, keypart=rng.randbytes(30_000).hex()) for hour in hours * 100]
    site.receive(rows, *(load(log_id, hour) for log_id, hour in enumerate(hours, 1)))
    monkeypatch.setattr(
        Lake,
        "replace",
        lambda *args: (written_dfs.append(args[1]), original_replace(*args)),
    )

    assert (
        site.run("a").run().published == site.published() == dict.fromkeys(hours, 100)
    )
    partition_counts = written_dfs[0].groupBy(spark_partition_id()).count().collect()
    assert [row["count"] for row in partition_counts] == [100] * 3
    assert (
        written_dfs[0].sparkSession.conf.get("spark.sql.files.minPartitionNum") == "1"
    )
    assert session.conf.getAll == original_conf
