"""Tests for shuffle volume and task size when loading and updating the stored tables."""

from __future__ import annotations

import random
import re
import statistics
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from airlytics.jobs.corrections import DailyTable
from airlytics.jobs.load import DAILY, publish
from airlytics.operators import joins, quality
from airlytics.operators.medians import compute_bucketed_medians
from airlytics.plans import changes, exports, publishing, streams
from airlytics.session import session_settings, small_tasks, unsorted_writes
from airlytics.standards import MEASURES
from airlytics.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    hour,
    readings,
    rows,
    run_sql,
    write_tables,
)

CITIES, DAYS = 30, 730
READING_COUNT = CITIES * DAYS
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(scope="module")
def two_years(spark, tmp_path_factory):
    """Write synthetic readings for every city and day, plus changes to 1% of them."""
    rng = random.Random(1)
    keys = [
        (f"Town {city}", day(offset))
        for offset in range(DAYS)
        for city in range(CITIES)
    ]
    reading_rows = [
        (*key, rng.randrange(4000) / 10 if rng.random() < 0.95 else None)
        for key in keys
    ]
    change_rows = [
        (change_id, hour(change_id), rng.choice(["upsert", "delete"]), *key, 77.7)
        for change_id, key in enumerate(keys[::100])
    ]
    tables = {"city_day": reading_rows, "city_day_changes": change_rows}
    return write_tables(tmp_path_factory.mktemp("two_years"), tables)


@contextmanager
def costs(spark):
    """Capture the block's stages, shuffled row count and physical plans, available after exit."""
    context = spark._jsc.sc()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_executions(count):
        context.listenerBus().waitUntilEmpty()
        return as_list(
            store.executionsList(max(store.executionsCount() - count, 0), count)
        )

    last_id = max(
        (execution.executionId() for execution in get_latest_executions(1)), default=-1
    )
    metrics = SimpleNamespace()
    yield metrics
    executions = [
        execution
        for execution in get_latest_executions(200)
        if execution.executionId() > last_id
    ]
    stage_ids = {
        stage_id
        for execution in executions
        for stage_id in as_list(execution.stages().toSeq())
    }
    # Long-running sessions quickly evict skipped stages from the status store; these ran no tasks.
    retained_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, sorted(stage_ids)
    )
    metrics.stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in metrics.stages)
    metrics.plans = "".join(
        execution.physicalPlanDescription() for execution in executions
    )


def profile_and_verify_query(spark, data_dir, module, name, settings=None):
    """Profile a query with Spark's default partition writer and check it against its reference SQL."""
    with session_settings(
        spark, {MAX_FILE_WRITERS_KEY: "0", **(settings or {})}
    ), costs(spark) as metrics:
        result = rows(getattr(module, name)(spark, data_dir))
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert_same_rows(
        result, rows(run_sql(data_dir, getattr(module, f"{name.upper()}_SQL")))
    )
    return metrics


def has_local_sort(column, metrics):
    assert "WriteFiles" in metrics.plans
    return bool(
        re.search(
            rf"Arguments: \[{column}#\d+L? ASC NULLS FIRST\], false", metrics.plans
        )
    )


def test_merge_does_not_shuffle_or_sort_unchanged_readings(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, changes, "apply_changes", NO_BROADCASTS
    )
    assert metrics.shuffled_rows < READING_COUNT / 5
    assert not has_local_sort("part", metrics)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("filter_words", [1, 1000])
def test_prefiltered_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, how, filter_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    input_df = make_df(
        spark, "key int, id long", [(n % 900 or None, n) for n in range(2000)]
    )
    lookup_df = make_df(spark, "key long", [(n or None,) for n in range(0, 1200, 3)])
    with session_settings(spark, NO_BROADCASTS):
        actual = rows(joins.Lookup(lookup_df, ["key"]).sift(input_df, how))
    assert_same_rows(actual, rows(input_df.join(lookup_df, "key", how)))


def test_overlapping_writes_restore_session_config(spark):
    original_value = spark.conf.get(MAX_FILE_WRITERS_KEY)
    with ExitStack() as first_write:
        first_write.enter_context(unsorted_writes(spark))
        with unsorted_writes(spark):
            first_write.close()
            assert spark.conf.get(MAX_FILE_WRITERS_KEY) != original_value
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == original_value


def test_refresh_shuffles_each_value_once_for_median(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, changes, "incremental_monthly_refresh", NO_BROADCASTS
    )
    assert metrics.shuffled_rows < 1.5 * READING_COUNT


@pytest.mark.parametrize("small_group_rows", [0, 4, 10_000])
def test_medians_are_exact_regardless_of_group_size_threshold(spark, small_group_rows):
    rng = random.Random(3)
    groups = {
        "close": [
            round(50 + rng.random() / 10 ** rng.randint(1, 9), 12) for _ in range(4000)
        ],
        "huge": [10.0 ** rng.randint(7, 20) for _ in range(99)],
        "apart": [1.01, 1.02, 500.01, 500.02],
        "single": [-3.5],
        None: [1.0, 2.0, 2.0, 7.0, 8.0, 9.0],
    }
    data = [(city, None, value) for city in groups for value in groups[city]]
    input_df = readings(spark, [*data, ("single",), ("silent",)])
    expected = [
        (city, float(statistics.median(Fraction(repr(value)) for value in values)))
        for city, values in groups.items()
    ]
    medians = compute_bucketed_medians(input_df, ["city"], "aqi", small_group_rows)
    assert set(rows(medians.table.select("city", "median_aqi"))) == {
        *expected,
        ("silent", None),
    }
    assert medians.row_count == 6


def test_stream_avoids_load_sort_and_shuffle_of_unchanged_readings(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, streams, "stream_apply_changes", NO_BROADCASTS
    )
    assert metrics.shuffled_rows < READING_COUNT / 4
    load_stage, _ = (
        stage for stage in metrics.stages if stage.outputRecords() == READING_COUNT
    )
    assert load_stage.peakExecutionMemory() == 0


def test_saved_view_loads_shuffle_each_value_once(spark, two_years):
    metrics = profile_and_verify_query(spark, two_years, publishing, "saved_views")
    assert metrics.shuffled_rows < 2.2 * READING_COUNT
    assert not has_local_sort("year", metrics)


def test_load_and_reload_shuffle_each_value_once(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "reload_and_compare"
    )
    assert metrics.shuffled_rows < 2.2 * READING_COUNT
    assert not has_local_sort("year", metrics)


def test_archive_is_written_without_sort(spark, two_years):
    assert not has_local_sort(
        "year", profile_and_verify_query(spark, two_years, exports, "archive_by_year")
    )


def test_summary_counts_days_in_small_tasks(spark, two_years, monkeypatch):
    original_profile, sizes = quality.profile, []

    def profile_spy(df):
        sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return original_profile(df)

    monkeypatch.setattr(quality, "profile", profile_spy)
    assert not has_local_sort(
        "year",
        profile_and_verify_query(spark, two_years, publishing, "dataset_summary"),
    )
    assert sizes == [str(16 * 1024**2)]


def test_small_tasks_preserves_lower_max_partition_bytes(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {key: "1k"}):
        with small_tasks(spark):
            assert spark.conf.get(key) == "1024"
        assert spark.conf.get(key) == "1k"


def test_restarted_load_is_written_without_sort(spark, two_years):
    assert not has_local_sort(
        "year", profile_and_verify_query(spark, two_years, publishing, "etl_restart")
    )


def test_published_tables_are_written_without_sort(spark, two_years):
    assert not has_local_sort(
        "year", profile_and_verify_query(spark, two_years, publishing, "publish_tables")
    )


def test_drilldown_load_is_written_without_sort(spark, two_years):
    assert not has_local_sort(
        "year",
        profile_and_verify_query(spark, two_years, publishing, "published_drilldown"),
    )


def test_validation_load_is_written_without_sort(spark, two_years):
    assert not has_local_sort(
        "year",
        profile_and_verify_query(spark, two_years, publishing, "validate_published"),
    )


def make_multi_city_readings(spark, num_cities, num_days=10):
    """Generate one synthetic reading per city and day, ordered by date."""
    return spark.range(0, num_cities * num_days, numPartitions=1).selectExpr(
        f"hex(xxhash64(id % {num_cities})) AS city",
        f"date_add(DATE '2024-01-01', int(id div {num_cities})) AS reading_date",
        *(f"pmod(hash(id, '{name}'), 4000) / 10 AS {name}" for name in MEASURES),
    )


def parquet_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_storage_size_scales_linearly_with_city_count(spark, tmp_path):
    for num_cities in (8_000, 80_000):
        DailyTable(spark, str(tmp_path / str(num_cities))).load(
            make_multi_city_readings(spark, num_cities)
        )
    assert 0 < parquet_bytes(tmp_path / "80000") < 12 * parquet_bytes(tmp_path / "8000")


def test_median_join_without_broadcast_shuffles_only_missing_values(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "reload_and_compare", NO_BROADCASTS
    )
    assert metrics.shuffled_rows < 2.5 * READING_COUNT


def test_load_output_bytes_scale_linearly_with_city_count(spark):
    bytes_written = []
    for num_cities in (8_000, 80_000):
        with costs(spark) as metrics:
            publish(
                Warehouse.scratch(spark),
                make_multi_city_readings(spark, num_cities),
                stop_after=DAILY,
            )
        bytes_written.append(sum(stage.outputBytes() for stage in metrics.stages))
    assert 0 < bytes_written[1] < 12 * bytes_written[0]


def test_sort_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("airlytics.operators.medians.VALUES_PER_TASK", 1000)
    medians_df = compute_bucketed_medians(
        make_multi_city_readings(spark, 4000), ["city"], "aqi"
    ).table
    partition_sizes_df = medians_df.groupBy(spark_partition_id()).sum("_rows")
    sizes = [size for _, size in rows(partition_sizes_df)]
    assert sum(sizes) == 40_000
    assert max(sizes) < 1500


def test_publish_without_broadcast_sorts_only_imputed_rows(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "publish_tables", NO_BROADCASTS
    )
    assert 0 < count_daily_table_shuffle_rows(metrics) < READING_COUNT / 10


def count_daily_table_shuffle_rows(metrics):
    """Count the rows that reach the daily table's write stage through a shuffle and sort."""
    _, daily_stage = (
        stage for stage in metrics.stages if stage.outputRecords() == READING_COUNT
    )
    return daily_stage.shuffleReadRecords()


def test_drilldown_load_sorts_only_imputed_rows(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "published_drilldown", NO_BROADCASTS
    )
    assert 0 < count_daily_table_shuffle_rows(metrics) < READING_COUNT / 10


def test_validation_load_sorts_only_imputed_rows(spark, two_years):
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "validate_published", NO_BROADCASTS
    )
    assert 0 < count_daily_table_shuffle_rows(metrics) < READING_COUNT / 10


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the task and row group sizes so that the two-year dataset spans many tasks."""
    monkeypatch.setattr("airlytics.session.SMALL_TASK_BYTES", 4096)
    monkeypatch.setattr("airlytics.storage.warehouse.ROW_GROUP_ROWS", 1000)


def rows_per_rollup_task(spark, metrics):
    """Return the number of daily table rows read by each monthly rollup task."""
    _, daily_stage = (
        stage for stage in metrics.stages if stage.outputRecords() == READING_COUNT
    )
    later_stages = (
        stage for stage in metrics.stages if stage.stageId() > daily_stage.stageId()
    )
    rollup_stage = next(stage for stage in later_stages if stage.inputRecords())
    tasks = (
        spark._jsc.sc()
        .statusStore()
        .taskList(rollup_stage.stageId(), 0, rollup_stage.numTasks())
    )
    task_metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
    return [task.inputMetrics().recordsRead() for task in task_metrics]


def test_publish_monthly_rollup_uses_small_tasks(spark, two_years, tiny_tasks):
    metrics = profile_and_verify_query(spark, two_years, publishing, "publish_tables")
    sizes = rows_per_rollup_task(spark, metrics)
    assert sum(sizes) == READING_COUNT
    assert max(sizes) <= 2000


def test_drilldown_monthly_rollup_uses_small_tasks(spark, two_years, tiny_tasks):
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "published_drilldown"
    )
    sizes = rows_per_rollup_task(spark, metrics)
    assert sum(sizes) == READING_COUNT
    assert max(sizes) <= 2000


def test_validation_monthly_rollup_uses_small_tasks(spark, two_years, tiny_tasks):
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "validate_published"
    )
    sizes = rows_per_rollup_task(spark, metrics)
    assert sum(sizes) == READING_COUNT
    assert max(sizes) <= 2000


def get_task_metrics(spark, stage):
    tasks = spark._jsc.sc().statusStore().taskList(stage.stageId(), 0, stage.numTasks())
    return [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]


def test_median_sort_uses_small_tasks_on_cluster(spark, two_years, monkeypatch):
    monkeypatch.setattr("airlytics.session.is_local", lambda _: False)
    monkeypatch.setattr("airlytics.operators.medians.VALUES_PER_TASK", DAYS)
    settings = {"spark.sql.shuffle.partitions": "200"}
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "published_drilldown", settings
    )
    (sort_stage,) = (
        stage for stage in metrics.stages if stage.shuffleReadRecords() == READING_COUNT
    )
    sizes = [
        task.shuffleReadMetrics().recordsRead()
        for task in get_task_metrics(spark, sort_stage)
    ]
    assert max(sizes) <= 5 * DAYS


def test_shuffle_write_uses_small_tasks(spark, two_years, tiny_tasks, monkeypatch):
    monkeypatch.setattr("airlytics.operators.medians.VALUES_PER_TASK", 1000)
    metrics = profile_and_verify_query(
        spark, two_years, publishing, "validate_published"
    )
    (map_stage,) = (
        stage
        for stage in metrics.stages
        if stage.shuffleWriteRecords() == READING_COUNT
    )
    sizes = [
        task.shuffleWriteMetrics().recordsWritten()
        for task in get_task_metrics(spark, map_stage)
    ]
    assert max(sizes) <= 2000
