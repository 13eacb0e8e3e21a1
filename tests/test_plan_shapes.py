"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from wattledger import Source, TableSpec
from wattledger.catalog import all_jobs
from wattledger.jobs import saved_together, step
from wattledger.operators.bloom import probably_among
from wattledger.operators.joins import with_group_values
from wattledger.plans.emissions.hourly import hourly_emissions
from wattledger.plans.reporting.build import BuildSettings

JOBS = all_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skewed_group_is_split_across_tasks(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 1, nullif(id, 0)) AS plant", "id"
    )
    with_totals_df = with_group_values(skewed_df, ["plant"], total=F.sum("id"))
    with_totals_df.collect()
    assert "skew=true" in plan_of(with_totals_df)


def test_hourly_readings_are_partially_deduplicated_before_single_shuffle(
    spark, small, plan_of
):
    plan = plan_of(hourly_emissions(spark, small))
    assert re.search(
        r"Exchange hashpartitioning\(utc_time.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert len(re.findall(r"Exchange hashpartitioning\(utc_time", plan)) == 1
    assert "Python" not in plan and "SortMergeJoin" not in plan


def test_load_scans_raw_readings_once_and_pushes_down_year_filter(
    spark, small, written_plans
):
    JOBS["load_hourly_emissions"](spark, small, years=[2021])
    (scan,) = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "stack_hours.parquet" in line
    ]
    assert "StringEndsWith(op_date,-2021)" in scan


def test_build_skips_hourly_table_key_check_to_avoid_shuffle(spark, small, monkeypatch):
    checked_tables = []
    monkeypatch.setattr(
        TableSpec, "require_key", lambda table, _: checked_tables.append(table.name)
    )
    JOBS["build_warehouse"](spark, small, settings=BuildSettings(["emissions"]))
    assert checked_tables == ["build_stack_crosswalk", "foreign_key_findings"]


@pytest.mark.parametrize("name", ["extract_filing_facts", "load_hydro_plants"])
def test_filing_content_is_not_shuffled_with_auto_broadcast_disabled(
    spark, small, configure, plan_of, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(plan_of(writer._df, "formatted"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(plan_of(JOBS[name](spark, small.folder), "formatted"))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    assert any("concept#" in columns for columns in shuffle_inputs) and not any(
        "content#" in columns for columns in shuffle_inputs
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    filtered_df = probably_among(df, df.filter("id % 10 = 0"), "id")
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_000 + 0.005 * 90_000
    )


def test_bloom_filter_false_positives_produce_no_filing_facts(
    spark, rough, monkeypatch
):
    expected = collect_sorted_rows(JOBS["extract_filing_facts"](spark, rough.folder))
    monkeypatch.setattr(
        "wattledger.sources.filings.probably_among", lambda filings_df, *_: filings_df
    )
    assert (
        collect_sorted_rows(JOBS["extract_filing_facts"](spark, rough.folder))
        == expected
    )


def test_load_writes_hourly_rows_once_without_consolidation(
    spark, small, written_plans
):
    JOBS["load_hourly_emissions"](spark, small, consolidate=False)
    assert sum("so2_lbs" in plan for plan in written_plans) == 1


def test_sheet_scan_uses_predicate_pushdown_and_column_pruning(spark, small, plan_of):
    plan = plan_of(JOBS["load_generator_output"](spark, small.folder), "formatted")
    assert "EqualTo(sheet,generator)" in plan and "fuel_units_january" not in plan


@pytest.mark.parametrize(
    "name", ["load_fuel_receipts", "apply_column_transforms", "explode_county_polygons"]
)
def test_row_wise_jobs_do_not_shuffle(spark, small, plan_of, name):
    assert not re.search(r"\bExchange|Python", plan_of(JOBS[name](spark, small.folder)))


@pytest.mark.parametrize(
    "name",
    [
        "compile_territories",
        "load_financial_statements",
        "assign_plant_timezones",
        "load_plants",
    ],
)
def test_jobs_use_equi_joins_and_broadcast_only_within_size_limit(
    spark, small, configure, plan_of, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastHashJoin" in plan_of(JOBS[name](spark, small.folder))
    monkeypatch.setattr("wattledger.jobs.LOOKUP_BYTES", 100)
    assert not re.search(
        "Cartesian|Broadcast", plan_of(JOBS[name](spark, small.folder))
    )


def test_shared_step_is_computed_once(spark):
    calls = []

    @step
    def build_range(spark, source, *, count: int = 3):
        calls.append(count)
        return spark.range(count)

    source = Source()
    saved_together(spark, source, build_range, build_range, count=3)
    assert (
        build_range(spark, source).count() == 3
        and build_range(spark, source, count=4).count() == 4
    )
    assert calls == [3, 4]
