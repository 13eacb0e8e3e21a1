from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparing import collect_sorted_rows
from wattledger.plans.emissions.analysis import (
    approx_emission_quantiles,
    attribute_emissions_to_owners,
    emissions_rollup,
    subplant_emission_rates,
)
from wattledger.plans.emissions.hourly import (
    load_hourly_emissions,
    scan_emission_partitions,
)
from wattledger.plans.emissions.partitions import POLLUTANTS


def make_reading(state: str, date_str: str, load_mw: float, **overrides) -> dict:
    return {
        "monitor_plant_id": 1,
        "stack_id": "1",
        "state": state,
        "op_date": date_str,
        "op_hour": 0,
        "gross_load_mw": load_mw,
        **overrides,
    }


def test_reload_overwrites_only_selected_partitions_and_keeps_quarantine_reasons(
    spark, made_up, warehouse
):
    registry = {
        "assign_plant_timezones": [{"plant_id": 1, "utc_offset": -6}],
        "generator_links": [
            {
                "sheet": "crosswalk",
                "monitor_plant_id": 1,
                "stack_id": "02",
                "plant_id": plant_id,
            }
            for plant_id in (1, 5)
        ],
    }
    valid_rows = [
        make_reading("XA", "01-01-2020", 1),
        make_reading("xa", "01-01-2021", 2),
        make_reading("XB", "01-02-2021", 3000),
    ]
    invalid_rows = [
        make_reading("XA", "02-30-2021", 0),
        make_reading("XA", "01-01-2020", 0, op_hour=24),
        make_reading("XA", "01-01-2020", 0, stack_id="2"),
        make_reading("XA", "01-01-2020", 0, monitor_plant_id=7),
    ]
    load_hourly_emissions(
        spark,
        made_up(stack_hours=valid_rows + invalid_rows, **registry),
        warehouse=warehouse,
    )
    updated_source = made_up(
        stack_hours=[{**row, "gross_load_mw": 9} for row in valid_rows], **registry
    )
    stored = load_hourly_emissions(
        spark, updated_source, warehouse=warehouse, years=[2021], states=["XA"]
    )

    expected = [(2020, "XA", 1), (2021, "XA", 9), (2021, "XB", 3)]
    for df in (stored, warehouse.read("consolidated_hourly_emissions")):
        assert (
            collect_sorted_rows(df.select("report_year", "state", "gross_load_mw"))
            == expected
        )
    reasons = collect_sorted_rows(
        warehouse.read("quarantined_readings").select("row_id", "reason")
    )
    assert [reason for _, reason in reasons] == [
        "bad_date",
        "bad_hour",
        "ambiguous_plant",
        "no_offset",
    ]


def test_scan_prunes_partitions_and_columns(spark, medium, warehouse, capsys):
    stored = load_hourly_emissions(
        spark, medium, warehouse=warehouse, consolidate=False
    )
    scan = scan_emission_partitions(spark, medium, warehouse=warehouse)
    scanned_files = set(scan.inputFiles()) & set(stored.inputFiles())
    assert scanned_files and all("report_year=2021" in file for file in scanned_files)
    assert len(scanned_files) < sum(
        "report_year=2021" in file for file in stored.inputFiles()
    )
    scan.explain("formatted")
    assert "so2_lbs" not in capsys.readouterr().out


def test_rate_quantile_rank_error_is_within_one_percent(spark, dataset):
    readings = pd.read_parquet(f"{dataset.folder}/stack_hours.parquet")
    readings["state"] = (
        readings["state"]
        .str.strip()
        .replace(["", ".", "nan"], None)
        .fillna("UNK")
        .str.upper()
    )
    unpivoted = readings.query("0 < heat_mmbtu < inf").melt(
        ["state", "heat_mmbtu"], POLLUTANTS, "pollutant"
    )
    groups = dict(
        list(unpivoted[np.isfinite(unpivoted["value"])].groupby(["state", "pollutant"]))
    )
    estimates = approx_emission_quantiles(spark, dataset).collect()
    assert len(estimates) == 3 * len(groups)
    for estimate in estimates:
        group = groups[estimate.state, estimate.pollutant]
        rate = group["value"] / group["heat_mmbtu"]
        weight = 100 * group["heat_mmbtu"] / group["heat_mmbtu"].sum()
        assert estimate.readings == len(group)
        assert (
            weight[rate < estimate.rate].sum() - 1
            <= estimate.percentile
            <= weight[rate <= estimate.rate].sum() + 1
        )


def test_scan_loads_missing_partitions(spark, medium, warehouse):
    expected = scan_emission_partitions(spark, medium)
    states = sorted(row.state for row in expected.select("state").distinct().collect())
    load_hourly_emissions(
        spark,
        medium,
        warehouse=warehouse,
        years=[2021],
        states=states[:1],
        consolidate=False,
    )
    assert len(states) > 1
    assert collect_sorted_rows(
        scan_emission_partitions(spark, medium, warehouse=warehouse)
    ) == collect_sorted_rows(expected)


@pytest.fixture(scope="module")
def two_stacks(made_up):
    """Return a source for a synthetic plant where stack 1 maps to generators A and B and stack 2 is unmapped."""
    plant_year = {"plant_id": 1, "report_year": 2020}
    stack_links = [
        {"plant_id": 1, "stack_id": "1", "generator_id": generator_id}
        for generator_id in "AB"
    ]
    monthly_fields = {
        "plant_id": 1,
        "report_date": date(2020, 12, 1),
        "fuel_mmbtu": 1.0,
    }
    return made_up(
        stack_hours=[
            make_reading(
                "XA", "12-31-2020", 100, op_hour=17, op_time=0.5, co2_tons=8.0
            ),
            make_reading(
                "XA", "12-31-2020", 40, op_hour=18, op_time=1.0, co2_tons=float("nan")
            ),
            make_reading(
                "XB", "12-31-2020", 10, op_hour=18, stack_id="2", co2_tons=1.0
            ),
        ],
        assign_plant_timezones=[{"plant_id": 1, "utc_offset": -6}],
        generator_links=[],
        build_stack_crosswalk=[{**link, "monitor_plant_id": 1} for link in stack_links],
        subplant_ids=[{**link, "subplant_id": 0} for link in stack_links],
        load_generators=[
            {
                **plant_year,
                "generator_id": generator_id,
                "capacity_mw": capacity,
                "utility_id": 5,
            }
            for generator_id, capacity in (
                ("A", 30.0),
                ("B", 10.0),
                ("C", 60.0),
                ("D", None),
            )
        ],
        load_ownership=[
            {**plant_year, "generator_id": "A", "owner_id": 9, "fraction_owned": 1.0}
        ],
        allocate_to_generators=[
            {**monthly_fields, "generator_id": generator_id, "net_mwh": 40.0}
            for generator_id in "ABC"
        ],
    )


def test_rollup_groups_by_utc_period_and_defaults_null_sums_to_zero(spark, two_stacks):
    annual_totals = emissions_rollup(spark, two_stacks).where("period = 'year'")
    assert collect_sorted_rows(
        annual_totals.selectExpr(
            "group_key", "year(period_start)", "readings", "gross_mwh", "co2_tons"
        )
    ) == [
        ("1", 2020, 1, 50, 8),
        ("1", 2021, 2, 40, 1),
        ("1|1", 2020, 1, 50, 8),
        ("1|1", 2021, 1, 40, 0),
        ("1|2", 2021, 1, 0, 1),
        ("XA", 2020, 1, 50, 8),
        ("XA", 2021, 1, 40, 0),
        ("XB", 2021, 1, 0, 1),
    ]


def test_owner_attribution_uses_linked_generators_with_plant_level_fallback(
    spark, two_stacks
):
    shares = attribute_emissions_to_owners(spark, two_stacks)
    assert collect_sorted_rows(
        shares.selectExpr(
            "owner_id", "hour(utc_time)", "stacks", "gross_load_mw", "co2_tons"
        )
    ) == [
        (5, 0, 2, 10 + 7, 0.7),
        (5, 23, 1, 25, 2),
        (9, 0, 2, 30 + 3, 0.3),
        (9, 23, 1, 75, 6),
    ]


def test_subplant_rates_count_each_reading_once_in_its_local_month(spark, two_stacks):
    rates = subplant_emission_rates(spark, two_stacks)
    columns = (
        "subplant_id",
        "report_date",
        "readings",
        "hour_coverage",
        "net_mwh",
        "co2_per_gross_mwh",
        "co2_per_net_mwh",
    )
    assert collect_sorted_rows(rates.select(*columns)) == [
        (-1, date(2020, 12, 1), 1, 1 / 744, None, None, None),
        (0, date(2020, 12, 1), 2, 2 / 744, 80, 8 / 90, 0.1),
    ]


@pytest.mark.parametrize(
    "analysis",
    [emissions_rollup, attribute_emissions_to_owners, subplant_emission_rates],
)
def test_analysis_reads_only_selected_stored_partitions(
    spark, two_stacks, warehouse, analysis
):
    stored = load_hourly_emissions(
        spark, two_stacks, warehouse=warehouse, consolidate=False
    )
    result = analysis.compute(
        spark, two_stacks, warehouse=warehouse, years=[2020], states=["XB"]
    )
    scanned_files = set(result.inputFiles()) & set(stored.inputFiles())
    assert scanned_files and all("state=XB" in file for file in scanned_files)
    assert warehouse.superseded(load_hourly_emissions.table.name) == []
    assert analysis(
        spark, two_stacks, warehouse=warehouse, plants=[2]
    ).isEmpty() and warehouse.has(analysis.table.name)
