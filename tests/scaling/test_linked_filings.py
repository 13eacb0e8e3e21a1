"""Shuffle tests for linked filings, fuel allocation and state prices. All plants and parts are synthetic."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from wattledger.operators import gathering
from wattledger.plans.allocation.members import (
    allocate_boiler_fuel,
    reallocate_orphan_totals,
)
from wattledger.plans.operations.prices import with_state_prices
from wattledger.plans.reporting.views import LINKED_PART_MEASURES, Analysis

MONTHLY_KEY = {
    "plant_id": 1,
    "report_date": date(2020, 3, 1),
    "prime_mover": "ST",
    "energy_source": "NG",
}


def test_unlinked_parts_are_not_shuffled(spark, made_up, shuffled_rows):
    source = made_up(
        filing_plant_view=[
            {"record_id": record_id, "plant_class": "steam"} for record_id in "ab"
        ],
        link_filings_to_plant_parts=[
            {"record_id": "a", "part_id": "7"},
            {"record_id": "b"},
        ],
        steam_fuel_shares=[],
        capital_additions=[],
    )
    measure_exprs = (f"double(id) AS {measure}" for measure in LINKED_PART_MEASURES)
    parts_df = spark.range(5000).selectExpr(
        "string(id) AS part_id",
        "id AS plant_id",
        "'unit' AS part_level",
        *measure_exprs,
    )
    source.tables |= {"part_totals": parts_df, "part_catalogue": parts_df}
    linked_df = (
        Analysis(spark, source)
        .linked_filings()
        .select("record_id", "plant_id", "part_net_mwh")
    )
    assert shuffled_rows(linked_df) < 500
    assert collect_sorted_rows(linked_df) == [("a", 7, 7.0), ("b", None, None)]


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_monthly_boiler_fuel_is_shuffled_once_when_plants_fit_in_one_task(
    spark, made_up, shuffles, monkeypatch, rows_per_task
):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", rows_per_task)
    generators = {
        capacity: {"plant_id": 1, "generator_id": str(capacity), "report_year": 2020}
        for capacity in (1, 3)
    }
    source = made_up(
        infer_units=[
            {**generator, "boiler_id": "fed"} for generator in generators.values()
        ],
        load_generators=[
            {**row, "prime_mover": "ST", "capacity_mw": capacity}
            for capacity, row in generators.items()
        ],
        load_boiler_fuel=[
            {**MONTHLY_KEY, "boiler_id": boiler_id, "fuel_mmbtu": 100}
            for boiler_id in ("fed", "stranded")
        ],
    )
    allocated_df = allocate_boiler_fuel(spark, source)
    assert (shuffles(allocated_df, "report_date") == 1) == (rows_per_task == 100)
    assert collect_sorted_rows(allocated_df.select("generator_id", "fuel_mmbtu")) == [
        ("1", 25),
        ("3", 75),
    ]


def test_orphan_totals_are_reallocated_with_one_shuffle(spark, made_up, shuffles):
    source = made_up(
        active_generator_fuels=[
            {**MONTHLY_KEY, "generator_id": "1", "slot": 1, "capacity_mw": 5}
        ],
        load_fuel_totals=[{**MONTHLY_KEY, "prime_mover": "GT", "net_mwh": 40}],
    )
    totals_df = reallocate_orphan_totals(spark, source)
    assert shuffles(totals_df, "report_date") == 1
    assert collect_sorted_rows(totals_df.select("prime_mover", "net_mwh")) == [
        ("ST", 40)
    ]


def test_state_price_join_does_not_reshuffle_deliveries(
    spark, frame, made_up, shuffles
):
    series = {
        "area": "XA",
        "sector": "all_electric_power",
        "frequency": "monthly",
        "fuel_type": "gas",
    }
    source = made_up(
        harvest_plants=[{"plant_id": 1, "state": "XA"}],
        load_bulk_fuel_series=[
            {**series, "report_date": MONTHLY_KEY["report_date"], "cost_per_mmbtu": 3}
        ],
    )
    schema = "row_id bigint, plant_id bigint, fuel_type string, report_date date"
    priced_df = with_state_prices(
        spark,
        source,
        frame(schema, [(n, n, "gas", MONTHLY_KEY["report_date"]) for n in (1, 2)]),
    )
    assert shuffles(priced_df, "row_id") == 1
    assert collect_sorted_rows(priced_df.select("row_id", "state_price")) == [
        (1, 3),
        (2, None),
    ]
