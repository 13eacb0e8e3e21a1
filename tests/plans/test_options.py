"""Tests for the options of the allocation, cost, registry and data quality jobs."""

import pytest
from pyspark.sql.functions import count, median, trunc

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError, Source
from wattledger.catalog import all_jobs
from wattledger.operators.periods import Period
from wattledger.operators.validation import QuantileExpectation, check_frequency_ratio
from wattledger.operators.voting import FieldRule, most_frequent
from wattledger.plans.allocation.generators import allocate_to_generators
from wattledger.plans.economics.costs import generator_marginal_cost
from wattledger.plans.filings.steam import load_steam_plants
from wattledger.plans.operations.monthly import load_fuel_totals, load_generator_output
from wattledger.plans.operations.receipts import apply_column_transforms
from wattledger.plans.parts.hierarchy import canonical_plant_parts
from wattledger.plans.parts.ownership import plant_parts_list
from wattledger.plans.quality.structure import check_keys
from wattledger.plans.registry.entities import harvest_plants
from wattledger.plans.registry.generators import load_generators

JOBS = all_jobs()


def totals(df, *keys) -> dict:
    return {
        row[:-1]: row[-1]
        for row in df.groupBy(*keys).sum("net_mwh").collect()
        if row[-1]
    }


@pytest.mark.parametrize(
    ("frequency", "grain"), [("monthly", "month"), ("annual", "year")]
)
def test_allocated_and_unallocated_generation_sum_to_reported_totals(
    spark, rough, warehouse, frequency, grain
):
    allocated = allocate_to_generators(
        spark, rough, period=Period(frequency), warehouse=warehouse
    )
    combined = allocated.unionByName(
        warehouse.read("unallocated_totals"), allowMissingColumns=True
    )
    reported = totals(
        load_fuel_totals(spark, rough), "plant_id", trunc("report_date", grain)
    )
    assert totals(combined, "plant_id", "report_date") == pytest.approx(reported)
    assert totals(warehouse.read("allocate_by_generator_fuel")) == pytest.approx(
        totals(allocated)
    )
    assert warehouse.has("allocate_to_owners") and warehouse.has(
        "check_allocation_conservation"
    )


def test_annual_marginal_cost_within_date_range(spark, medium):
    monthly = generator_marginal_cost(
        spark, medium, period=Period("monthly", "2019-01-01", "2020-12-31")
    )
    annual = generator_marginal_cost(
        spark, medium, period=Period("annual", "2019-01-01", "2020-12-31")
    )
    assert collect_sorted_rows(check_frequency_ratio(annual, monthly, 12)) == [
        (2019, 1, 12, True),
        (2020, 1, 12, True),
    ]
    assert totals(annual, "plant_id") == pytest.approx(totals(monthly, "plant_id"))
    stats = annual.agg(
        median("heat_rate"), median("capacity_factor"), count("cost_per_mwh")
    ).first()
    assert 6 < stats[0] < 14 and 0.05 < stats[1] < 1 and stats[2] > 0


def test_marginal_cost_can_include_non_reporting_generators(spark, small):
    reported_count = load_generator_output(spark, small).count()
    allocated = generator_marginal_cost(spark, small, allocated=True)
    assert allocated.count() > reported_count and totals(allocated) == pytest.approx(
        totals(allocate_to_generators(spark, small))
    )
    all_generator_costs = generator_marginal_cost(spark, small, all_generators=True)
    assert all_generator_costs.count() >= 12 * load_generators(spark, small).count()


def test_distinct_parts_list_drops_non_canonical_parts_and_ownership_duplicates(
    spark, small
):
    canonical = plant_parts_list(spark, small).join(
        canonical_plant_parts(spark, small).filter("is_canonical"), "part_id", "semi"
    )
    key = plant_parts_list.table.key
    expected = collect_sorted_rows(
        canonical.filter("NOT ownership_duplicate").select(*key)
    )
    assert (
        collect_sorted_rows(plant_parts_list(spark, small, distinct=True).select(*key))
        == expected
    )


def test_conflicting_coordinates_resolve_after_rounding_and_supplement_takes_precedence(
    spark, made_up, frame
):
    reports = [
        {"plant_id": 1, "report_year": 2020, "latitude": degrees, "city": "Old"}
        for degrees in (30.25, 30.15, 30.21)
    ]
    source = made_up(
        plant_filings=reports, generator_filings=[], monthly_sheets=[], fuel_receipts=[]
    )
    supplement = frame(
        "plant_id bigint, city string, latitude double",
        [(1, "New", None), (2, None, 5.0)],
    )
    plants = harvest_plants(spark, source, supplement=supplement, strict=True)
    assert collect_sorted_rows(plants.select("plant_id", "city", "latitude")) == [
        (1, "New", 30.2),
        (2, None, 5.0),
    ]


def test_unresolved_plant_attributes_raise_in_strict_mode(spark, made_up):
    reports = [
        {"plant_id": 1, "report_year": 2020, "city": city} for city in ("Here", "There")
    ]
    with pytest.raises(DataCheckError, match="city"):
        harvest_plants(spark, made_up(plant_filings=reports), strict=True)


def test_patch_retains_plant_row_with_missing_name(spark, made_up, frame):
    key = {
        "schedule": "steam",
        "filer_id": 1,
        "report_year": 2015,
        "report_period": 12,
        "supplement": 0,
    }
    rows = [
        {**key, "row_no": row_no, "row_text": "-", "net_kwh": "5000"}
        for row_no in (1, 2)
    ]
    patches = frame(
        "record_id string, plant_name string", [("steam_2015_12_1_0_2", "mill")]
    )
    plants = load_steam_plants(
        spark, made_up(schedule_rows=rows, source_files=[]), patches=patches
    )
    assert collect_sorted_rows(plants.select("plant_name", "net_mwh")) == [("mill", 5)]


def test_column_transforms_apply_extra_steps(spark, small):
    withheld = apply_column_transforms(
        spark, small, extra_steps=[lambda df: df.filter("is_withheld")]
    )
    assert collect_sorted_rows(withheld) == collect_sorted_rows(
        apply_column_transforms(spark, small).filter("is_withheld")
    )


def test_check_keys_raises_on_missing_column(spark, small):
    source = Source(
        small.folder,
        tables={"demand_days": small.read(spark, "demand_days").drop("plan_date")},
    )
    with pytest.raises(DataCheckError, match="plan_date"):
        check_keys(spark, source)


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("check_allocation_conservation", {"strict": True}),
        ("check_completeness", {"strict": True}),
        ("check_constraints", {"strict": True}),
        ("check_cost_bounds", {"strict": True}),
        ("check_demand_calendar", {"strict": True}),
        ("check_foreign_keys", {"strict": True}),
        ("check_keys", {"strict": True}),
        (
            "check_quantile_bounds",
            {"strict": True, "cases": [QuantileExpectation("NG", 50, low=5)]},
        ),
        ("fuel_output_correlation", {"floor": 0.9999}),
        ("harvest_with_conflicts", {"strict": True}),
        ("load_generators", {"strict": True}),
        ("reconcile_balances", {"strict": True}),
    ],
)
def test_strict_checks_raise_on_invalid_data(spark, rough, name, options):
    with pytest.raises(DataCheckError):
        JOBS[name](spark, rough, **options)


def test_drift_raises_in_strict_mode(spark, made_up):
    delivery = {
        "plant_id": 1,
        "report_year": 2020,
        "report_month": 1,
        "energy_source": "NG",
        "fuel_units": 1.0,
    }
    source = made_up(
        fuel_receipts=[
            {**delivery, "mmbtu_per_unit": mmbtu} for mmbtu in (1.0, 1.0, 1.0, 50.0)
        ]
    )
    with pytest.raises(DataCheckError, match="drifted"):
        JOBS["check_drift"](spark, source, strict=True)


@pytest.mark.parametrize(
    ("name", "options"),
    [
        (
            "check_quantile_bounds",
            {
                "cases": [
                    QuantileExpectation("NG", 50, 0.8, 1.2),
                    QuantileExpectation("PEAT", 50, 0, 0),
                ]
            },
        ),
        (
            "harvest_with_conflicts",
            {
                "rules": dict.fromkeys(
                    ["utility_id", "plant_name", "state"], FieldRule(most_frequent, "-")
                )
            },
        ),
    ],
)
def test_strict_checks_pass_on_valid_data(spark, small, name, options):
    assert JOBS[name](spark, small, strict=True, **options).count() > 0
