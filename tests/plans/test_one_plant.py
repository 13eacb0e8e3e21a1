"""End-to-end tests of one synthetic plant, from raw sheets to hand-computed costs, ownership and parts.

Two steam generators share a boiler, and the second has null output. A gas turbine has no boiler link.
The plant also reports oil under a prime mover it does not have, and wood that no generator burns.
"""

from datetime import date, datetime

import pytest

from tests.comparing import collect_sorted_rows
from wattledger.plans.allocation.generators import allocate_to_generators
from wattledger.plans.allocation.members import reallocate_orphan_totals
from wattledger.plans.economics.costs import generator_marginal_cost
from wattledger.plans.parts.hierarchy import canonical_plant_parts
from wattledger.plans.parts.ownership import plant_parts_list
from wattledger.plans.registry.units import assign_unit_ids

PLANT = {"plant_id": 1, "report_year": 2021}
JUNE = date(2021, 6, 1)


@pytest.fixture(scope="module")
def plant(made_up):
    def make_generator(
        generator_id: str, prime_mover: str, fuel: str, capacity: str
    ) -> dict:
        release = {
            "source_file": "annual",
            "published_at": datetime(2022, 9, 1),
            "sheet": "existing",
        }
        attributes = {
            "prime_mover": prime_mover,
            "energy_source_1": fuel,
            "capacity_mw": capacity,
        }
        return {
            **PLANT,
            **release,
            **attributes,
            "generator_id": generator_id,
            "status_code": "op",
            "utility_id": 10,
        }

    def make_june_row(
        sheet: str, prime_mover: str, fuel: str | None, ids: dict, **measures: int
    ) -> dict:
        values = {f"{measure}_june": str(value) for measure, value in measures.items()}
        return {
            **PLANT,
            "sheet": sheet,
            "prime_mover": prime_mover,
            "energy_source": fuel,
            **ids,
            **values,
        }

    delivery = {
        "report_month": 6,
        "energy_source": "BIT",
        "fuel_units": 10,
        "mmbtu_per_unit": 20,
        "cost_cents": "250",
    }
    return made_up(
        generator_filings=[
            make_generator("01", "ST", "BIT", "300"),
            make_generator("2", "stm", "BITU", "100"),
            make_generator("GT1", "GT", "DFO", "50"),
        ],
        generator_links=[
            *(
                {
                    **PLANT,
                    "sheet": "boiler",
                    "generator_id": generator_id,
                    "boiler_id": "B",
                }
                for generator_id in "12"
            ),
            {
                **PLANT,
                "sheet": "owner",
                "generator_id": "2",
                "owner_id": 10,
                "owned_share": 0.75,
            },
            {
                **PLANT,
                "sheet": "owner",
                "generator_id": "2",
                "owner_id": 20,
                "owned_share": 0.25,
            },
        ],
        monthly_sheets=[
            make_june_row(
                "totals", "ST", "BIT", {}, net_mwh=144_000, fuel_mmbtu=1_440_000
            ),
            make_june_row("totals", "IC", "DFO", {}, net_mwh=100, fuel_mmbtu=1200),
            make_june_row("totals", "ST", "WDS", {}, net_mwh=7, fuel_mmbtu=90),
            make_june_row(
                "generator", "ST", None, {"generator_id": "1"}, net_mwh=108_000
            ),
            make_june_row("generator", "ST", None, {"generator_id": "2"}),
            make_june_row(
                "boiler",
                "ST",
                "BIT",
                {"boiler_id": "B"},
                fuel_units=72_000,
                mmbtu_per_unit=20,
            ),
        ],
        fuel_receipts=[{**PLANT, **delivery}],
        plant_filings=[],
        source_files=[],
    )


def test_assigns_one_unit_to_shared_boiler_and_another_to_turbine(spark, plant):
    units = assign_unit_ids(spark, plant).select("generator_id", "unit_id", "method")
    assert collect_sorted_rows(units) == [
        ("1", 1, "linked"),
        ("2", 1, "linked"),
        ("GT1", 2, "single"),
    ]


def test_allocates_totals_to_eligible_generators(spark, plant):
    allocated = (
        allocate_to_generators(spark, plant)
        .select("generator_id", "net_mwh", "fuel_mmbtu")
        .dropna()
    )
    assert collect_sorted_rows(allocated) == [
        ("1", 108_000, 1_080_000),
        ("2", 36_000, 360_000),
        ("GT1", 100, 1200),
    ]
    residual = reallocate_orphan_totals(spark, plant).filter("is_residual")
    assert collect_sorted_rows(
        residual.select("report_date", "energy_source", "net_mwh")
    ) == [(JUNE, "WDS", 7)]


def test_computes_heat_rate_and_cost_from_allocated_output(spark, plant):
    costs = generator_marginal_cost(spark, plant, allocated=True)
    actual = costs.select(
        "generator_id",
        "capacity_factor",
        "heat_rate",
        "cost_per_mwh",
        "total_fuel_cost",
    ).dropna()
    assert collect_sorted_rows(actual) == [
        ("1", 0.5, 10, 25, 2_700_000),
        ("2", 0.5, 10, 25, 900_000),
    ]


def test_each_owner_has_owned_and_total_rows(spark, plant):
    parts = plant_parts_list(spark, plant).filter("part_id = '1|2021|operating|unit|1'")
    assert collect_sorted_rows(
        parts.select(
            "owner_id", "ownership_type", "capacity_mw", "net_mwh", "fraction_owned"
        )
    ) == [
        (10, "owned", 375, 135_000, 375 / 400),
        (10, "total", 400, 144_000, 1),
        (20, "owned", 25, 9000, 25 / 400),
        (20, "total", 400, 144_000, 1),
    ]


def test_each_set_of_generators_has_one_canonical_part(spark, plant):
    canonical = (
        canonical_plant_parts(spark, plant)
        .filter("is_canonical")
        .select("part_level", "generators")
    )
    assert collect_sorted_rows(canonical) == [
        ("generator", 1),
        ("generator", 1),
        ("plant", 3),
        ("unit", 1),
        ("unit", 2),
    ]
