from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from wattledger import Warehouse
from wattledger.plans.utilities.programs import PROGRAMS, load_survey_program_tables


def report(sheet: str, **fields) -> dict:
    return {
        "sheet": sheet,
        "report_year": 2020,
        "utility_id": 1,
        "state": " xa",
        **fields,
    }


@pytest.fixture(scope="module")
def stored(spark, made_up, tmp_path_factory) -> Warehouse:
    # Synthetic survey rows.
    rows = [
        report(
            "green_pricing",
            residential_revenue_k="1,200.5",
            industrial_revenue_k="2",
            total_revenue_k="7",
        ),
        report("green_pricing", residential_revenue_k="999"),
        report("green_pricing", utility_id=88888, residential_revenue_k="999"),
        report("green_pricing", utility_id=None, residential_revenue_k="999"),
        report(
            "net_metering",
            commercial_wind_capacity_mw="1.5",
            total_wind_capacity_mw="1.5",
            commercial_pv_customers="1,2",
        ),
        report(
            "dynamic_pricing",
            residential_real_time="y",
            commercial_real_time="X",
            industrial_real_time="N",
        ),
        report(
            "operations",
            region_codes="norgird / LKP; ??",
            observed="i",
            lost_mwh="n/a",
            resale_revenue_k="3",
        ),
        report("merger", merge_date="7/1/2020", merge_company=" North Co "),
        report("merger", merge_date="2/30/2020", merge_company="South Co"),
    ]
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("programs"))
    load_survey_program_tables(spark, made_up(program_sheets=rows), warehouse=warehouse)
    return warehouse


def test_unpivots_first_report_per_valid_utility_by_class_in_dollars(stored):
    rows = stored.read("program_green_pricing").select(
        "state", "authority_code", "customer_class", "revenue_usd"
    )
    assert collect_sorted_rows(rows) == [
        ("XA", "UNK", "commercial", None),
        ("XA", "UNK", "industrial", 2000),
        ("XA", "UNK", "residential", 1_200_500),
    ]
    mismatches = stored.read("wrong_program_totals").select(
        "program", "measure", "reported", "computed"
    )
    assert collect_sorted_rows(mismatches) == [
        ("green_pricing", "revenue_k", 7, 1202.5)
    ]


def test_unpivots_by_customer_class_and_technology(stored):
    rows = stored.read("program_net_metering").select(
        "customer_class", "technology", "capacity_mw", "customers"
    )
    assert rows.count() == 9
    assert collect_sorted_rows(rows.dropna(thresh=3)) == [
        ("commercial", "wind", 1.5, None)
    ]


def test_parses_flags_regions_and_dates(stored):
    assert [
        flag
        for _, flag in collect_sorted_rows(
            stored.read("program_dynamic_pricing").select("customer_class", "real_time")
        )
    ] == [None, False, True]
    assert collect_sorted_rows(
        stored.read("program_operations").select("regions", "observed", "lost_mwh")
    ) == [("LAKEPOOL_NORGRID", False, None)]
    assert collect_sorted_rows(
        stored.read("program_operating_revenue")
        .select("revenue_class", "revenue_usd")
        .dropna()
    ) == [("resale", 3000)]
    mergers = stored.read("program_mergers").select("merge_company", "merge_date")
    assert collect_sorted_rows(mergers) == [
        ("North Co", date(2020, 7, 1)),
        ("South Co", None),
    ]


def test_loads_every_program_from_sample_data_without_duplicates(spark, dataset):
    rows = load_survey_program_tables(spark, dataset).toArrow().to_pandas()
    assert set(rows["program"]) == set(PROGRAMS)
    assert not rows.duplicated(
        [*rows.columns[:10].drop("regions"), "merge_date", "merge_company"]
    ).any()
