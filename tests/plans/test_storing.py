"""Tests for writing individual job outputs, the full warehouse build, and the analysis views."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import collect_sorted_rows
from wattledger import Warehouse
from wattledger.catalog import all_jobs
from wattledger.operators.periods import Period
from wattledger.plans.filings.accounts import load_financial_statements
from wattledger.plans.filings.eras import convert_legacy_archives
from wattledger.plans.registry.units import infer_units
from wattledger.plans.reporting.build import BuildSettings, build_warehouse
from wattledger.plans.reporting.views import (
    ALL_VIEWS,
    ENTITY_VIEWS,
    OPERATIONS_VIEWS,
    Analysis,
    publish_analysis_views,
)

SIDE_TABLES = {
    "allocate_boiler_fuel": ["stranded_boiler_fuel"],
    "build_authority_links": ["authorities"],
    "build_filer_dimension": ["legacy_filers"],
    "build_plant_crosswalk": ["plants_to_map"],
    "build_stack_crosswalk": ["ambiguous_stacks"],
    "capital_additions": ["negative_capital_additions"],
    "check_reported_totals": ["reported_total_failure_shares"],
    "compile_territories": [
        "utility_territories",
        "authority_territories",
        "respondent_territories",
    ],
    "explode_county_polygons": ["rejected_county_shapes"],
    "generator_marginal_cost": ["marginal_cost_gaps"],
    "harvest_generators": ["generator_attribute_resolution"],
    "harvest_plants": ["plant_attribute_resolution"],
    "harvest_with_conflicts": ["plant_field_failures"],
    "load_boiler_fuel": ["boiler_fuel_conflicts"],
    "load_financial_statements": [
        "statement_income",
        "unmapped_account_rows",
        "mid_year_balances",
    ],
    "load_fuel_receipts": ["coal_mines", "unknown_receipt_codes"],
    "load_fuel_totals": [
        "nuclear_fuel_totals",
        "non_nuclear_fuel_totals",
        "quarantined_fuel_totals",
    ],
    "load_generator_output": ["generator_output_conflicts"],
    "load_generators": ["unknown_generator_codes"],
    "load_plants": ["unknown_region_spellings"],
    "load_rate_schedule_sales": ["quarantined_rate_facts"],
    "load_retail_sales": ["sales_total_mismatches"],
    "load_service_territory": ["unmatched_county_names"],
    "load_steam_fuel": ["unknown_fuel_spellings"],
    "load_steam_plants": ["unknown_plant_spellings"],
    "plant_parts_list": ["parts_with_incomplete_ownership"],
    "repair_fuel_units": ["unrepairable_fuel_values"],
    "screen_hourly_demand": ["demand_flag_summary"],
}


@pytest.fixture(scope="module")
def stored_jobs(spark, rough, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("stored"))
    pool = ThreadPoolExecutor(4)
    yield warehouse, {
        name: pool.submit(all_jobs()[name], spark, rough, warehouse=warehouse)
        for name in SIDE_TABLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SIDE_TABLES)
def test_job_writes_output_and_side_tables(stored_jobs, name):
    warehouse, futures = stored_jobs
    assert futures[name].result().count() == warehouse.read(name).count() > 0
    assert [
        table for table in SIDE_TABLES[name] if warehouse.read(table).isEmpty()
    ] == []


def test_reports_units_with_multiple_unit_codes(spark, made_up, warehouse):
    generators = [
        {"plant_id": 1, "report_year": 2020, "generator_id": generator_id}
        for generator_id in "AB"
    ]
    source = made_up(
        load_generators=[
            {**generator, "unit_code": generator["generator_id"]}
            for generator in generators
        ],
        generator_links=[
            {**generator, "sheet": "boiler", "boiler_id": "shared"}
            for generator in generators
        ],
        monthly_sheets=[
            {**generator, "sheet": "generator"} for generator in generators
        ],
    )
    infer_units(spark, source, warehouse=warehouse)
    assert collect_sorted_rows(warehouse.read("units_with_several_codes")) == [
        (1, 1, 2, "A", "B")
    ]


def test_reports_conflicting_balances_and_keeps_maximum(spark, made_up, warehouse):
    # Synthetic XBRL filing.
    content = """<xbrl><context id="c"><period><instant>2021-12-31</instant></period></context>
        <cash contextRef="c">9</cash><cash contextRef="c">10</cash></xbrl>"""
    source = made_up(
        schedule_rows=[],
        source_files=[(1, "filing", "made-up", 7, 2021, None, content)],
    )
    assert (
        load_financial_statements(spark, source, warehouse=warehouse)
        .first()
        .end_balance
        == 10
    )
    assert collect_sorted_rows(
        warehouse.read("conflicting_balances").select("item", "min_value", "max_value")
    ) == [("cash", 9, 10)]


def test_archive_overwrite_requires_replace_and_preserves_other_years(
    spark, rough, made_up, warehouse
):
    original = convert_legacy_archives(spark, rough, warehouse=warehouse)
    assert warehouse.read("quarantined_legacy_rows").count() > 0
    with pytest.raises(FileExistsError):
        convert_legacy_archives(spark, rough, warehouse=warehouse, years=[2015])
    row = {
        "schedule": "steam",
        "filer_id": 1,
        "report_period": 12,
        "supplement": 0,
        "row_no": 1,
    }
    refiled = made_up(
        schedule_rows=[{**row, "report_year": year} for year in (2015, 2016)]
    )
    convert_legacy_archives(
        spark, refiled, warehouse=warehouse, years=[2015], replace=True
    )
    unchanged = collect_sorted_rows(
        original.filter("schedule = 'steam' AND report_year != 2015").select(
            "record_id"
        )
    )
    assert collect_sorted_rows(
        warehouse.read("legacy_steam").select("record_id")
    ) == sorted([*unchanged, ("steam_2015_12_1_0_1",)])


@pytest.mark.parametrize(
    "settings",
    [
        {"datasets": ["weather"]},
        {"datasets": []},
        {"datasets": ["demand"], "years": [2015]},
    ],
)
def test_build_settings_reject_invalid_datasets_and_years(settings):
    with pytest.raises(ValueError):
        BuildSettings(**settings)


def test_interrupted_build_resumes_without_rewriting_completed_tables(
    spark, small, warehouse, monkeypatch
):
    settings = BuildSettings(["utilities", "demand"])
    original_replace = Warehouse.replace

    def fail_on_retail_sales(self, table, df, **options):
        if getattr(table, "name", table) == "load_retail_sales":
            raise RuntimeError("stopped")
        return original_replace(self, table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "replace", fail_on_retail_sales)
        build_warehouse(spark, small.folder, settings=settings, warehouse=warehouse)
    assert warehouse.has("load_hourly_demand") and not warehouse.has(
        "load_retail_sales"
    )

    resumed = collect_sorted_rows(
        build_warehouse(spark, small.folder, settings=settings, warehouse=warehouse)
    )
    assert resumed == collect_sorted_rows(
        build_warehouse(spark, small.folder, settings=settings)
    )
    assert [warehouse.superseded(name) for name, _ in resumed] == [[]] * 4
    rebuilt = build_warehouse(
        spark, small.folder, settings=settings, warehouse=warehouse, revision="2"
    )
    assert collect_sorted_rows(rebuilt) == resumed
    assert all(warehouse.superseded(name) for name, _ in resumed)


def test_build_applies_filters_and_writes_foreign_key_findings(
    spark, medium, warehouse
):
    state = medium.read(spark, "stack_hours").selectExpr("mode(state)").first()[0]
    settings = BuildSettings(
        ["emissions", "registry", "utilities"], years=[2021], states=[state]
    )
    build_warehouse(spark, medium, settings=settings, warehouse=warehouse)
    assert collect_sorted_rows(
        warehouse.read("load_hourly_emissions")
        .select("report_year", "state")
        .distinct()
    ) == [(2021, state)]
    assert collect_sorted_rows(
        warehouse.read("load_generators").select("report_year").distinct()
    ) == [(2021,)]
    assert warehouse.has("foreign_key_findings") and not warehouse.has(
        "load_fuel_totals"
    )

    all_generators = Analysis(spark, medium, warehouse).table("load_generators")
    assert (
        all_generators.count() == all_jobs()["load_generators"](spark, medium).count()
    )


@pytest.mark.parametrize("frequency", ["raw", "monthly", "annual"])
def test_views_respect_date_range_and_frequency(
    spark, small, tmp_path_factory, frequency
):
    path = tmp_path_factory.getbasetemp() / "views"
    analysis = Analysis(
        spark,
        small,
        path,
        period=Period(frequency, "2019-01-01", "2019-12-01"),
        state_prices=True,
    )
    assert len(analysis.publish()) == len(ENTITY_VIEWS + OPERATIONS_VIEWS)
    for view in OPERATIONS_VIEWS:
        date_stats = spark.sql(
            f"SELECT count(DISTINCT report_date), collect_set(year(report_date)) FROM report_{view}"
        ).first()
        assert tuple(date_stats) == (1 if frequency == "annual" else 12, [2019])
    assert collect_sorted_rows(
        spark.sql("SELECT DISTINCT report_year FROM report_generators")
    ) == [(2019,)]
    assert collect_sorted_rows(
        analysis.table("load_retail_sales").select("report_year").distinct()
    ) == [(2019,)]
    assert collect_sorted_rows(
        analysis.fuel_totals(nuclear=True).select("energy_source").distinct()
    ) == [("NUC",)]
    assert analysis.warehouse.superseded("load_fuel_totals") == []
    exported = spark.read.csv(analysis.export_csv("ownership"), header=True)
    assert exported.count() == spark.table("report_ownership").count() > 0


def test_publishes_all_analysis_views(spark, small):
    analysis = Analysis(
        spark, small, period=Period("annual"), allocated=True, rolling_prices=True
    )
    for view in analysis.publish(ALL_VIEWS):
        assert spark.table(view).count() > 0


def test_linked_filings_join_each_record_to_its_plant_part(spark, small):
    def index_rows(name: str, *key: str, where: str = "true") -> dict:
        return {
            tuple(row[col] for col in key): row
            for row in all_jobs()[name](spark, small).filter(where).collect()
        }

    linked = publish_analysis_views(spark, small).collect()
    links = index_rows("link_filings_to_plant_parts", "record_id")
    parts = index_rows("plant_parts_list", "part_id", where="ownership_type = 'total'")
    fuel_shares = index_rows(
        "steam_fuel_shares", "filer_id", "report_year", "plant_name"
    )
    assert sorted((row.record_id, row.part_id) for row in linked) == sorted(
        (row.record_id, row.part_id) for row in links.values()
    )
    for row in linked:
        part = parts.get((row.part_id,))
        fuel_mix = fuel_shares.get((row.filer_id, row.report_year, row.plant_name))
        expected = (
            (part.plant_id, part.capacity_mw, part.net_mwh)
            if part
            else (None, None, None)
        )
        assert (row.plant_id, row.part_capacity_mw, row.part_net_mwh) == pytest.approx(
            expected
        )
        assert row.heat_rate == pytest.approx(
            fuel_mix.fuel_mmbtu / row.net_mwh if fuel_mix and row.net_mwh else None
        )
    assert any(row.part_net_mwh and row.heat_rate for row in linked)

    classes = spark.sql(
        """SELECT plant_class, bool_and(abs(capacity_factor * 8760 * capacity_mw - net_mwh) < 1e-3),
        count(filer_name) > 0 FROM report_all_filed_plants GROUP BY 1"""
    )
    assert collect_sorted_rows(classes) == [
        (name, True, True) for name in ("hydro", "pumped_storage", "small", "steam")
    ]
