"""Tests for the detailed schedules, using synthetic rows and filings with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.comparing import collect_sorted_rows
from wattledger import DataCheckError
from wattledger.plans.filings.reserves import load_depreciation, load_retained_earnings
from wattledger.plans.filings.schedules import (
    load_hydro_plants,
    load_other_filing_schedules,
    load_purchased_power,
    load_transmission_lines,
)

PERIODS = {
    "year": "<startDate>2021-01-01</startDate><endDate>2021-12-31</endDate>",
    "quarter": "<startDate>2021-10-01</startDate><endDate>2021-12-31</endDate>",
    "start": "<instant>2020-12-31</instant>",
    "end": "<instant>2021-12-31</instant>",
}


def make_schedule_row(schedule: str, row_no: int | None, **cells) -> dict:
    key = {"filer_id": 7, "report_year": 2015, "report_period": 12, "supplement": 0}
    return {**key, "schedule": schedule, "row_no": row_no, **cells}


def filing(file_id: int, *facts: tuple, end: str = "</xbrl>") -> tuple:
    """Build a 2021 XBRL filing row from (concept, value, period[, axis, member]) facts."""
    elements = []
    for index, (concept, value, period, *dimension) in enumerate(facts):
        member_xml = (
            '<member axis="{}">{}</member>'.format(*dimension) if dimension else ""
        )
        elements.append(
            f'<context id="c{index}"><period>{PERIODS[period]}</period>{member_xml}</context>'
        )
        elements.append(f'<{concept} contextRef="c{index}">{value}</{concept}>')
    return (
        file_id,
        "made-up",
        7,
        2021,
        datetime(2022, 1, file_id),
        f"<xbrl>{''.join(elements)}{end}",
    )


def test_loads_hydro_plants_from_legacy_and_xml_filings(spark, made_up, warehouse):
    plant_fields = {
        "row_text": " Big  FALLS",
        "project_no": "No. 0215 (a)",
        "net_kwh": "*2500",
        "capex_per_kw": "1.5",
    }
    rows = [
        make_schedule_row("hydro", 1, row_text="superseded", capacity_mw="1"),
        make_schedule_row(
            "hydro", 1, **plant_fields, plant_kind="R.O.R.", year_built="1950.9"
        ),
        make_schedule_row(
            "pumped_storage",
            1,
            row_text="Lift",
            plant_kind="tidal",
            year_built="2016",
            pumping_kwh="-4000",
        ),
        make_schedule_row("hydro", 2, row_text="Not Applicable", capacity_mw="5"),
        make_schedule_row(
            "hydro",
            3,
            row_text="Empty",
            project_no="12",
            capacity_mw="0",
            year_built="1700",
        ),
        make_schedule_row("hydro", 4, **plant_fields, report_period=3),
        make_schedule_row("hydro", None, **plant_fields),
    ]
    facts = [
        ("row_text", "Mill", "year", "hydro", "line-1"),
        ("net_kwh", "3000", "end", "hydro", "line-1"),
        ("net_kwh", "9000", "quarter", "hydro", "line-1"),
        ("row_text", "Lift", "year", "pumped_storage", "line-1"),
        ("year_built", "2016", "year", "pumped_storage", "line-1"),
    ]
    source = made_up(
        detail_rows=rows,
        detail_filings=[filing(1, facts[0]), filing(2, *facts), filing(3, end="")],
    )
    plants = load_hydro_plants(spark, source, warehouse=warehouse)
    columns = (
        "plant_name",
        "project_no",
        "plant_kind",
        "year_built",
        "net_mwh",
        "pumping_mwh",
        "capex_per_mw",
    )
    assert collect_sorted_rows(plants.select("record_id", *columns)) == [
        (
            "hydro_2015_12_7_0_1",
            "big falls",
            215,
            "run_of_river",
            1950,
            2.5,
            None,
            1500,
        ),
        ("pumped_storage_2015_12_7_0_1", "lift", None, None, None, None, -4, None),
        ("xml_hydro_2021_7_line-1", "mill", None, None, None, 3, None, None),
        (
            "xml_pumped_storage_2021_7_line-1",
            "lift",
            None,
            None,
            2016,
            None,
            None,
            None,
        ),
    ]
    assert collect_sorted_rows(warehouse.read("unknown_hydro_spellings")) == [
        ("hydro_kind", "tidal", 1)
    ]


def test_purchases_and_transmission_lines_use_different_empty_row_filters(
    spark, made_up
):
    rows = [
        make_schedule_row(
            "purchased_power",
            1,
            purchase_type=" rq",
            tariff=" No. 4a ",
            billing_mw="12.5 MW",
        ),
        make_schedule_row(
            "purchased_power", 2, row_text="Séller", purchase_type="ZZ", settlement="-3"
        ),
        make_schedule_row(
            "purchased_power",
            3,
            row_text="Nothing",
            purchase_type="NA",
            billing_mw="N/A",
            settlement="0",
        ),
        make_schedule_row(
            "transmission", 1, row_text=" Nörth  End ", end_point=".", circuits="0"
        ),
        make_schedule_row("transmission", 2, row_text="Lines of 115 kV"),
    ]
    source = made_up(detail_rows=rows, detail_filings=[])
    purchases = load_purchased_power(spark, source).select(
        "seller_name", "purchase_label", "tariff", "billing_mw"
    )
    assert collect_sorted_rows(purchases) == [
        ("", "requirements", "No. 4a", 12.5),
        ("seller", None, None, None),
    ]
    lines = load_transmission_lines(spark, source).select(
        "start_point", "end_point", "circuits"
    )
    assert collect_sorted_rows(lines) == [("Nörth  End", None, 0)]
    assert collect_sorted_rows(
        load_other_filing_schedules(spark, source).select(
            "schedule", "subject", "measure", "value"
        )
    ) == [
        ("purchased_power", "", "billing_mw", 12.5),
        ("purchased_power", "seller", "settlement", -3),
        ("transmission", "Nörth  End", "circuits", 0),
    ]
    with pytest.raises(DataCheckError, match="ZZ"):
        load_purchased_power(spark, source, strict=True)


def test_depreciation_maps_year_specific_row_numbers_and_plant_statuses(
    spark, made_up, warehouse
):
    rows = [
        make_schedule_row("depreciation", 4, in_service_usd="1", total_usd="2"),
        make_schedule_row("depreciation", 4, supplement=1, total_usd="99"),
        make_schedule_row("depreciation", 4, report_year=2016, leased_usd="3"),
        make_schedule_row("depreciation", 1, total_usd="99"),
        make_schedule_row("depreciation", 50, total_usd="99"),
    ]
    facts = [
        ("accumulated_depreciation", "4", "start"),
        ("accumulated_depreciation", "9", "end", "plant_status", "f:LeasedOutMember"),
        ("accumulated_depreciation", "10", "end", "plant_status", "LeasedOutMember"),
        ("steam_reserve", "none", "end"),
        ("provision", "99", "year", "plant_status", "Unheard"),
        ("provision", "99", "year", "share_class", "A"),
        ("provision", "99", "quarter"),
    ]
    amounts = load_depreciation(
        spark,
        made_up(detail_rows=rows, detail_filings=[filing(1, *facts)]),
        warehouse=warehouse,
    )
    assert collect_sorted_rows(
        amounts.filter("amount IS NOT NULL OR era = 'xml'").drop("filer_id", "era")
    ) == [
        (2015, "retired_plant", "in_service", 1),
        (2015, "retired_plant", "total", 2),
        (2016, "storage_provision", "leased", 3),
        (2021, "ending_balance", "leased", 10),
        (2021, "starting_balance", "total", 4),
        (2021, "steam_reserve", "total", None),
    ]
    tables = (
        "depreciation_changes",
        "depreciation_functional",
        "unmapped_depreciation_rows",
        "unknown_plant_statuses",
    )
    assert [warehouse.read(name).count() for name in tables] == [10, 1, 1, 1]


def test_retained_earnings_merge_prior_and_current_year_balances(spark, made_up):
    rows = [
        make_schedule_row("retained_earnings", 2, start_balance="1", amount="100"),
        make_schedule_row("retained_earnings", 6, amount="130"),
        make_schedule_row("retained_earnings", 3, amount="30"),
        make_schedule_row("retained_earnings", 7, amount="50"),
        make_schedule_row("retained_earnings", 9, start_balance="51", amount="60"),
        make_schedule_row("retained_earnings", 9, supplement=1, amount="999"),
    ]
    facts = [
        ("subsidiary_earnings", "5", "start"),
        ("common_dividends_amount", "", "year"),
        ("preferred_dividends_amount", "9", "year", "share_class", "A"),
    ]
    source = made_up(detail_rows=rows, detail_filings=[filing(1, *facts)])
    assert collect_sorted_rows(
        load_retained_earnings(spark, source).drop("filer_id", "report_year")
    ) == [
        ("legacy", "income_transferred", None, None, 30, False),
        ("legacy", "subsidiary_earnings", 51, 60, None, True),
        ("legacy", "unappropriated_earnings", 100, 130, None, False),
        ("xml", "common_dividends", None, None, None, False),
        ("xml", "subsidiary_earnings", 5, None, None, False),
    ]
    with pytest.raises(DataCheckError, match="carry over"):
        load_retained_earnings(spark, source, strict=True)
