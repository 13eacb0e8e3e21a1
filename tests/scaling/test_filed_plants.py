"""Scaling test for the filing plant view, using a synthetic filing."""

from datetime import datetime

from tests.comparing import collect_sorted_rows
from wattledger.plans.filings import eras
from wattledger.plans.filings.filers import filing_plant_view

YEAR_PERIOD_XML = (
    "<period><startDate>2021-01-01</startDate><endDate>2021-12-31</endDate></period>"
)
FILING = f"""<xbrl><context id="a">{YEAR_PERIOD_XML}</context><context id="b">{YEAR_PERIOD_XML}<member axis="plant">Mill</member></context>
    <filer_name contextRef="a">Alder Power</filer_name><capacity_mw contextRef="b">50</capacity_mw></xbrl>"""


def test_filings_are_parsed_once_for_plants_and_filers(spark, made_up, monkeypatch):
    calls, read_facts = [], eras.latest_filing_facts
    monkeypatch.setattr(
        eras,
        "latest_filing_facts",
        lambda filings: calls.append(filings) or read_facts(filings),
    )
    file_metadata = {
        "file_id": 1,
        "kind": "filing",
        "filer_id": 1,
        "report_year": 2021,
        "published_at": datetime(2022, 4, 1),
    }
    plants_df = filing_plant_view(
        spark,
        made_up(source_files=[{**file_metadata, "content": FILING}], schedule_rows=[]),
    )
    assert collect_sorted_rows(
        plants_df.select("filer_name", "plant_name", "capacity_mw")
    ) == [("Alder Power", "mill", 50)]
    assert len(calls) == 1
