"""All files built in this module, including the corrupt ones, are synthetic test data."""

import csv
import io
import json
import os
import zipfile
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.zipping import build_zip_archive
from wattledger.plans.emissions.hourly import read_emission_archives
from wattledger.plans.filings.accounts import flatten_taxonomy
from wattledger.plans.filings.eras import extract_filing_facts
from wattledger.plans.operations.prices import load_bulk_fuel_series
from wattledger.plans.utilities.distributed import load_distributed_capacity
from wattledger.sources.archives import (
    explode_archive_lines,
    get_archive_errors,
    unzip_archives,
)
from wattledger.sources.delimited import split_csv_fields


def make_file_rows(kind: str, *rows: dict) -> list[dict]:
    defaults = {"kind": kind, "path": "made-up", "published_at": datetime(2022, 1, 1)}
    return [
        {"file_id": file_id, **defaults, **row}
        for file_id, row in enumerate(rows, start=1)
    ]


def filing(facts: str) -> str:
    return f"""<?xml version="1.0" encoding="UTF-8"?><xbrl xmlns="urn:made-up" xmlns:f="urn:facts">{facts}
        <context id='year'><period><startDate>2021-01-01</startDate><endDate>2021-12-31</endDate></period></context>
        <context id="odd"><period><instant>2021-02-30</instant></period>
            <member axis="plant"> A &amp; B</member><member axis="plant">second</member></context></xbrl>"""


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a, "é', max_size=5), min_size=1, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_csv_fields_round_trip(frame, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = frame(
        "place int, line string", enumerate(buffer.getvalue().splitlines())
    )
    assert [
        fields
        for _, fields in collect_sorted_rows(
            lines_df.select("place", split_csv_fields("line"))
        )
    ] == records


def test_archives_are_fully_read_or_quarantined(spark, made_up, warehouse):
    short_csv = b'UNITID,"Gload  (MW)",ignored,OP_DATE\r\n007,5.5,"a,b",01-02-2019\r\n\r\n\xe9\x85,n/a\r\n'
    long_csv = b"op_hour\n" + b"7\n" * 12_000
    corrupt_zip = build_zip_archive(
        {"good.csv": short_csv, "bad.csv": b"state\nXXXX\n"}
    ).replace(b"XXXX", b"YYYY")
    payloads = [
        build_zip_archive(
            {
                "a.csv": short_csv,
                "readme.txt": b"x\ny",
                "in.zip": build_zip_archive({"b.csv": long_csv}),
            }
        ),
        corrupt_zip,
        b"junk",
        None,
    ]
    source = made_up(
        source_files=make_file_rows(
            "archive", *({"payload": payload} for payload in payloads)
        )
    )
    readings_df = read_emission_archives(spark, source, warehouse=warehouse)
    actual_df = readings_df.filter("member_name != 'b.csv'").select(
        "line_no", "stack_id", "gross_load_mw", "op_date", "state"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, "7", 5.5, date(2019, 1, 2), None),
        (2, "\xe9\x85", None, None, None),
    ]
    assert collect_sorted_rows(readings_df.filter("op_hour = 7").select("line_no")) == [
        (line_no,) for line_no in range(1, 12_001)
    ]
    assert collect_sorted_rows(
        warehouse.read("quarantined_archives").select("file_id")
    ) == [(2,), (3,), (4,)]


def test_sample_archive_rows_match_stdlib_csv(spark, medium):
    def iter_csv_members(payload: bytes):
        archive = zipfile.ZipFile(io.BytesIO(payload))
        for name in archive.namelist():
            if name.endswith(".zip"):
                yield from iter_csv_members(archive.read(name))
            elif name.endswith(".csv"):
                yield name, archive.read(name).decode("latin-1")

    expected = []
    for file in pq.read_table(f"{medium.folder}/source_files.parquet").to_pylist():
        if file["payload"] and zipfile.is_zipfile(io.BytesIO(file["payload"])):
            for name, text in iter_csv_members(file["payload"]):
                for line_no, record in enumerate(
                    csv.DictReader(io.StringIO(text)), start=1
                ):
                    heat = next(
                        value
                        for column, value in record.items()
                        if column.lower().startswith("heat_input")
                    )
                    expected.append(
                        (
                            file["file_id"],
                            name,
                            line_no,
                            float(heat) if heat not in ("", "nan") else None,
                        )
                    )
    actual_df = read_emission_archives(spark, medium).select(
        "file_id", "member_name", "line_no", "heat_mmbtu"
    )
    assert expected and collect_sorted_rows(actual_df) == sorted(expected)


def test_extracts_facts_from_latest_well_formed_filing(spark, made_up, warehouse):
    facts = """<f:a contextRef="year"> 1 </f:a><f:a contextRef="year">1</f:a><f:a contextRef="year">2</f:a>
        <f:b contextRef="odd"><![CDATA[x<y]]>&#233;</f:b><f:c contextRef="nowhere">3</f:c><f:d contextRef="year"/>
        <!-- <f:e contextRef="year">4</f:e> --><group><f:g contextRef="year">5</f:g></group>"""
    contents = [
        filing('<f:old contextRef="year">0</f:old>'),
        filing(facts),
        filing(facts)[:-3],
        filing("a & b"),
        None,
    ]
    source = made_up(
        source_files=make_file_rows(
            "filing",
            *(
                {"filer_id": 1, "report_year": 2021, "content": text}
                for text in contents
            ),
        )
    )
    actual_df = extract_filing_facts(spark, source, warehouse=warehouse).select(
        "file_id", "concept", "end_date", "plant_axis", "value"
    )
    end_date = date(2021, 12, 31)
    assert collect_sorted_rows(actual_df) == [
        (2, "a", end_date, None, "1"),
        (2, "a", end_date, None, "2"),
        (2, "b", None, " A & B", "x<yé"),
        (2, "d", end_date, None, None),
    ]
    table_names = ("instant_facts", "duration_facts", "quarantined_filings")
    assert [warehouse.read(name).count() for name in table_names] == [1, 3, 3]


def test_large_filing_is_not_truncated(spark, made_up):
    facts = "".join(f'<f:a contextRef="year">{value}</f:a>' for value in range(60_000))
    contents = {
        2021: filing(facts),
        2022: filing("").replace("</xbrl>", f"{facts}</xbrl>"),
    }
    rows = make_file_rows(
        "filing",
        *(
            {"filer_id": 1, "report_year": year, "content": text}
            for year, text in contents.items()
        ),
    )
    totals_df = (
        extract_filing_facts(spark, made_up(source_files=rows))
        .groupBy("report_year")
        .agg(F.sum("value"))
    )
    assert collect_sorted_rows(totals_df) == [
        (year, sum(range(60_000))) for year in contents
    ]


def test_folder_option_overrides_source_files_table(spark, small, tmp_path):
    contents = {
        "filings/2021/517_z.xbrl": filing('<f:a contextRef="year">old</f:a>').encode(),
        "filings/2021/517_a.xbrl": filing('<f:a contextRef="year">new</f:a>').encode(
            "utf-8-sig"
        ),
        "filings/2022/517_a.xbrl": filing(
            '<f:a contextRef="year">later</f:a>'
        ).encode(),
        "archives/2019/xa.zip": build_zip_archive({"a.csv": b"state\nxa\n"}),
        "sheets/2008/first.csv": "utility_id,total_cap,res_pv_pct,mystery\n7,200,25,1\n".encode(
            "utf-8-sig"
        ),
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    facts_df = extract_filing_facts(
        spark, small, folder=tmp_path / "filings", years=[2021]
    )
    assert collect_sorted_rows(
        facts_df.select("filer_id", "report_year", "file_id", "value")
    ) == [(517, 2021, 2, "new")]
    assert collect_sorted_rows(
        read_emission_archives(spark, small, folder=tmp_path / "archives").select(
            "state"
        )
    ) == [("XA",)]
    capacity_df = load_distributed_capacity(spark, small, folder=tmp_path / "sheets")
    assert collect_sorted_rows(capacity_df.dropna()) == [
        (7, "UNK", 2008, "residential", "pv", 50.0)
    ]


def test_skips_sheets_shorter_than_header_and_footer_and_reports_schema_drift(
    spark, made_up, warehouse
):
    sheets = [
        "title only",
        None,
        'title\nUtility Number,Mystery\n5,1\nx,2\n"foot, note"',
    ]
    source = made_up(
        source_files=make_file_rows(
            "sheet", *({"report_year": 2013, "content": text} for text in sheets)
        )
    )
    assert load_distributed_capacity(spark, source, warehouse=warehouse).count() == 6
    drift = collect_sorted_rows(warehouse.read("capacity_sheet_drift"))
    assert {(2013, "mystery", "extra"), (2013, "state", "missing")} <= set(drift)
    assert (2013, "utility_id", "missing") not in drift


def test_latest_revision_replaces_entire_series_and_invalid_lines_are_quarantined(
    spark, made_up, warehouse
):
    def make_line(series: str, last_updated: str, *data) -> str:
        return json.dumps(
            {
                "series_id": f"ELEC.{series}.M",
                "last_updated": last_updated,
                "data": data,
            }
        )

    lines = [
        make_line(
            "COST_BTU.NG-XA-98",
            "b",
            ["202101", 1e-7],
            ["202102", "W"],
            ["202103", 2],
            ["202103", 3],
            ["x", 1],
            5,
        ),
        make_line("COST_BTU.NG-XA-98", "a", ["202104", 9]),
        make_line("COST_BTU.NG-XA-98", "c", ["202105", 9])[:-1],
        make_line("RECEIPTS_BTU.NG-XA-98", "a", ["202103", 4]),
        make_line("COST_BTU.PEAT-XA-98", "a", ["202101", 9]),
        f"[{make_line('COST_BTU.NG-XB-98', 'a', ['202101', 9])}]",
    ]
    series_df = load_bulk_fuel_series(
        spark,
        made_up(source_files=make_file_rows("series", {"content": "\r\n".join(lines)})),
        warehouse=warehouse,
    )
    actual_df = series_df.select(
        F.month("report_date"), "cost_per_mmbtu", "received_mmbtu"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 1e-7, None),
        (2, None, None),
        (3, 3.0, 4000.0),
    ]
    quarantined_df = warehouse.read("quarantined_series").select("line_no", "reason")
    assert collect_sorted_rows(quarantined_df) == [
        (3, "broken_line"),
        (5, "unknown_code"),
        (6, "broken_line"),
    ]


def test_uses_first_concept_definition_in_latest_valid_taxonomy(spark, made_up):
    def make_taxonomy_json(*balances: str) -> str:
        return json.dumps(
            [
                {
                    "concepts": [
                        {
                            "name": "cash",
                            "balance": balance,
                            "references": {"account": 7},
                        }
                    ]
                }
                for balance in balances
            ]
        )

    contents = [
        make_taxonomy_json("old"),
        make_taxonomy_json("debit", "credit"),
        make_taxonomy_json("cut", "off")[:-9],
    ]
    source = made_up(
        source_files=make_file_rows(
            "taxonomy", *({"content": text} for text in contents)
        )
    )
    assert collect_sorted_rows(
        flatten_taxonomy(source.read(spark, "source_files"))
    ) == [("cash", "7", "debit", "reported")]


def test_reads_deeply_nested_archives_without_treating_identical_siblings_as_cycles(
    frame,
):
    payload = build_zip_archive({"deep.csv": b"header\nline\n"})
    for _ in range(1100):
        payload = build_zip_archive({"inner.zip": payload})
    chunks_df = unzip_archives(
        frame(
            "file_id long, payload binary",
            [(1, build_zip_archive({"a.zip": payload, "b.zip": payload}))],
        )
    )
    assert collect_sorted_rows(explode_archive_lines(chunks_df)) == [
        (1, [index, 0], "deep.csv", "header", 1, "line") for index in (0, 1)
    ]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_single_archive_is_decompressed_by_multiple_tasks(frame, method):
    inner_zip = build_zip_archive(
        {f"{month}.csv": f"month\n{month}\n".encode() for month in range(24)}, method
    )
    chunks_df = unzip_archives(
        frame(
            "file_id long, payload binary",
            [(1, build_zip_archive({"year.zip": inner_zip}, method))],
        )
    )
    rows = collect_sorted_rows(
        chunks_df.selectExpr("member_place", "lines", "spark_partition_id()")
    )
    assert [lines for _, lines, _ in rows] == [[str(month)] for month in range(24)]
    assert len({partition_id for *_, partition_id in rows}) >= 4


def test_each_member_is_decoded_with_its_configured_encoding(frame):
    text = "name\nCañón\n"
    members = {
        "old.csv": text.encode("latin-1"),
        "new.csv": text.encode("utf-8-sig"),
        "wide.csv": text.encode("utf-16"),
    }
    misencoded_members = {**members, "newer.csv": text.encode("latin-1")}
    archives_df = frame(
        "file_id long, payload binary",
        [(1, build_zip_archive(members)), (2, build_zip_archive(misencoded_members))],
    )
    chunks_df = unzip_archives(archives_df, {"new*": "utf-8", "wide.csv": "utf-16"})
    assert (
        collect_sorted_rows(
            explode_archive_lines(chunks_df).select("file_id", "header", "line")
        )
        == [(1, "name", "Cañón")] * 3
    )
    ((file_id, error),) = get_archive_errors(chunks_df).collect()
    assert file_id == 2 and error.startswith("UnicodeDecodeError")
    with pytest.raises(LookupError):
        unzip_archives(archives_df, {"*": "no-such-encoding"})
