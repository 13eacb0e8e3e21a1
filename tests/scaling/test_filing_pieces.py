"""Tests for chunked filing parsing. All filings, including the malformed ones, are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparing import collect_sorted_rows
from wattledger.sources.filings import checked_filings, read_filing_facts

FILING_SCHEMA = "filer_id bigint, report_year int, file_id bigint, content string"
TEXT = "é\N{HIGH VOLTAGE SIGN}\n\N{ELECTRIC PLUG}." * 3000
LONG_FILING = f'<xbrl><context id="c"/><note contextRef="c">{TEXT}</note></xbrl>'


def test_long_filings_are_parsed_in_chunks_across_arrow_batches(
    frame, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    filings_df = frame(
        FILING_SCHEMA, [(1, 2021, file_id, LONG_FILING) for file_id in (1, 2)]
    ).coalesce(1)
    parser_inputs = []
    map_in_arrow = type(filings_df).mapInArrow
    monkeypatch.setattr(
        type(filings_df),
        "mapInArrow",
        lambda df, *args: parser_inputs.append(df) or map_in_arrow(df, *args),
    )
    assert collect_sorted_rows(checked_filings(filings_df, "file_id")) == [
        (1, None),
        (2, None),
    ]
    assert collect_sorted_rows(
        read_filing_facts(filings_df, filings_df).select("file_id", "value")
    ) == [(1, TEXT), (2, TEXT)]
    assert [
        df.agg(F.max(length(df.columns[-1]))).first()[0] < 1000 for df in parser_inputs
    ] == [True, True]


def test_malformed_filing_does_not_affect_others_in_partition(frame):
    external_entity_xml = '<!DOCTYPE xbrl SYSTEM "made-up.dtd"><xbrl>&unknown;</xbrl>'
    contents = [
        "<<" + LONG_FILING,
        LONG_FILING,
        LONG_FILING[:-2],
        None,
        "",
        LONG_FILING,
        external_entity_xml,
    ]
    filings_df = frame(
        FILING_SCHEMA,
        [(1, 2021, file_id, text) for file_id, text in enumerate(contents)],
    ).coalesce(1)
    results = collect_sorted_rows(checked_filings(filings_df, "file_id"))
    assert [(file_id, error is None) for file_id, error in results] == [
        (n, n in (1, 5)) for n in range(7)
    ]
