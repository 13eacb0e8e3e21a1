"""Extract facts from XML financial filings.

Spark's XML reader needs element names up front and tolerates malformed documents, but filings use
arbitrary concept names and must be rejected if truncated. Each task therefore parses its filings with
the standard library, while filtering, casting and deduplication stay in Spark. Filings are fed to
the parser in small chunks, which bounds batch size regardless of their number or length.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, posexplode_outer, regexp_extract_all

from wattledger.functions.dates import iso_date
from wattledger.functions.text import trimmed
from wattledger.operators.bloom import probably_among
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import attach
from wattledger.scratch import materialize
from wattledger.sources.loose_files import with_content

FILING_KEY = ["filer_id", "report_year"]
# Maps each context axis (dimension) to the output column that holds its member.
AXIS_COLUMNS = {
    "plant": "plant_axis",
    "fuel": "fuel_axis",
    "residential_rate": "residential_rate",
    "commercial_rate": "commercial_rate",
    "industrial_rate": "industrial_rate",
}
# Wildcard key in an axis mapping; matches any axis not listed explicitly.
ANY_OTHER_AXIS = "*"
FACTS_PER_BATCH = 10_000
VALIDATION_RESULTS_PER_BATCH = 500
CHARACTERS_PER_CHUNK = 512

_FILING_COLUMNS = [*FILING_KEY, "file_id"]


def _split_into_chunks(filings: DataFrame, *columns: str) -> DataFrame:
    """Explode each filing into ordered chunks (`piece`) and their indexes (`place`); both are null without content."""
    chunks = regexp_extract_all("content", lit(f"(?s).{{1,{CHARACTERS_PER_CHUNK}}}"), 0)
    return with_content(filings, *columns).select(
        *columns, posexplode_outer(chunks).alias("place", "piece")
    )


def _iter_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[str]]]:
    """Yield each filing's metadata as a single-row batch, along with its chunks, which may span multiple batches."""

    def iter_keyed_chunks() -> Iterator[tuple]:
        filing_number, filing = 0, None
        for batch in batches:
            metadata = batch.select(batch.schema.names[:-2])
            for row_index, (chunk_index, chunk) in enumerate(
                zip(batch["place"].to_pylist(), batch["piece"])
            ):
                if not chunk_index:
                    filing_number = filing_number + 1
                    filing = metadata.take([row_index])
                yield (filing_number, filing), chunk.as_py() or ""

    for (_, filing), keyed_chunks in groupby(iter_keyed_chunks(), itemgetter(0)):
        yield filing, map(itemgetter(1), keyed_chunks)


def _find_xml_error(chunks: Iterable[str]) -> str | None:
    # A target with no callbacks checks well-formedness without building a tree.
    parser = ElementTree.XMLParser(target=object())
    try:
        for chunk in chunks:
            parser.feed(chunk)
        parser.close()
    except ElementTree.ParseError as error:
        return str(error)
    return None


def _validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    results = (
        (filing, _find_xml_error(chunks)) for filing, chunks in _iter_documents(batches)
    )
    for result_batch in batched(results, VALIDATION_RESULTS_PER_BATCH):
        filings, errors = zip(*result_batch)
        filings_table = pa.Table.from_batches(filings).combine_chunks()
        yield from filings_table.append_column(
            "problem", pa.array(errors, pa.string())
        ).to_batches()


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _extract_context_values(
    context: ElementTree.Element, axes: Mapping[str, str]
) -> tuple:
    dates, members = {}, {}
    for element in context.iter():
        if _local_name(element) == "member":
            axis = element.get("axis")
            members.setdefault(
                axis if axis in axes else ANY_OTHER_AXIS, "".join(element.itertext())
            )
        else:
            dates.setdefault(_local_name(element), element.text)
    return (
        dates.get("startDate"),
        dates.get("endDate", dates.get("instant")),
        *map(members.get, axes),
    )


def _iter_top_level_elements(chunks: Iterable[str]) -> Iterator[ElementTree.Element]:
    """Yield the root's children incrementally to avoid holding a large filing's full tree in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    # Malformed documents only get here as Bloom filter false positives, and their facts are dropped downstream.
    with suppress(ElementTree.ParseError):
        for chunk in chunks:
            parser.feed(chunk)
            for root in document:
                yield from root[:-1]
                del root[:-1]
        parser.close()
        yield from document[0]


def _iter_facts(chunks: Iterable[str], axes: Mapping[str, str]) -> Iterator[tuple]:
    contexts, pending_facts = {}, defaultdict(list)
    for element in _iter_top_level_elements(chunks):
        name, context_id = _local_name(element), element.get("contextRef")
        if name == "context" and "id" in element.attrib:
            context_id = element.get("id")
            contexts.setdefault(context_id, _extract_context_values(element, axes))
        elif context_id is not None:
            pending_facts[context_id].append((name, "".join(element.itertext())))
        if context_id in contexts:
            yield from (
                (concept, *contexts[context_id], value)
                for concept, value in pending_facts.pop(context_id, ())
            )


def _parse_batches(
    axes: Mapping[str, str], texts: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_types = [pa.int64(), pa.int32(), pa.int64(), *[pa.string()] * len(texts)]
    filings = (
        (filing.to_pylist()[0].values(), chunks)
        for filing, chunks in _iter_documents(batches)
    )
    facts = (
        (*filing, *fact)
        for filing, chunks in filings
        for fact in _iter_facts(chunks, axes)
    )
    for rows in batched(facts, FACTS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), arrow_types)), names=_FILING_COLUMNS + texts
        )


def filter_identified_filings(files_df: DataFrame) -> DataFrame:
    """Return the filings with a non-null filer and report year."""
    return files_df.filter(
        "kind = 'filing' AND filer_id IS NOT NULL AND report_year IS NOT NULL"
    )


def checked_filings(filings: DataFrame, *columns: str) -> DataFrame:
    """Check that inline or file-backed filings are well-formed, returning `columns` and any parse error as `problem`."""
    schema = f"{filings.select(*columns).schema.toNullable().toDDL()}, problem string"
    return _split_into_chunks(filings, *columns).mapInArrow(_validate_batches, schema)


def latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest published filing per filer and year, breaking ties by latest delivery (highest `file_id`)."""
    return top_per_key(filings, FILING_KEY, desc("published_at"), desc("file_id"))


def latest_filing_facts(
    filings: DataFrame, axes: Mapping[str, str] = AXIS_COLUMNS
) -> DataFrame:
    """Return the facts from the latest well-formed filing per filer and year.

    Ranking uses only filing metadata, which avoids shuffling document content.
    """
    metadata_df = checked_filings(filings, *_FILING_COLUMNS, "published_at").filter(
        "problem IS NULL"
    )
    return read_filing_facts(
        filings,
        materialize(latest_filings(metadata_df).select("file_id"), "latest_filings"),
        axes,
    )


def read_filing_facts(
    filings: DataFrame, selected_df: DataFrame, axes: Mapping[str, str] = AXIS_COLUMNS
) -> DataFrame:
    """Return the facts of the selected well-formed filings with their context periods and members, keeping duplicates.

    `selected_df` must be materialized and contain their `file_id`. A Bloom filter skips nearly all other
    documents at read time, so the exact semi join shuffles only facts, however many files are selected.
    """
    string_columns = ["concept", "start_date", "end_date", *axes.values(), "value"]
    selected_df = selected_df.select("file_id")
    parsed_df = _split_into_chunks(
        probably_among(filings, selected_df, "file_id"), *_FILING_COLUMNS
    ).mapInArrow(
        partial(_parse_batches, axes, string_columns),
        f"filer_id bigint, report_year int, file_id bigint, {', '.join(f'{column} string' for column in string_columns)}",
    )
    facts_df = attach(parsed_df, selected_df, ["file_id"], "left_semi")
    date_exprs = {
        column: iso_date(trimmed(column)) for column in ("start_date", "end_date")
    }
    return facts_df.withColumns({**date_exprs, "value": trimmed("value")})
