"""Test the queries and the pipeline on the sample tables and on a small corpus with known data quality issues."""

import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.comparing import (
    assert_same_rows,
    expected_rows,
    reference_connected_components,
)
from tests.llm.corpora import edge_case_rows, generate_text
from wattledger.llm import execution, queries
from wattledger.llm.pieces import DEFAULT_MODEL, decode_tokens, load_piece_model


@pytest.fixture(scope="module")
def folder(samples, tmp_path_factory):
    """Return the path to a copy of the smallest sample, with null, empty and duplicate texts added under new IDs."""
    folder = tmp_path_factory.mktemp("corpus")
    for name, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
        ("benchmark", "item_id", "text"),
    ):
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        texts = [None, "", *table[text_col][:3].to_pylist() * 2]
        added = pa.Table.from_pylist(
            [{id_col: n, text_col: text} for n, text in enumerate(texts, 10**6)],
            table.schema,
        )
        pq.write_table(pa.concat_tables([table, added]), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query", [queries.dedupe_passages, queries.dedupe_lines, queries.archive_pages]
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    actual = query(spark, folder).toArrow()
    assert_same_rows(
        actual, expected_rows(connection, query.__name__), actual.column_names[:1]
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, folder):
    rows = queries.score_language_model(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert (
        0
        > sum(row.score for row in rows if row.held_out)
        > sum(row.base_score for row in rows if row.held_out)
    )


def test_quality_filter_agrees_with_held_out_labels(spark, samples):
    labels_df = queries.read_table(spark, samples / "sf0.01", "labels")
    quality_df = queries.judge_document_quality(spark, samples / "sf0.01").join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        quality_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[0] < 0.02
    assert (
        quality_df.where("quality = 1 AND NOT base_failed")
        .selectExpr("avg(int(kept))")
        .first()[0]
        > 0.99
    )


def test_written_shards_are_complete_and_balanced(spark, folder):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }
    rows = queries.shard_documents(spark, folder).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(len(texts)))


def test_encoded_documents_match_sentencepiece(spark, folder):
    reference = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    tokens_by_doc = {row["doc_id"]: reference.encode(row["text"] or "") for row in docs}
    assert {
        row[0]: row[1:] for row in queries.encode_documents(spark, folder).collect()
    } == {
        doc_id: (token_ids, len(token_ids), True)
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_near_duplicate_groups_match_fingerprint_connected_components(spark, folder):
    rows = queries.group_near_duplicates(spark, folder).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert (
        {row.doc_id: row.component_id for row in rows}
        == reference_connected_components(edges)
        != {doc_id: doc_id for doc_id in fingerprints}
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.filter_page_urls,
        queries.dedupe_lines,
        queries.find_benchmark_leaks,
        queries.judge_document_quality,
    ],
)
def test_native_query_plan_has_no_python_udfs_or_cross_joins(
    spark, folder, query, written_plans
):
    execution.store(query(spark, folder), "result")
    assert not re.findall(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_pipeline_applies_every_stage(spark, frame, documents, tmp_path):
    footer = "\n".join(generate_text(n, 6) for n in (301, 302, 303))
    question = generate_text(304, 20)
    long_text = generate_text(305, 3000)
    clean_docs = {n: generate_text(n, 60 + n) for n in range(70)} | {
        100: f"{generate_text(100, 50)}\n{footer}",
        101: long_text,
    }
    dirty_docs = [
        (200, generate_text(200, 80).replace(" ", "### ")),
        (201, f"{generate_text(201, 50)}\n{footer}"),
        (202, clean_docs[100]),
        (203, f"{long_text} more"),
        (204, f"{generate_text(204, 40)} {question}"),
    ]
    documents([*clean_docs.items(), *dirty_docs, *edge_case_rows()]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame("item_id long, text string", [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    rows = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), load_piece_model()
    ).collect()
    assert {row.doc_id: row.text for row in rows} == clean_docs | {
        201: generate_text(201, 50)
    } | dict(edge_case_rows()[4:])
    assert all(row.round_trip for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})


def test_every_stage_handles_empty_input(spark, documents, folder):
    empty_df = documents([])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, empty_df, folder)
        assert (result_df.dtypes, result_df.collect()) == (empty_df.dtypes, [])
    assert corpus_pipeline.STAGES[-1][1](spark, empty_df, folder).collect() == []
