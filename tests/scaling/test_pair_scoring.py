"""Scaling tests for candidate pair scoring. All plant names are synthetic."""

from tests.operators.test_similarity import (
    LAYOUT,
    RECORD_SCHEMA,
    reference_matches,
    yearly_records,
)
from wattledger.operators import similarity


def assert_matches_reference(frame, records: list[tuple]) -> None:
    matches_df = similarity.most_similar_by_period(
        frame(RECORD_SCHEMA, records), "id", "year", LAYOUT, 0.75
    )
    assert (
        {row[:2]: row[2:] for row in matches_df.collect()}
        == reference_matches(records, range(len(records)), 0.75)
        != {}
    )


def test_dissimilar_pairs_are_pruned_within_the_scoring_task(frame, monkeypatch):
    materialized = {}
    materialize = similarity.materialize

    def record_materialization(df, label: str):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(similarity, "materialize", record_materialization)
    assert_matches_reference(frame, yearly_records(40))
    # A pair scoring below 6 out of 9 on names and categories cannot reach the threshold, whatever its numeric features.
    assert materialized["history_pairs"].selectExpr("min(shared)").first()[0] > 6


def test_small_batch_and_chunk_sizes_preserve_all_matches(frame, monkeypatch):
    monkeypatch.setattr(similarity, "POSTINGS_PER_LOT", 200)
    monkeypatch.setattr("wattledger.operators.pair_scoring.NUMBERS_AT_ONCE", 50)
    records = yearly_records(40)
    degenerate_name_rows = [
        (year, name, "steam", 1, 0.5, 1.0)
        for year in range(3)
        for name in (None, "", "x")
    ]
    assert_matches_reference(
        frame,
        records
        + [
            (record_id, *row)
            for record_id, row in enumerate(degenerate_name_rows, len(records))
        ],
    )
