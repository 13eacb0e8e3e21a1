"""Scaling tests for similarity search and connected components. All plant names are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.comparing import reference_connected_components
from tests.operators.test_similarity import yearly_records
from tests.scaling.test_pair_scoring import assert_matches_reference
from wattledger.operators import graph, similarity
from wattledger.scratch import materialize


@pytest.fixture
def stored(monkeypatch) -> dict[str, list]:
    """Capture the DataFrames materialized by similarity search and connected components, keyed by label."""
    materialized = defaultdict(list)

    def record_materialization(df, label: str):
        materialized[label].append(materialize(df, label))
        return materialized[label][-1]

    for module in (graph, similarity):
        monkeypatch.setattr(module, "materialize", record_materialization)
    return materialized


def test_same_name_plants_emit_only_pairs_containing_a_best_match(frame, stored):
    rng, num_owners = random.Random(2), 120
    rows = [
        (
            year,
            rng.choice(["alder mill"] * 9 + ["alder mill 2"]),
            "steam",
            owner,
            rng.randrange(5) / 4,
            1.0,
        )
        for owner in range(num_owners)
        for year in range(8)
        if rng.random() < 0.8
    ]
    rng.shuffle(rows)
    assert_matches_reference(
        frame, [(record_id, *row) for record_id, row in enumerate(rows)]
    )
    assert num_owners < stored["history_pairs"][0].count() < 20 * num_owners


def test_blocks_that_fit_in_one_batch_are_not_shuffled_per_term(frame, shuffled_rows):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcd", k=24)) for _ in range(60)]
    rows = [
        (2 * n + year, year, name, "steam", n, n, n)
        for n, name in enumerate(names)
        for year in range(2)
    ]
    records_df = frame(
        "id int, year int, name string, kind string, owner int, site int, built int",
        rows,
    )
    layout = similarity.RecordLayout(
        "name", 2.0, {"kind": 2.0, "owner": 1.0, "site": 1.0, "built": 1.0}, [], (3, 4)
    )
    matches_df = similarity.most_similar_by_period(
        records_df, "id", "year", layout, 0.3
    )
    assert matches_df.filter("match DIV 2 = id DIV 2").count() == len(rows)
    assert shuffled_rows(matches_df) < 300 * len(names)


def test_group_exceeding_batch_size_is_split_without_losing_matches(
    frame, stored, monkeypatch
):
    monkeypatch.setattr(similarity, "POSTINGS_PER_LOT", 40)
    assert_matches_reference(frame, yearly_records(40))
    assert stored["slices"][0].selectExpr("max(slices)").first()[0] > 1


def test_converged_components_are_excluded_from_later_iterations(frame, stored):
    chain = [(node, node + 1) for node in range(8)]
    edges = chain + [
        (hub, hub + offset) for hub in range(100, 1100, 10) for offset in (1, 2, 3)
    ]
    components_df = graph.connected_components(frame("a int, b int", edges), "a", "b")
    assert sorted(map(tuple, components_df.collect())) == sorted(
        reference_connected_components(edges).items()
    )
    assert max(edges_df.count() for edges_df in stored["links"][1:]) <= len(chain)
