"""Similarity search tests. All plant names are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from wattledger.operators import similarity
from wattledger.operators.similarity import RecordLayout, SimilaritySearch

RECORD_SCHEMA = "id int, year int, name string, kind string, owner int, capacity double, share double"
LAYOUT = RecordLayout("name", 2.0, {"kind": 2.0, "owner": 1.0}, ["capacity", "share"])


def reference_matches(records: list[tuple], query_ids: range, threshold: float) -> dict:
    """Find each query's best match in every other year by brute force. Record IDs must equal their list indices."""
    _, years, names, kinds, owners, *numerics = map(np.array, zip(*records))
    ngram_counts = [
        Counter(
            name[i : i + size]
            for size in range(2, 11)
            for i in range(len(name or "") - size + 1)
        )
        for name in names
    ]
    doc_freq, postings, vectors = (
        Counter(ngram for counts in ngram_counts for ngram in counts),
        defaultdict(list),
        [],
    )
    for record_id, counts in enumerate(ngram_counts):
        tfidf = {
            ngram: n * (math.log((1 + len(ngram_counts)) / (1 + doc_freq[ngram])) + 1)
            for ngram, n in counts.items()
        }
        norm = math.hypot(*tfidf.values())
        vectors.append({ngram: 2 * weight / norm for ngram, weight in tfidf.items()})
        for ngram, weight in vectors[-1].items():
            postings[ngram].append((record_id, weight))
    postings, numerics = {
        ngram: list(map(np.array, zip(*entries))) for ngram, entries in postings.items()
    }, np.array(numerics)
    norms = np.sqrt(
        5 + 4 * np.array(list(map(bool, vectors))) + (numerics**2).sum(axis=0)
    )
    best_matches = {}
    for query_id in query_ids:
        dot_products = (
            4.0 * (kinds == kinds[query_id])
            + (owners == owners[query_id])
            + numerics[:, query_id] @ numerics
        )
        for ngram, weight in vectors[query_id].items():
            dot_products[postings[ngram][0]] += weight * postings[ngram][1]
        cosines = (dot_products / norms / norms[query_id]).round(6)
        for year in set(years.tolist()) - {years[query_id]}:
            match_id = np.where(years == year, cosines, -1).argmax()
            if cosines[match_id] >= threshold:
                best_matches[query_id, year] = (
                    match_id,
                    pytest.approx(cosines[match_id], abs=1.1e-6),
                )
    return best_matches


@pytest.fixture
def searched(frame):
    """Provide a function that runs a search, verifies every `step`th record and returns the comparison count."""

    def search_and_verify(
        records: list[tuple], threshold: float = 0.75, step: int = 1
    ) -> int:
        search = SimilaritySearch(
            frame(RECORD_SCHEMA, records), "id", "year", LAYOUT, threshold
        )
        actual = {
            row[:2]: row[2:]
            for row in search.matches().filter(f"record % {step} = 0").collect()
        }
        assert (
            actual
            == reference_matches(records, range(0, len(records), step), threshold)
            != {}
        )
        return search.comparisons

    return search_and_verify


def test_comparisons_scale_near_linearly_on_similar_names_without_losing_matches(
    searched,
):
    def make_numbered_records(count: int) -> list[tuple]:
        rng = random.Random(count)
        return [
            (n, rng.randrange(4), f"alder creek station {n}", "steam", 1, 0.5, 1.0)
            for n in range(count)
        ]

    small_count = searched(make_numbered_records(1000), 0.6)
    large_count = searched(make_numbered_records(16_000), 0.6, step=80)
    assert small_count < 15 * 1000 and math.log(large_count / small_count, 16) < 1.25


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_search_is_exact_across_text_categorical_and_numeric_features(
    searched, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "PARTS_PER_CELL", 4)
    rng = random.Random(0)
    words = "alder birch cedar mill falls unit 1 2 22".split()

    def make_record(record_id: int) -> tuple:
        name = rng.choice(
            [None, "", "x", *[" ".join(rng.choices(words, k=rng.randint(1, 3)))] * 20]
        )
        categoricals = rng.choice(["steam", "steam", "gas", None]), rng.choice(
            [1, 2, 3, None]
        )
        return (
            record_id,
            rng.randrange(3),
            name,
            *categoricals,
            round(rng.random(), 1),
            rng.choice([0.0, 1.0]),
        )

    searched(list(map(make_record, range(400))), threshold)


def test_duplicate_records_are_searched_once(searched):
    assert (
        searched(
            [(n, n % 3, "alder mill", "steam", 1, 0.5, 0.0) for n in range(900)], step=7
        )
        == 6
    )


def test_rejects_zero_threshold(frame):
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySearch(frame(RECORD_SCHEMA), "id", "year", LAYOUT, 0)


def yearly_records(num_plants: int) -> list[tuple]:
    rng, words, rows = (
        random.Random(1),
        "alder birch cedar elm fir hazel mill falls creek point".split(),
        [],
    )
    for _ in range(num_plants):
        plant = (
            " ".join(rng.sample(words, 3)),
            rng.choice(["steam", "gas"]),
            rng.randrange(3),
        )
        years = [year for year in range(12) if rng.random() < 0.8]
        rows += [
            (year, *plant, rng.random(), rng.choice([0.0, 1.0]))
            for year in [*years, years[0]]
        ]
    return [(record_id, *row) for record_id, row in enumerate(rows)]


def test_recurring_plant_is_not_reindexed_for_each_year(searched, monkeypatch):
    tables, materialize = [], similarity.materialize
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda *args: tables.append(materialize(*args)) or tables[-1],
    )
    records = yearly_records(40)
    searched(records)
    assert max(table.count() for table in tables) < 12 * len(records)


def test_search_is_exact_with_mixed_short_and_long_posting_lists(searched, monkeypatch):
    monkeypatch.setattr(similarity, "SHORT_LIST_LIMITS", (4, 6))
    searched(yearly_records(40), 0.6)
