import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from tests.comparing import collect_sorted_rows, reference_connected_components
from wattledger import DataCheckError, Source
from wattledger.operators import similarity
from wattledger.operators.matching import PARAM_GRID, Hyperparameters, train_matcher
from wattledger.plans.filings.steam import (
    FILED_PLANT_YEAR_KEY,
    FUELS,
    load_steam_plants,
    steam_fuel_shares,
)
from wattledger.plans.linkage.across_years import (
    link_plants_across_years,
    score_plant_grouping,
    similar_steam_records,
)
from wattledger.plans.linkage.to_parts import (
    MATCH_FEATURES,
    candidate_scores,
    hand_labels,
    link_filings_to_plant_parts,
    match_features,
    score_link_consistency,
)


def _scale_to_norm(vectors: np.ndarray, target_norm: float) -> np.ndarray:
    return (
        target_norm
        * vectors
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    )


def brute_force_matches(records: pd.DataFrame) -> dict[tuple, tuple]:
    """Find each record's best match in every other year by all-pairs cosine similarity on dense vectors."""
    ngram_counts = [
        Counter(
            name[start : start + size]
            for size in range(2, 11)
            for start in range(len(name) - size + 1)
        )
        for name in records["plant_name"]
    ]
    doc_freqs = Counter(ngram for counts in ngram_counts for ngram in counts)
    idf = pd.Series(
        {
            ngram: math.log((1 + len(records)) / (1 + freq)) + 1
            for ngram, freq in doc_freqs.items()
        }
    )
    numeric = records[["capacity_mw", *(f"{fuel}_share" for fuel in FUELS)]].fillna(0)
    numeric = (
        ((numeric - numeric.min()) / (numeric.max() - numeric.min()))
        .fillna(0)
        .to_numpy()
    )
    weights = {
        "plant_kind": 2.0,
        "construction_kind": 1.0,
        "year_built": 1.0,
        "filer_id": 1.0,
    }
    feature_blocks = [
        _scale_to_norm((pd.DataFrame(ngram_counts).fillna(0) * idf).to_numpy(), 2),
        *(
            weight * pd.get_dummies(records[column].astype(str)).to_numpy()
            for column, weight in weights.items()
        ),
        numeric[:, :1],
        _scale_to_norm(numeric[:, 1:], 1),
    ]
    vectors = _scale_to_norm(np.hstack(feature_blocks), 1)
    scores = (vectors @ vectors.T).round(6)
    ids = records["record_id"]
    years = records["report_year"]
    best_matches = {}
    for i, j in sorted(
        zip(*np.nonzero(scores >= 0.75)), key=lambda pair: (-scores[pair], ids[pair[1]])
    ):
        if years[i] != years[j]:
            best_matches.setdefault((ids[i], years[j]), (ids[j], scores[i, j]))
    return best_matches


def _same_group_pairs(groups: dict) -> set[tuple]:
    return {
        pair
        for pair in combinations(sorted(groups), 2)
        if groups[pair[0]] == groups[pair[1]]
    }


def with_fuel_shares(spark, source: Source) -> pd.DataFrame:
    records = load_steam_plants(spark, source).join(
        steam_fuel_shares(spark, source), FILED_PLANT_YEAR_KEY, "left"
    )
    return records.toArrow().to_pandas()


@pytest.fixture(scope="module")
def true_matches(spark, dataset) -> dict[tuple, tuple]:
    return brute_force_matches(with_fuel_shares(spark, dataset))


@pytest.fixture(params=["wide_cells", "deep_trees"])
def search_mode(request, monkeypatch) -> None:
    if request.param == "deep_trees":
        monkeypatch.setattr(similarity, "PARTS_PER_CELL", 2)


def test_similarity_search_matches_brute_force(
    spark, dataset, true_matches, search_mode
):
    actual = {
        row[:2]: row[2:]
        for row in similar_steam_records(spark, Source(dataset.folder)).collect()
    }
    correct = [
        key
        for key, (match, _) in actual.items()
        if true_matches.get(key, [None])[0] == match
    ]
    assert len(correct) == len(actual) == len(true_matches) > 0
    assert [actual[key][1] for key in correct] == pytest.approx(
        [true_matches[key][1] for key in correct], abs=1.1e-6
    )


def test_similarity_search_is_exact_for_duplicates_one_letter_names_and_null_categories(
    spark, made_up, search_mode
):
    names = ["a", "b", "mill", "mill", "mill 2", "ab"]
    plants = [
        {
            "record_id": f"{year}-{index}",
            "report_year": year,
            "plant_name": name,
            "filer_id": 1,
            "capacity_mw": index,
        }
        | ({"year_built": 1950} if (year + index) % 4 == 0 else {})
        for year in range(2010, 2014)
        for index, name in enumerate(names[year % 2 * 2 :])
    ]
    source = made_up(load_steam_plants=plants, steam_fuel_shares=[])
    expected = brute_force_matches(with_fuel_shares(spark, source))
    actual = {
        row[:2]: row[2:] for row in similar_steam_records(spark, source).collect()
    }
    assert actual == {
        key: (match, pytest.approx(score, abs=1.1e-6))
        for key, (match, score) in expected.items()
    }


def test_cross_year_linkage_agrees_with_mutual_best_matches(
    spark, dataset, true_matches, warehouse
):
    edges = {(record, match) for (record, _), (match, _) in true_matches.items()}
    ambiguous = {record for edge in edges if edge[::-1] not in edges for record in edge}
    true_pairs = _same_group_pairs(
        reference_connected_components(
            edge for edge in edges if edge[0] not in ambiguous
        )
    )

    plants = (
        link_plants_across_years(spark, dataset, warehouse=warehouse)
        .toArrow()
        .to_pandas()
    )
    predicted_pairs = _same_group_pairs(
        dict(zip(plants["record_id"], plants["plant_key"]))
    )
    assert (
        len(true_pairs & predicted_pairs)
        >= 0.97 * max(len(true_pairs), len(predicted_pairs))
        > 0
    )
    assert plants["plant_key"].equals(
        plants.groupby("plant_key")["record_id"].transform("min")
    )
    assert plants["repeated_year"].equals(
        plants.duplicated(["plant_key", "report_year"], keep=False)
    )
    singleton_share = (plants["plant_key"].value_counts() == 1).sum() / len(plants)
    assert warehouse.read(
        "plant_grouping_summary"
    ).first().alone_share == pytest.approx(singleton_share)


def test_cross_year_linkage_has_high_pairwise_precision(spark, medium):
    sites = dict(
        load_steam_plants(spark, medium)
        .select("record_id", "mapped_plant_id")
        .dropna()
        .collect()
    )
    plants = dict(
        link_plants_across_years(spark, medium)
        .select("record_id", "plant_key")
        .collect()
    )
    predicted = _same_group_pairs({record: plants[record] for record in sites})
    known = _same_group_pairs(sites)
    correct = len(predicted & known)
    score = score_plant_grouping(spark, medium).first()
    assert tuple(score) == (
        len(predicted),
        len(known),
        correct,
        correct / len(predicted),
        correct / len(known),
    )
    assert score.precision > 0.95


def test_predictions_meet_accuracy_threshold_and_labels_override_them(
    spark, medium, warehouse
):
    links = link_filings_to_plant_parts(spark, medium, warehouse=warehouse)
    outcomes = Counter(row.match_type for row in links.collect())
    assert outcomes.total() == load_steam_plants(spark, medium).count()
    assert (
        outcomes["correct"]
        >= 0.8 * (outcomes["correct"] + outcomes["overwritten"] + outcomes["missed"])
        >= 80
    )
    is_invalid = """NOT (part_id <=> IF(match_type = 'non_match', NULL, coalesce(label_part_id, predicted_part_id)))
        OR (predicted_part_id IS NULL) != (probability IS NULL) OR probability <= 0.5"""
    assert links.where(is_invalid).isEmpty()
    assert warehouse.read("link_training_quality").first().f1 > 0.7
    assert collect_sorted_rows(
        link_filings_to_plant_parts(spark, Source(medium.folder))
    ) == collect_sorted_rows(links)
    labelled_plant_count = score_link_consistency(spark, medium, strict=True).count()
    assert (
        score_link_consistency(spark, medium, links=links).count()
        >= labelled_plant_count
    )


def test_matcher_generalizes_to_held_out_records(spark, medium):
    pairs = match_features(spark, medium).join(
        hand_labels(spark, medium).dropna(), "record_id"
    )
    pairs = pairs.selectExpr(
        "*",
        "part_id = label_part_id AS is_match",
        "crc32(record_id) % 3 = 0 AS is_unseen",
    )
    matcher = train_matcher(
        pairs.where("NOT is_unseen"), MATCH_FEATURES, "is_match", "record_id"
    )
    held_out = (
        pairs.where("is_unseen")
        .withColumn("probability", matcher.probability())
        .toArrow()
        .to_pandas()
    )
    assert (
        held_out.loc[
            held_out.groupby("record_id")["probability"].idxmax(), "is_match"
        ].mean()
        >= 0.8
    )
    assert (
        train_matcher(pairs.where("is_match"), MATCH_FEATURES, "is_match", "record_id")
        is None
    )


def test_inconsistent_part_links_raise_in_strict_mode(spark, medium):
    with pytest.raises(DataCheckError, match="is_consistent"):
        score_link_consistency(
            spark, medium, links=candidate_scores(spark, medium), strict=True
        )


def test_similarity_search_is_exact_when_only_numeric_features_differ(spark, made_up):
    rng = np.random.default_rng(0)
    plants = [
        {
            "record_id": f"{n:04d}",
            "report_year": 2010 + n % 3,
            "plant_name": f"mill{' 2' * (n % 7 == 0)}",
            "filer_id": 1,
        }
        | {"capacity_mw": rng.uniform(0, 1000)}
        for n in range(900)
    ]
    fuel_shares = [
        {
            "filer_id": 1,
            "report_year": 2010 + n,
            "plant_name": "mill",
            "coal_share": 1 - n / 9,
            "gas_share": 0.5,
        }
        for n in range(3)
    ]
    source = made_up(load_steam_plants=plants, steam_fuel_shares=fuel_shares)
    expected = brute_force_matches(with_fuel_shares(spark, source))
    actual = {
        row[:2]: row[2:] for row in similar_steam_records(spark, source).collect()
    }
    assert actual == {
        key: (match, pytest.approx(score, abs=1.1e-6))
        for key, (match, score) in expected.items()
    }


@pytest.fixture(scope="module")
def noisy_pairs(frame):
    """Return five synthetic candidate pairs per record; the first is the true match and tends to score higher on `a`."""
    rng = np.random.default_rng(0)
    rows = [
        (n // 5, n % 5 == 0, 3.0 * (n % 5 == 0) + rng.normal(), 10 * rng.normal(), 1.0)
        for n in range(1000)
    ]
    return frame(
        "record int, is_match boolean, a double, b double, constant double", rows
    )


@pytest.mark.parametrize(
    "settings",
    [Hyperparameters(0.02, l1_share=1.0), Hyperparameters(1e-6, match_weight=3.0)],
)
def test_matcher_converges_to_spark_ml_coefficients(noisy_pairs, settings):
    matcher = train_matcher(
        noisy_pairs, ["a", "b", "constant"], "is_match", "record", [settings]
    )
    training_df = noisy_pairs.coalesce(1).selectExpr(
        "*",
        "double(is_match) AS label",
        f"IF(is_match, {settings.match_weight}D, 1) AS w",
    )
    regression = LogisticRegression(
        regParam=settings.penalty,
        elasticNetParam=settings.l1_share,
        weightCol="w",
        tol=1e-10,
    )
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(array("a", "b")))
    )
    expected = [model.intercept, *model.coefficients.toArray(), 0]
    assert [matcher.intercept, *matcher.coefficients.values()] == pytest.approx(
        expected, rel=2e-3, abs=1e-5
    )
    assert matcher.converged


def test_cross_validation_rejects_poor_hyperparameters_and_warns_on_insufficient_data(
    noisy_pairs,
):
    grid = [Hyperparameters(100.0), *PARAM_GRID]
    matcher = train_matcher(noisy_pairs, ["a", "b"], "is_match", "record", grid)
    assert matcher.settings != grid[0] and 0.8 < matcher.held_out_f1 < 1
    with pytest.warns(UserWarning, match="Too few"):
        fallback_matcher = train_matcher(
            noisy_pairs.where("record = 0"), ["a", "b"], "is_match", "record", grid
        )
    assert (fallback_matcher.settings, fallback_matcher.held_out_f1) == (grid[0], None)
