import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_and_check_passthrough,
    edge_case_rows,
    generate_text,
    split_words,
)
from wattledger.llm.mcd import chi_square_quantile, chi_square_cdf, fit_mcd
from wattledger.llm.quality import COUNT_COLUMNS, drop_low_quality, evaluate_quality


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return [
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_counts_match_reference_and_small_corpus_is_fitted(documents):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "b\r\n", "\n", " \n", "<é|😀> "]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(25)
    ]
    boundary_texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        f"a b c d e {generate_text(2, 40)} a b c d e",
        f"a b c d e {generate_text(2, 39)} a b c d e",
    ]
    input_rows = [*random_rows, *enumerate(boundary_texts, 100), *edge_case_rows()]
    rows = collect_and_check_passthrough(evaluate_quality(documents(input_rows)))
    assert len(rows) == len(input_rows)
    for row in rows:
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(row["text"])
        assert (row["distance"] is None) == row["base_failed"]
        assert row["kept"] == (
            not row["base_failed"]
            and row["distance"] ** 2 <= chi_square_quantile(1 - 1e-6, 6)
        )
    assert [
        row["kept"] for n in range(100, 104) for row in rows if row["doc_id"] == n
    ] == [False, True, True, False]


def test_drops_outliers_per_group_regardless_of_duplicate_count(documents):
    def generate_table_text(seed):
        return generate_text(seed, 80 + seed % 50).replace(" ", " | ")

    inliers = [(n, generate_text(n, 80 + n), "en", "news") for n in range(100)]
    inliers += [(n, generate_table_text(n), None, "tables") for n in range(100, 170)]
    inliers += [(170, generate_text(170, 90), "en", None)]
    outliers = [(n, generate_table_text(0), "en", "news") for n in range(200, 500)]
    outliers += [
        (500, generate_text(500, 90).upper(), "en", "news"),
        (501, generate_table_text(1), "en", "small"),
        (502, generate_text(2, 90), None, "tables"),
    ]
    outliers += [(100, generate_table_text(100), "en", "news")]
    rows = collect_and_check_passthrough(
        drop_low_quality(documents(inliers + outliers))
    )
    assert sorted((row["doc_id"], row["source"]) for row in rows) == [
        (row[0], row[3]) for row in inliers
    ]


@pytest.mark.parametrize("refrains", [3, 60], ids=["few refrains", "measured spread"])
def test_rejects_text_with_mostly_duplicate_short_lines(documents, refrains):
    def generate_with_duplicates(seed, n_lines, n_duplicates):
        paragraphs = [
            generate_text(100 * seed + n, 40) for n in range(n_lines - n_duplicates - 1)
        ]
        return "\n".join(paragraphs + ["menu"] * (n_duplicates + 1))

    inliers = [(n, generate_text(n, 80 + n)) for n in range(400)]
    inliers += [
        (n, generate_with_duplicates(n, 4 + n % 20, 1))
        for n in range(400, 400 + refrains)
    ]
    rows = collect_and_check_passthrough(
        evaluate_quality(
            documents([*inliers, (500, generate_with_duplicates(500, 20, 12))])
        )
    )
    assert [(row["doc_id"], row["base_failed"]) for row in rows if not row["kept"]] == [
        (500, False)
    ]


def reference_feature_vector(text: str) -> tuple:
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words = reference_counts(
        text
    )
    n_upper = sum(map(str.isupper, text))
    n_non_alpha = sum(not (char.isalpha() or char.isspace()) for char in text)
    ratios = np.divide(
        [n_symbols, n_upper, n_non_alpha, n_duplicate_lines, n_repeated_words],
        [*[n_chars] * 3, text.count("\n") + 1, n_words],
    )
    return np.log(n_chars / n_words), *np.sqrt(ratios)


def reference_mcd_fit(
    points: np.ndarray, ridge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run MCD concentration steps on the nearest 75% of points (ranked exactly), then refit on all inliers."""

    def estimate_moments(subset: np.ndarray, fraction: float) -> tuple:
        correction = (
            fraction / chi_square_cdf(chi_square_quantile(fraction, 6), 8)
            if fraction < 1
            else 1
        )
        return subset.mean(axis=0), correction * np.cov(subset.T, bias=True) + np.diag(
            ridge**2
        )

    def run_c_steps(fit: tuple) -> tuple:
        for _ in range(30):
            fit = estimate_moments(
                points[
                    np.argsort(reference_squared_distances(points, *fit))[
                        : -(-3 * len(points) // 4)
                    ]
                ],
                0.75,
            )
        return fit

    q1, median, q3 = np.quantile(points, [0.25, 0.5, 0.75], axis=0)
    initial_fits = [
        (median, np.diag(((q3 - q1) / 1.349) ** 2 + ridge**2)),
        estimate_moments(points, 1),
    ]
    best_fit = min(
        map(run_c_steps, initial_fits), key=lambda fit: np.linalg.det(fit[1])
    )
    return estimate_moments(
        points[
            reference_squared_distances(points, *best_fit)
            <= chi_square_quantile(0.975, 6)
        ],
        0.975,
    )


def reference_squared_distances(
    points: np.ndarray, centre: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
        axis=-1
    )


def test_distances_match_reference_shrinkage_fit_across_group_sizes(documents):
    rng = random.Random(1)
    group_sizes = {
        ("en", "a"): 49,
        ("en", "b"): 50,
        ("en", "c"): 1,
        ("en", None): 7,
        ("de", "a"): 2,
        ("de", "d"): 30,
    }

    def generate_noisy_text(symbol_weight: float) -> str:
        words = generate_text(rng.random(), rng.randrange(40, 200)).split()
        noisy_text = " ".join(
            word + rng.choices(["", "#", ","], [1, symbol_weight, 0.2])[0]
            for word in words
        )
        return noisy_text.upper() if rng.random() < 0.1 else noisy_text

    texts = {
        group: [
            generate_noisy_text(0.05 + index / 30) for _ in range(group_sizes[group])
        ]
        for index, group in enumerate(group_sizes)
    }

    def fit_with_shrinkage(prefix: tuple) -> list[np.ndarray]:
        points = np.array(
            [
                reference_feature_vector(text)
                for key in group_sizes
                if key[: len(prefix)] == prefix
                for text in texts[key]
            ]
        )
        fit = reference_mcd_fit(points, np.array([0.05] * 4 + [0.1] * 2))
        weight = 1 / (1 + (40 / len(points)) ** 4)
        return [
            weight * estimate + (1 - weight) * parent_estimate
            for estimate, parent_estimate in zip(
                fit, fit_with_shrinkage(prefix[:-1]) if prefix else fit
            )
        ]

    fits = {group: fit_with_shrinkage(group) for group in group_sizes}
    rows = collect_and_check_passthrough(
        evaluate_quality(
            documents(
                [(1, text, *group) for group in group_sizes for text in texts[group]]
            )
        )
    )
    squared_distances = np.array(
        [
            reference_squared_distances(
                reference_feature_vector(row["text"]), *fits[row["lang"], row["source"]]
            )
            for row in rows
        ]
    )
    assert [row["distance"] for row in rows] == pytest.approx(
        np.sqrt(squared_distances), rel=1e-3
    )
    assert [row["kept"] for row in rows] == list(
        squared_distances <= chi_square_quantile(1 - 1e-6, 6)
    )
    assert {row["kept"] for row in rows} == {True, False}


def test_mcd_fit_is_robust_to_20_percent_outliers_per_scope(frame):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5, 0], [1.5, 1, 0.2], [0, 0.2, 0.5]])
    rows = []
    for scope, centre in enumerate(([0, 0, 0], [50, -5, 1])):
        points = rng.multivariate_normal(centre, covariance, 5000)
        points[:1000] += [4, -6, 3]
        rows += [(scope, point) for point in points.tolist()]
    fits = (
        fit_mcd(frame("scope long, x array<double>", rows), [0.01] * 3)
        .orderBy("scope")
        .collect()
    )
    assert np.allclose([fit.centre for fit in fits], [[0, 0, 0], [50, -5, 1]], atol=0.1)
    for fit in fits:
        assert np.allclose(
            np.linalg.eigvals(np.reshape(fit.precision, (3, 3)) @ covariance),
            1,
            atol=0.15,
        )


@pytest.mark.parametrize(
    "share, freedom, published",
    [(0.95, 1, 3.841), (0.975, 6, 14.449), (0.999, 5, 20.515)],
)
def test_chi_square_quantiles(share, freedom, published):
    assert chi_square_quantile(share, freedom) == pytest.approx(published, abs=1e-3)


def test_empty_input_returns_no_rows(documents):
    assert collect_and_check_passthrough(evaluate_quality(documents([]))) == []
