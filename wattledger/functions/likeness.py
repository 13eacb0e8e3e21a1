"""String and numeric similarity scores, ranging from 0 to 1."""

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, pandas_udf, try_divide, when

from wattledger.functions import ColumnOrName, as_column

# Winkler prefix bonus: maximum prefix length, scaling factor, and the Jaro score above which it applies.
PREFIX_LENGTH = 4
PREFIX_WEIGHT = 0.1
PREFIX_THRESHOLD = 0.7

MIN_SCORE = 1e-12


def _jaro_winkler(first: str, second: str) -> float:
    match_window = max(max(len(first), len(second)) // 2 - 1, 0)
    matches: dict[int, str] = {}
    for index, char in enumerate(first):
        end = index + match_window + 1
        match_index = second.find(char, max(index - match_window, 0), end)
        while match_index in matches:
            match_index = second.find(char, match_index + 1, end)
        if match_index >= 0:
            matches[match_index] = char
    if not matches:
        return 0.0
    num_matches = len(matches)
    transpositions = (
        sum(
            char != second[match_index]
            for char, match_index in zip(matches.values(), sorted(matches))
        )
        // 2
    )
    score = (
        num_matches / len(first)
        + num_matches / len(second)
        + (num_matches - transpositions) / num_matches
    ) / 3
    if score <= PREFIX_THRESHOLD:
        return score
    max_prefix_len = min(PREFIX_LENGTH, len(first), len(second))
    prefix_len = next(
        (i for i in range(max_prefix_len) if first[i] != second[i]), max_prefix_len
    )
    return score + prefix_len * PREFIX_WEIGHT * (1 - score)


def _jaro_winkler_batch(first: pd.Series, second: pd.Series) -> pd.Series:
    cached_scorer = lru_cache(maxsize=None)(_jaro_winkler)
    return pd.Series(
        list(map(cached_scorer, first.fillna(""), second.fillna(""))), dtype="float64"
    )


def jaro_winkler(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the Jaro-Winkler similarity of two strings, or 0 if either is null or empty."""
    return pandas_udf(_jaro_winkler_batch, "double")(first, second)


def exponential_similarity(
    first: ColumnOrName,
    second: ColumnOrName,
    scale: float,
    offset: float = 0.0,
    unknown: float = 0.0,
) -> Column:
    """Return 1 for values within `offset` of each other, halving the score for every `scale` beyond that."""
    distance = F.abs(as_column(first) - as_column(second))
    score = greatest(
        F.pow(2.0, -greatest(distance - offset, lit(0.0)) / scale), lit(MIN_SCORE)
    )
    return when(distance.isNotNull(), score).otherwise(unknown)


def ratio_similarity(
    first: ColumnOrName, second: ColumnOrName, unknown: float = 0.0
) -> Column:
    """Return a scale-invariant similarity of two positive values: the smaller divided by the larger."""
    smaller = least(first, second)
    larger = greatest(first, second)
    return when(
        (as_column(first) > 0) & (as_column(second) > 0), try_divide(smaller, larger)
    ).otherwise(unknown)
