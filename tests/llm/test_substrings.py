import random

import pytest

from tests.llm.corpora import (
    MAX_LONG,
    collect_and_check_passthrough,
    edge_case_rows,
    generate_text,
    split_words,
)
from wattledger.llm.substrings import remove_repeated_passages, find_repeated_paths


def reference_substring_dedup(rows, window):
    tokenized_docs = [
        (MAX_LONG if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            min_rank.setdefault(tuple(words[start : start + window]), rank)
    for rank, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank[tuple(words[i : i + window])] < rank
        ]
        removed = {
            position for start in starts for position in range(start, start + window)
        }
        yield rank, [
            word for position, word in enumerate(words) if position not in removed
        ], len(removed)


def assert_matches_brute_force(documents, rows, window):
    cleaned = collect_and_check_passthrough(
        remove_repeated_passages(documents(rows), window=window)
    )
    actual = [
        (
            MAX_LONG if row["doc_id"] is None else row["doc_id"],
            split_words(row["text"]),
            row["n_removed"],
        )
        for row in cleaned
    ]
    assert sorted(actual) == sorted(reference_substring_dedup(rows, window))
    return cleaned


@pytest.mark.parametrize("window", [1, 6])
def test_dedup_matches_brute_force_on_graph_with_branches_and_cycles(documents, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(70), " ".join(rng.choices("abc", k=rng.randrange(25))))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        documents,
        [*rows, (None, rows[0][1]), (80, "a " * 40), (81, "a b " * 40)],
        window,
    )


def test_removes_only_repeats_of_at_least_window_length(documents):
    passage = generate_text(1, 120).split()
    rows = [
        (1, " ".join(passage)),
        (2, "Before.\n\n" + "\t".join(passage[10:60]) + "\nAfter\nthat."),
        (3, " ".join(passage[:49])),
        (4, " ".join([*passage[:60], "changed", *passage[61:]])),
        (5, f"{generate_text(2, 60)} " * 2),
        (6, " ".join(passage).upper()),
        *(
            (
                n,
                f"{generate_text(n, 30)} {generate_text(3, 55)} {generate_text(-n - 500, 5)}",
            )
            for n in range(10, 60)
        ),
        *edge_case_rows(),
        (2000, edge_case_rows()[4][1]),
    ]
    by_id = {
        row["doc_id"]: row for row in assert_matches_brute_force(documents, rows, 50)
    }
    assert [by_id[n]["n_removed"] for n in (1, 2, 3, 4, 5, 6, 2000)] == [
        0,
        50,
        0,
        119,
        0,
        0,
        30_000,
    ]
    assert (by_id[2]["text"], by_id[2]["removed_words"]) == (
        "Before.\n\nAfter\nthat.",
        [{"start": 1, "stop": 51}],
    )
    assert by_id[900]["text"] is None


def test_unbranched_repeat_yields_single_path_with_source(documents):
    passage = generate_text(1, 400)
    paths = find_repeated_paths(
        documents([(7, f"one two {passage} three"), (8, f"four {passage}")]), 50
    ).collect()
    assert [
        (row.doc_id, *row.span, row.source_id, row.source_start) for row in paths
    ] == [(8, 1, 401, 7, 2)]


def test_empty_input(documents):
    assert collect_and_check_passthrough(remove_repeated_passages(documents([]))) == []
