import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tests.llm.corpora import (
    collect_and_check_passthrough,
    edge_case_rows,
    generate_text,
)
from wattledger.llm.lines import delete_repeated_lines, drop_repeated_lines, winnowed


def reference_line_dedup(texts, min_lines, min_words):
    seen = set()
    for text in texts:
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start, stop in combinations(range(len(non_blank) + 1), 2):
            indices, run = zip(*non_blank[start:stop])
            is_eligible = (
                len(run) in (min_lines, len(non_blank))
                or len(" ".join(run).split()) >= min_words
            )
            if is_eligible and len(run) <= min_lines:
                deleted.update(
                    range(indices[0], indices[-1] + 1) if run in seen else ()
                )
                seen.add(run)
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in deleted
        ), len(deleted)


@pytest.mark.parametrize("min_lines", [1, 3, 5])
@pytest.mark.parametrize("min_words", [1, 5])
def test_line_dedup_matches_brute_force_reference(documents, min_lines, min_words):
    rng = random.Random(min_lines)
    texts = [
        "\n".join(
            rng.choices(["a", " a\r", "b", "c", "d", "e", "", " "], k=rng.randrange(20))
        )
        for _ in range(60)
    ]
    deduped_df = delete_repeated_lines(
        documents(list(enumerate(texts))), min_lines=min_lines, min_words=min_words
    )
    rows = collect_and_check_passthrough(deduped_df.orderBy("doc_id"))
    assert [(row["text"], row["n_removed_lines"]) for row in rows] == list(
        reference_line_dedup(texts, min_lines, min_words)
    )


@pytest.mark.parametrize(
    "options, last",
    [({"min_words": 1}, "e"), ({}, "e\nHome"), ({"min_words": 4}, "e\nHome")],
)
def test_removes_one_and_two_line_duplicates(documents, options, last):
    footer = generate_text(1, 9)
    paragraph = generate_text(2, 400)
    originals = [f"Home\n{footer}\nsign in\nsign up", paragraph, "Hello"]
    duplicates = [f"a\n{footer}\nb", "c\nsign in\n\nsign up\nd", *originals, "e\nHome"]
    rows = collect_and_check_passthrough(
        delete_repeated_lines(
            documents(list(enumerate(originals + duplicates))), **options
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in rows] == [
        *originals,
        "a\nb",
        "c\nd",
        "",
        "",
        "",
        last,
    ]


def test_winnowing_has_expected_fingerprint_density(documents):
    long_doc_df = documents([(1, "\n".join(map(str, range(20_000))))])
    assert long_doc_df.select(size(winnowed(4, 4))).first()[0] == pytest.approx(
        20_000 * 2 / 5, rel=0.03
    )


def test_removes_no_lines_without_winnowed_fingerprints(documents, monkeypatch):
    monkeypatch.setattr(
        "wattledger.llm.lines.winnowed", lambda *sizes: F.slice(winnowed(*sizes), 1, 0)
    )
    duplicates_df = documents(
        [
            (n, text)
            for n in range(3)
            for text in ("Hello", generate_text(1, 50), "a\nb\nc\nd")
        ]
    )
    assert not any(
        row["n_removed_lines"]
        for row in collect_and_check_passthrough(delete_repeated_lines(duplicates_df))
    )


def test_keeps_edge_case_rows_and_drops_emptied_duplicates(documents):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "x\na\nb\nc\ny"),
        (None, "a\nb\nc"),
        *edge_case_rows(),
    ]
    deduped_df = drop_repeated_lines(documents(rows))
    assert deduped_df.columns == documents([]).columns
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(deduped_df)
    ]
    assert sorted(actual, key=repr) == sorted(
        [*rows[:2], (3, "x\ny"), *edge_case_rows()], key=repr
    )


def test_keeps_repeated_lines_once_when_documents_share_an_id(documents):
    rows = collect_and_check_passthrough(
        delete_repeated_lines(
            documents([(1, "a\nb\nc\nd"), (1, "a\nb\nc\ne")]).withColumn(
                "n_lines", lit("?")
            )
        )
    )
    assert sorted((row["n_lines"], row["n_removed_lines"]) for row in rows) == [
        (4, 0),
        (4, 3),
    ]


def test_empty_input_returns_no_rows(documents):
    assert collect_and_check_passthrough(delete_repeated_lines(documents([]))) == []
