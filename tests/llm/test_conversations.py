"""Tests for conversation repair. All chat turns are synthetic, and many are intentionally malformed."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_repair import by_trying_everything, reference_summary
from wattledger.llm.conversations import (
    TURNS_PER_BLOCK,
    repair_conversations,
    apply_repairs,
    summarise_repairs,
)
from wattledger.llm.least_paths import NO_ARC_COST, LayeredGraphs, solve_shortest_paths
from wattledger.llm.turn_edits import END, EditCosts, Grammar

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture
def summaries(frame):
    def repair_and_summarise(conversations: dict, **options) -> dict:
        rows = [
            (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
        ]
        random.Random(0).shuffle(rows)
        edits_df = repair_conversations(
            with_conflicting_columns(frame(TURN_SCHEMA, rows).repartition(3)), **options
        )
        return {row[0]: row[1:] for row in summarise_repairs(edits_df).collect()}

    return repair_and_summarise


def random_turns(rng: random.Random, length: int) -> list[tuple]:
    def pick_role(pos: int) -> str | None:
        expected_role = ("user", "assistant")[pos % 2]
        return rng.choice(
            [expected_role] * 8
            + ["user", "assistant", "system", "tool", "User", "aide", "", None]
        )

    def pick_text(pos: int) -> str | None:
        return rng.choice(
            [f"{pos}."] * 8
            + [f"{pos}?\t\n", f"{pos}", f"{pos}. ", "Again!", " \n", None]
        )

    return [
        (rng.choice([2 * pos] * 9 + [None, 4]), pick_role(pos), pick_text(pos))
        for pos in range(length)
    ]


def test_short_conversation_repairs_match_brute_force(summaries):
    turn_templates = list(
        product(("system", "user", "assistant", "tool"), ("{}.", "{}", ""))
    )
    sequences = [
        sequence
        for length in (1, 2, 3)
        for sequence in product(turn_templates, repeat=length)
    ]
    conversations = {
        conv_id: [
            (pos, role, text.format(pos)) for pos, (role, text) in enumerate(sequence)
        ]
        for conv_id, sequence in enumerate(sequences)
    }
    assert summaries(conversations) == {
        conv_id: reference_summary(turns, by_trying_everything)
        for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize("turns_per_block", [1024, 5])
def test_repairs_match_reference_for_any_block_size(
    summaries, many_blocks, turns_per_block
):
    rng = random.Random(1)
    conversations = {
        conv_id: random_turns(rng, rng.randint(1, 30))
        for conv_id in [None, *range(150)]
    }
    conversations[999] = random_turns(rng, 2100 if turns_per_block > 5 else 110)
    # All candidates start with the same 40 deletions, so breaking the tie requires ranking a longer audit string.
    blank_turns = [(pos, "user", "") for pos in range(40)]
    conversations[1000] = [
        *blank_turns,
        (40, "system", "Be brief."),
        (41, "assistant", "Yes."),
    ]
    expected = {
        conv_id: reference_summary(turns) for conv_id, turns in conversations.items()
    }
    assert summaries(conversations, turns_per_block=turns_per_block) == expected
    assert expected[1000][-2] == "D" * 40 + "KIK"


def test_summaries_handle_block_boundaries_and_aggregate_by_part(
    summaries, written_plans
):
    rng = random.Random(2)
    conversations = {
        size: random_turns(rng, size)
        for size in (TURNS_PER_BLOCK - 1, TURNS_PER_BLOCK, TURNS_PER_BLOCK + 1)
    }
    conversations[None] = [
        *((pos, "user", "") for pos in range(TURNS_PER_BLOCK)),
        (TURNS_PER_BLOCK, "user", "Hello?"),
    ]
    assert summaries(conversations) == {
        conv_id: reference_summary(turns) for conv_id, turns in conversations.items()
    }
    assert (
        re.search(r"Exchange hashpartitioning\((.*)", written_plans[-1])[1].count(
            "part#"
        )
        == 1
    )


def test_repaired_turns_are_contiguous_ordered_and_match_summary_hash(
    frame, many_blocks
):
    rng = random.Random(3)
    conversations = {
        conv_id: random_turns(rng, rng.randint(1, 40)) for conv_id in [None, *range(40)]
    }
    conversations[99] = [(0, "user", None)]
    turns_df = frame(
        TURN_SCHEMA,
        [
            (conv_id, *row)
            for conv_id, conv_rows in conversations.items()
            for row in conv_rows
        ],
    )
    edits_df = repair_conversations(
        turns_df.selectExpr("*", "text AS number", "1 AS `_block`", "2 AS `a.b`")
    )
    rows = apply_repairs(edits_df).orderBy("turn").collect()
    for conv_id, input_turns in conversations.items():
        conv_rows = [row for row in rows if row.conv_id == conv_id]
        assert [row.turn for row in conv_rows] == list(range(len(conv_rows)))
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in conv_rows))
        transcript = "\n".join(f"{row.role}:{row.text}" for row in conv_rows)
        assert (
            hashlib.sha256(transcript.encode()).hexdigest()
            == reference_summary(input_turns)[-1]
        )
    assert all(
        row[-3:] == ((None,) * 3 if row.edit == "insert" else (row.text, 1, 2))
        for row in rows
    )


def test_edits_include_repaired_turns_and_preserve_extra_columns(frame):
    long_text = generate_text(1, 50_000)
    input_turns = [
        (1, None, "system", "Be kind."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, None, "Because."),
        (1, 5, "assistant", None),
        (1, 6, "user", f"{long_text}!"),
    ]
    turns_df = with_conflicting_columns(frame(TURN_SCHEMA, input_turns)).selectExpr(
        "*", "'mine' AS edit", "map('k', turn) AS kind"
    )
    edits = (
        repair_conversations(turns_df)
        .orderBy("position", "place")
        .toArrow()
        .to_pylist()
    )
    checked_columns = (
        "edit",
        "cost",
        "turn",
        "role",
        "text",
        "given_role",
        "fault",
        "is_illegal",
        "missing_turns",
    )
    assert [tuple(map(row.get, checked_columns)) for row in edits] == [
        ("keep", 0, None, "system", "Be kind.", "system", None, False, 0),
        ("keep", 0, 1, "user", "Why?", "user", None, False, 0),
        ("delete", 4, 1, "user", "Why?", "user", "duplicate", True, 0),
        ("rerole", 3, 4, "assistant", "Because.", "", None, True, 2),
        ("delete", 4, 5, "assistant", "", "assistant", "blank", True, 0),
        ("keep", 0, 6, "user", f"{long_text}!", "user", None, False, 0),
        ("insert", 3, None, "assistant", "", None, None, None, None),
    ]
    assert all(
        row[name] == f"my {name}" for row in edits[:-1] for name in CONFLICTING_COLUMNS
    )
    assert [row["kind"] for row in edits[-2:]] == [[("k", 6)], None]


def test_repair_uses_custom_grammar_and_costs(frame):
    tool_grammar = Grammar(
        ["user"],
        {
            "user": ["assistant"],
            "assistant": ["user", "tool", END],
            "tool": ["assistant"],
        },
        ["assistant"],
    )
    turns_df = frame(
        TURN_SCHEMA,
        [(1, 0, "user", "Look."), (1, 1, "tool", "Found."), (2, 0, "system", "Alone.")],
    )
    edits_df = repair_conversations(
        turns_df, grammar=tool_grammar, costs=EditCosts(insert=1, delete=9)
    )
    assert collect_sorted_rows(
        summarise_repairs(edits_df).select("conv_id", "cost", "audit")
    ) == [(1, 2, "KIKI"), (2, 9, "D")]


def test_empty_input_yields_no_edits_but_summary_includes_expected_conversations(frame):
    edits_df = repair_conversations(frame(TURN_SCHEMA))
    assert (
        edits_df.isEmpty()
        and summarise_repairs(edits_df).isEmpty()
        and apply_repairs(edits_df).isEmpty()
    )
    summary_df = summarise_repairs(edits_df, frame("conv_id long", [(7,), (7,)]))
    assert collect_sorted_rows(summary_df) == [
        (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]


def test_shortest_paths_break_cost_ties_by_smallest_labels(frame):
    rng, num_states = np.random.default_rng(0), 3
    costs = rng.choice([0, 0, 0, 1, NO_ARC_COST], (6, num_states, num_states))
    costs[:, range(num_states), range(num_states)] = 0
    arcs = np.stack([costs, rng.integers(0, 2, costs.shape)], axis=1)
    graphs = [
        (graph_id, rng.integers(0, 6, rng.integers(1, 8)).tolist())
        for graph_id in range(60)
    ]

    def find_best_path(layers: list[int]) -> list[int]:
        paths = np.array(
            [
                (*path, 2)
                for path in product([1, 2], *[range(num_states)] * (len(layers) - 1))
            ]
        )
        costs, labels = (
            arcs[layers, field_idx, paths[:, :-1], paths[:, 1:]] for field_idx in (0, 1)
        )
        return min(zip(costs.sum(axis=1).tolist(), labels.tolist(), paths.tolist()))[-1]

    paths_df = solve_shortest_paths(
        frame("graph int, layers array<int>", graphs), LayeredGraphs(arcs, [1, 2], 2)
    )
    assert collect_sorted_rows(paths_df.select("graph", "states")) == [
        (graph_id, find_best_path(layers)) for graph_id, layers in graphs
    ]
