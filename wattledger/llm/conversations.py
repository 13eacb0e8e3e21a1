"""Detect structural faults in conversations and repair them with minimum-cost edits."""

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    lag,
    lead,
    lit,
    posexplode_outer,
    right,
    row_number,
    rtrim,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from wattledger.functions import named
from wattledger.functions.aggregates import sum_columns
from wattledger.llm.documents import WHITESPACE, text_or_empty
from wattledger.llm.execution import store
from wattledger.llm.least_paths import (
    solve_shortest_paths,
    solve_shortest_paths_in_blocks,
)
from wattledger.llm.turn_edits import CHAT, END, EditCosts, Grammar, EditScriptTable
from wattledger.operators.joins import attach, stack, with_group_values
from wattledger.operators.ordered import number_rows, prefix_scan

TURNS_PER_BLOCK = 1024
TURN_ORDER = ("turn", "role", "text")
EDIT_COLUMNS = (
    *("conv_id", "position", "place", "edit", "cost", *TURN_ORDER),
    *("given_role", "fault", "is_illegal", "missing_turns"),
)
SUMMARY_AGGREGATES = {
    "gaps": "coalesce(sum(missing_turns), 0)",
    **{
        fault: f"count_if(fault = '{fault}')"
        for fault in ("blank", "duplicate", "truncated")
    },
    "illegal": "count_if(is_illegal)",
    "cost": "sum(cost)",
}


def repair_conversations(
    turns: DataFrame,
    *,
    grammar: Grammar = CHAT,
    costs: EditCosts = EditCosts(),
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation conform to `grammar`.

    `turns` must have the columns `conv_id`, `turn`, `role` and `text`. Cost ties are broken alphabetically
    by the initials of the edits. The result has one row per input turn and one per inserted turn, with
    `position` and `place` defining their order. Each row has its `edit` (`keep`, `rerole`, `delete` or
    `insert`), its `cost`, and its `role` and `text` after the edit. Pass the result to `apply_repairs`
    to get the repaired conversations.

    Input turns retain any extra columns, regardless of name, and also report `given_role` (the original
    role), `missing_turns` (the gap before the turn), `is_illegal` (an invalid transition from the previous
    turn) and the first `fault` that applies: `blank`, `duplicate` (same role and text as an earlier turn)
    or `truncated` (no sentence-ending punctuation). Blank and duplicate turns are always deleted. Inserted
    turns have empty text and nulls in all of these columns.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Turns
    are ordered by turn number (nulls first), role and text, so a repeated row counts as a duplicate.
    Conversations longer than `turns_per_block` are split across tasks, which does not affect the result.
    """
    if turns_per_block < 2:
        raise ValueError("A block holds at least two turns")
    script_table = EditScriptTable(grammar, costs)
    extra_columns = [name for name in turns.columns if name.lower() not in EDIT_COLUMNS]
    input_turns = turns.select(
        "conv_id",
        *named(
            turn="bigint(turn)", role=text_or_empty("role"), text=text_or_empty("text")
        ),
        *_alias_by_position(turns, extra_columns),
    )

    def null_if_inserted(column: str) -> Column:
        return when(col("step.edit") != "insert", col(column))

    solved_turns = _solve_blocks(input_turns, script_table, turns_per_block).selectExpr(
        "conv_id", "states", "inline(turns)"
    )
    from_state, to_state = (
        expr(f"states[position % {turns_per_block} + {offset}]") for offset in (0, 1)
    )
    script = _edit_script_lookup(script_table)[
        script_table.script_number(col("kind"), from_state, to_state)
    ]
    return solved_turns.select(
        "*", posexplode_outer(script).alias("place", "step")
    ).select(
        *("conv_id", "position", "place", "step.edit", "step.cost"),
        *named(
            turn=null_if_inserted("turn"),
            role="coalesce(step.role, role)",
            text=text_or_empty(null_if_inserted("text")),
        ),
        null_if_inserted("role").alias("given_role"),
        *(
            null_if_inserted(name).alias(name)
            for name in ("fault", "is_illegal", "missing_turns")
        ),
        *(
            null_if_inserted(f"other_{i}").alias(name)
            for i, name in enumerate(extra_columns)
        ),
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from `repair_conversations` and renumber `turn` consecutively from 0 per conversation.

    Extra columns are preserved, as is `edit`, so that inserted turns can be masked during training.
    A conversation whose turns were all deleted produces no rows. No task needs to hold a whole conversation.
    """
    extra_columns = [name for name in edits.columns if name not in EDIT_COLUMNS]
    retained_turns = edits.filter("edit != 'delete'").select(
        "conv_id",
        "position",
        "place",
        "role",
        "text",
        "edit",
        *_alias_by_position(edits, extra_columns),
    )
    numbered = number_rows(
        store(retained_turns, "kept_turns"),
        ["conv_id"],
        ["position", "place"],
        "number",
    )
    turns = numbered.select(
        "conv_id",
        col("number") - 1,
        *retained_turns.drop("conv_id", "position", "place").columns,
    )
    return turns.toDF("conv_id", "turn", "role", "text", "edit", *extra_columns)


def summarise_repairs(edits: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Aggregate the output of `repair_conversations` to one row per conversation.

    Each row has the `SUMMARY_AGGREGATES`, an `audit` string of the edits' uppercase initials, and
    `repaired_sha256`, the digest of the repaired turns formatted as `role:text` and joined by newlines.
    Any `conv_id` in `expected` that has no turns is included with zero totals, an empty audit string and
    the digest of the empty string.

    Edits are first aggregated in parts of `TURNS_PER_BLOCK` turns, which can run on any task. This completes
    single-part conversations. SHA-256 must be computed sequentially, so the parts of a longer conversation
    are then streamed through a single task, one batch at a time.
    """
    line_expr = "if(edit = 'delete', NULL, role || ':' || text)"
    sorted_steps_expr = f"sort_array(collect_list(struct(position, place, upper(left(edit, 1)) AS letter, {line_expr} AS line)))"
    partitioned = edits.withColumn(
        "part", expr(f"position div {TURNS_PER_BLOCK}")
    ).repartition("conv_id", "part")
    aggregated = partitioned.groupBy("conv_id", "part").agg(
        *named(
            **SUMMARY_AGGREGATES,
            steps=sorted_steps_expr,
            is_whole=f"max(position) < {TURNS_PER_BLOCK - 1}",
        )
    )
    lines_expr = r"binary(concat_ws('\n', steps.line))"
    audit_columns = named(
        audit="concat_ws('', steps.letter)",
        repaired_sha256=f"if(is_whole, sha2({lines_expr}, 256), NULL)",
        lines=f"if(is_whole, NULL, {lines_expr})",
    )
    parts = store(
        aggregated.select("conv_id", "part", *SUMMARY_AGGREGATES, *audit_columns),
        "conversation_parts",
    )
    partial_summaries = parts.filter("repaired_sha256 IS NULL").drop("repaired_sha256")
    summaries = [
        parts.filter("repaired_sha256 IS NOT NULL").drop("part", "lines"),
        _merge_partial_summaries(partial_summaries),
    ]
    if expected is not None:
        missing_ids = (
            expected.select("conv_id")
            .distinct()
            .subtract(parts.filter("part = 0").select("conv_id"))
        )
        default_columns = named(
            **dict.fromkeys(SUMMARY_AGGREGATES, "0L"),
            audit="''",
            repaired_sha256="sha2('', 256)",
        )
        summaries.append(missing_ids.select("conv_id", *default_columns))
    return stack(summaries)


def _alias_by_position(df: DataFrame, names: list[str]) -> list[Column]:
    """Alias passthrough columns by position to avoid name collisions with internal columns."""
    return [
        df[f"`{name.replace('`', '``')}`"].alias(f"other_{i}")
        for i, name in enumerate(names)
    ]


def _merge_partial_summaries(parts: DataFrame) -> DataFrame:
    schema = f"{parts.drop('lines').schema.toNullable().toDDL()}, digest string"
    with_digests = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_running_digests, schema)
    )
    audit_expr = "concat_ws('', sort_array(collect_list(struct(part, audit))).audit)"
    return with_digests.groupBy("conv_id").agg(
        *sum_columns(*SUMMARY_AGGREGATES),
        *named(audit=audit_expr, repaired_sha256="max_by(digest, part)"),
    )


def _solve_blocks(
    turns: DataFrame, script_table: EditScriptTable, turns_per_block: int
) -> DataFrame:
    """Compute each block's shortest-path `states`. Once counted, single-block conversations need only one shuffle."""
    graphs = script_table.graphs()
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = store(
        turn_counts.filter(col("count") > turns_per_block).select("conv_id"),
        "long_conversations",
    )
    if long_conv_ids.isEmpty():
        return solve_shortest_paths(
            _build_blocks(
                _index_turns_within_partition(turns), script_table, turns_per_block
            ),
            graphs,
        )
    short_convs, long_convs = (
        attach(turns, long_conv_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    solved_short_convs = solve_shortest_paths(
        _build_blocks(
            _index_turns_within_partition(short_convs), script_table, turns_per_block
        ),
        graphs,
    )
    blocks = store(
        _build_blocks(
            _index_turns_across_partitions(long_convs), script_table, turns_per_block
        ),
        "conversation_blocks",
    )
    return solved_short_convs.unionByName(
        solve_shortest_paths_in_blocks(blocks, graphs, "conv_id", turns_per_block)
    )


def _index_turns_within_partition(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based `position`, its `previous` turn, and the `is_last` and `is_repeat` flags."""
    turn_window = Window.partitionBy("conv_id").orderBy(*TURN_ORDER)
    position_columns = {
        "position": row_number().over(turn_window).cast("long") - 1,
        "previous": lag(struct("turn", "role")).over(turn_window),
        "is_last": lead("role").over(turn_window).isNull(),
    }
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    return turns.withColumns(position_columns).withColumn(
        "is_repeat", row_number().over(duplicate_window) > 1
    )


def _index_turns_across_partitions(turns: DataFrame) -> DataFrame:
    """Add the same columns as `_index_turns_within_partition`, for conversations of any length."""
    # Salt the sort key with the source partition id so that a heavily duplicated row can span several tasks.
    scanned = prefix_scan(
        turns.withColumn("origin", spark_partition_id()),
        ["conv_id"],
        [*TURN_ORDER, "origin"],
        running={"number": lit(1)},
        total={"size": lit(1)},
        before={"previous": struct("turn", "role")},
    )
    hashed = store(scanned.withColumn("digest", sha2("text", 256)), "numbered_turns")
    return with_group_values(
        hashed, ["conv_id", "role", "digest"], first="min(number)"
    ).selectExpr(
        *turns.columns,
        "number - 1 AS position",
        "previous",
        "number = size AS is_last",
        "number > first AS is_repeat",
    )


def _build_blocks(
    indexed_turns: DataFrame, script_table: EditScriptTable, turns_per_block: int
) -> DataFrame:
    """Flag each turn's faults, then group by `block` to collect the `turns` and their ordered kinds (`layers`)."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    fault_expr = """CASE WHEN ending = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    valid_transitions = [
        role[0] + next_role[0]
        for role, next_roles in script_table.grammar.followers.items()
        for next_role in next_roles
        if next_role is not END
    ]
    fault_columns = {
        "fault": expr(fault_expr),
        "is_illegal": coalesce(
            ~expr("left(previous.role, 1) || left(role, 1)").isin(valid_transitions),
            lit(False),
        ),
        "missing_turns": expr("greatest(try_subtract(turn, previous.turn) - 1, 0)"),
    }
    flagged = indexed_turns.withColumn("ending", last_char).withColumns(fault_columns)
    flagged = flagged.withColumn(
        "kind", script_table.kind(col("role"), col("fault"), col("is_last"))
    )
    turn_columns = flagged.drop(
        "conv_id", "previous", "is_last", "is_repeat", "ending"
    ).columns
    return flagged.groupBy(
        "conv_id", expr(f"position div {turns_per_block} AS block")
    ).agg(
        *named(
            turns=collect_list(struct(*turn_columns)),
            layers="sort_array(collect_list(struct(position, kind))).kind",
        )
    )


def _edit_script_lookup(script_table: EditScriptTable) -> Column:
    scripts_json = json.dumps(
        [[step._asdict() for step in script] for script in script_table.scripts]
    )
    return from_json(
        lit(scripts_json),
        "array<array<struct<edit: string, role: string, cost: long>>>",
    )


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each part's `lines` with the cumulative SHA-256 `digest` of its conversation through that part."""
    current_conv_id = object()
    for batch in batches:
        digests = []
        for conv_id, lines in zip(
            batch["conv_id"].to_pylist(), batch["lines"].to_pylist()
        ):
            if conv_id != current_conv_id:
                current_conv_id = conv_id
                hasher = hashlib.sha256()
                separator = b""
            if lines:
                hasher.update(separator + lines)
                separator = b"\n"
            digests.append(hasher.hexdigest())
        yield batch.drop_columns("lines").append_column(
            "digest", pa.array(digests, pa.string())
        )
