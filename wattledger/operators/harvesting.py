"""Building keyed tables from every input that contains their key at the same or a finer time grain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    map_contains_key,
    struct,
    try_divide,
)

from wattledger.functions import named
from wattledger.functions.aggregates import concat_sorted_distinct
from wattledger.operators.cleaning import conform_schema
from wattledger.operators.joins import attach, stack
from wattledger.operators.period_keys import (
    find_date_sources,
    resolve_key_column,
    period_of,
)
from wattledger.operators.reducing import Rule, resolve_tallies, split_values_and_errors
from wattledger.operators.voting import SUPERMAJORITY, tally_votes, total_votes
from wattledger.schema import TableSpec
from wattledger.scratch import materialize, run_concurrently


@dataclass(frozen=True)
class HarvestSpec:
    """Specification of a table to harvest: its key and schema, plus optional per-field `rules` and `tolerances`.

    A field without a rule resolves to the value with a 70% supermajority of its reports. A field's tolerance
    is the maximum allowed conflict rate among the rows that report it, and defaults to 0.
    """

    table: TableSpec
    rules: Mapping[str, Rule] = field(default_factory=dict)
    tolerances: Mapping[str, float] = field(default_factory=dict)

    def field_rules(self) -> dict[str, Rule]:
        fields = [
            name for name in self.table.schema.names if name not in self.table.key
        ]
        if unknown_fields := {*self.rules, *self.tolerances} - set(fields):
            raise ValueError(
                f"{self.table.name} has no fields {sorted(unknown_fields)}"
            )
        return {name: self.rules.get(name, SUPERMAJORITY) for name in fields}

    def columns_used(self, df: DataFrame) -> set[str]:
        """Return the input columns that this table uses, or an empty set if the input lacks part of the key."""
        types = {
            column.name: column.dataType.simpleString() for column in self.table.schema
        }
        if any(
            resolve_key_column(df, key, types[key]) is None for key in self.table.key
        ):
            return set()
        prefixes = [
            prefix for prefix, period in map(period_of, self.table.key) if period
        ]
        date_cols = {
            column
            for prefix in prefixes
            for source in find_date_sources(df, prefix)
            for column in source.columns
        }
        return (types.keys() & df.columns) | date_cols


def harvest_from_specs(
    inputs: Mapping[str, DataFrame], specs: Sequence[HarvestSpec]
) -> list[DataFrame]:
    """Build each specified table from all the inputs that contain its key.

    Each table has its declared columns, per-row counts of `reports` and `sources`, and the `errors` of
    any unresolved fields, which are left null. Reports with an incomplete key are skipped. Each input is read
    once regardless of the number of tables, and duplicate reports are pre-aggregated before shuffling.
    """
    used_cols = {
        name: [spec.columns_used(df) for spec in specs] for name, df in inputs.items()
    }
    for index, spec in enumerate(specs):
        if not any(columns[index] for columns in used_cols.values()):
            raise ValueError(
                f"No input holds the key of {spec.table.name}, {list(spec.table.key)}"
            )
    source_names = [name for name in inputs if any(used_cols[name])]

    def count_reports(name: str) -> DataFrame:
        grouped = inputs[name].groupBy(*sorted(set().union(*used_cols[name])))
        return materialize(grouped.agg(count("*").alias("_reports")), "counted_reports")

    spark = inputs[source_names[0]].sparkSession
    counts = dict(
        zip(
            source_names,
            run_concurrently(
                spark, *(partial(count_reports, name) for name in source_names)
            ),
        )
    )

    def build_table(index: int) -> DataFrame:
        table = specs[index].table
        rules = specs[index].field_rules()
        reports = stack(
            conform_schema(counts[name], table, also=["_reports"]).withColumn(
                "_input", lit(name)
            )
            for name in source_names
            if used_cols[name][index]
        )
        tallies = tally_votes(
            reports.dropna(subset=list(table.key)),
            table.key,
            [*rules, "_input"],
            F.col("_reports"),
        )
        totals = {"reports": total_votes("_input"), "sources": count("_input")}
        return split_values_and_errors(
            resolve_tallies(
                materialize(tallies, "tallies"), table.key, rules, **totals
            ),
            list(rules),
        )

    return run_concurrently(
        spark, *(partial(build_table, index) for index in range(len(specs)))
    )


def compute_conflict_rates(harvested: DataFrame, spec: HarvestSpec) -> DataFrame:
    """Compute each field's conflict rate among the rows that report it, and whether it is within tolerance."""
    field_structs = (
        struct(
            *named(
                field_name=lit(name), tolerance=lit(float(spec.tolerances.get(name, 0)))
            ),
            *named(
                is_resolved=F.col(name).isNotNull(),
                is_conflict=map_contains_key("errors", name),
            ),
        )
        for name in spec.field_rules()
    )
    counts = named(
        reported="count_if(is_resolved OR is_conflict)",
        conflicts="count_if(is_conflict)",
    )
    field_counts = (
        harvested.select(inline(array(*field_structs)))
        .groupBy("field_name", "tolerance")
        .agg(*counts)
    )
    rates = field_counts.withColumn(
        "conflict_share", try_divide("conflicts", "reported")
    )
    return rates.withColumn(
        "is_tolerated", expr("coalesce(conflict_share <= tolerance, true)")
    )


def harvest_table(
    tables: Mapping[str, DataFrame], keys: Sequence[str], rules: Mapping[str, Rule]
) -> DataFrame:
    """Resolve each field per key across all tables that contain the field and the key, at the same or a finer grain.

    Returns the keys, `field_name`, `resolved_value` as a string, `reports`, `error` and, on error,
    `conflict`, which lists the values from each table. A failed group does not affect the others. Rules
    receive values in their original type, or as strings if any table stores the field as a string.
    """
    table_dtypes = [dict(table.dtypes) for table in tables.values()]
    key_types = {
        key: next((dtypes[key] for dtypes in table_dtypes if key in dtypes), "date")
        for key in keys
    }
    string_fields = [
        name
        for name in rules
        if any(dtypes.get(name) == "string" for dtypes in table_dtypes)
    ]
    reports = []
    for name, table in tables.items():
        key_cols = {key: resolve_key_column(table, key, key_types[key]) for key in keys}
        fields = [
            F.col(col).cast("string") if col in string_fields else col
            for col in rules
            if col in table.columns
        ]
        if fields and all(column is not None for column in key_cols.values()):
            reports.append(
                table.select(*named(**key_cols, _table=lit(name)), *fields).dropna(
                    subset=list(keys)
                )
            )
    if not reports:
        raise ValueError(
            f"No table holds the key {list(keys)} and any of the fields {list(rules)}"
        )
    combined = stack(reports)
    rules = {name: rule for name, rule in rules.items() if name in combined.columns}
    tallies = materialize(
        tally_votes(combined, keys, list(rules), _tables="collect_set(_table)"),
        "field_tallies",
    )

    def unpivot_fields(df: DataFrame, **templates: str) -> DataFrame:
        stack_args = ", ".join(
            ", ".join([f"'{name}'", *templates.values()]).replace("@", f"`{name}`")
            for name in rules
        )
        return df.selectExpr(
            *keys,
            f"stack({len(rules)}, {stack_args}) AS (field_name, {', '.join(templates)})",
        )

    group_keys = [*keys, "field_name"]
    resolved = materialize(resolve_tallies(tallies, keys, rules), "field_outcomes")
    outcomes = unpivot_fields(
        resolved, resolved_value="string(@.value)", reports="@.votes", error="@.error"
    )
    reported_values = unpivot_fields(
        tallies, value="string(@)", _tables="_tables"
    ).filter("value IS NOT NULL")
    conflicts = (
        attach(
            reported_values,
            outcomes.filter("error IS NOT NULL"),
            group_keys,
            "left_semi",
        )
        .withColumn("_table", explode("_tables"))
        .groupBy(*group_keys)
        .agg(
            concat_sorted_distinct(concat_ws("=", "_table", "value"), "|").alias(
                "conflict"
            )
        )
    )
    return outcomes.filter("reports > 0").join(conflicts, group_keys, "left")
