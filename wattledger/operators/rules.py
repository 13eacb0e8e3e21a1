"""Lookups against a manually maintained rules table: `rule_set`, `raw_value`, `clean_value`, `label`, `factor`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
)

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.text import record_id
from wattledger.operators.joins import attach, find_unmapped


def rule_set(rules: DataFrame, name: str) -> DataFrame:
    """Return the rules in the named rule set, replacing non-finite factors with null."""
    return rules.filter(col("rule_set") == name).selectExpr(
        "raw_value",
        "clean_value",
        "label",
        "IF(abs(factor) < double('Infinity'), factor, NULL) AS factor",
    )


def compound_key(*columns: ColumnOrName) -> Column:
    """Build the `raw_value` lookup key for a rule keyed by multiple columns."""
    return record_id(*columns, separator="|")


def decode(
    df: DataFrame, rules: DataFrame, name: str, value: ColumnOrName, /, **outputs: str
) -> DataFrame:
    """Look up a value in a rule set. Each keyword argument maps an output column to a rule column.

    `decode(df, rules, "energy_source", code("fuel"), fuel="clean_value", fuel_type="label")` cleans
    a code and adds its label. Outputs are null for unmatched rows; request `raw_value` to distinguish
    those from values that a rule explicitly maps to null.
    """
    aliases = {f"_rule_{output}": output for output in outputs}
    lookup_df = rule_set(rules, name).selectExpr(
        "raw_value AS _raw_value",
        *(f"{outputs[output]} AS {alias}" for alias, output in aliases.items()),
    )
    joined_df = df.join(lookup_df, as_column(value) == col("_raw_value"), "left")
    return joined_df.drop("_raw_value", *outputs).withColumnsRenamed(aliases)


def apply_fixes(
    df: DataFrame, rules: DataFrame, name: str, key: ColumnOrName, column: str
) -> DataFrame:
    """Overwrite `column` with the matching rule's `clean_value`, even if null. Unmatched rows are unchanged."""
    joined_df = decode(df, rules, name, key, _fix="clean_value", _listed="raw_value")
    return joined_df.withColumn(
        column, expr(f"IF(_listed IS NULL, `{column}`, _fix)")
    ).drop("_fix", "_listed")


def split_codes(column: ColumnOrName) -> Column:
    """Split a free-text list into uppercase codes, regardless of delimiter or case."""
    return regexp_extract_all(upper(column), lit("[A-Z]+"), 0)


def decode_code_list(
    df: DataFrame, rules: DataFrame, name: str, column: str, output: str
) -> DataFrame:
    """Decode a free-text list of codes into a sorted, deduplicated array, or null if no code is mapped."""
    codes_df = (
        df.select(column).distinct().withColumn("_code", explode(split_codes(column)))
    )
    mapped_df = decode(codes_df, rules, name, "_code", _code="clean_value").dropna(
        subset=["_code"]
    )
    return attach(
        df,
        mapped_df.groupBy(column).agg(sort_array(collect_set("_code")).alias(output)),
        [column],
    )


def count_unmapped_values(
    df: DataFrame, rules: DataFrame, rule_set_cols: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Count values with no match in their rule set. Returns `rule_set`, `raw_value` and `row_count`."""
    lookup_keys = [
        struct(lit(name).alias("rule_set"), as_column(column).alias("raw_value"))
        for name, columns in rule_set_cols.items()
        for column in columns
    ]
    observed_df = df.select(inline(array(*lookup_keys))).filter("raw_value != ''")
    return find_unmapped(observed_df, rules, ["rule_set", "raw_value"])
