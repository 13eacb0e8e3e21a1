"""Normalization of manually entered text, codes and identifiers. Whitespace always means ASCII whitespace."""

import json
import re
import unicodedata
from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from wattledger.functions import ColumnOrName, as_column

WHITESPACE = " \t\r\n\f\v"
# Placeholders for missing values in filings and spreadsheet exports.
MISSING_VALUE_MARKERS = ("", ".", "nan")
# Default for a missing code in a key column.
UNKNOWN = "UNK"
# Symbols that carry no meaning in reported names.
NOISE_SYMBOLS = "$?={}"


def null_sentinels(column: ColumnOrName, sentinels: Collection) -> Column:
    """Replace sentinel values with null."""
    column = as_column(column)
    return when(~column.isin(*sentinels), column)


def null_unless_matches(column: ColumnOrName, pattern: str) -> Column:
    """Replace strings that do not fully match `pattern` with null. Cheaper than letting a cast throw on them."""
    column = as_column(column)
    return when(column.rlike(rf"^(?:{pattern})\z"), column)


def trimmed(column: ColumnOrName) -> Column:
    """Trim surrounding whitespace and replace missing-value markers with null."""
    return null_sentinels(btrim(column, lit(WHITESPACE)), MISSING_VALUE_MARKERS)


def code(column: ColumnOrName) -> Column:
    """Trim and uppercase a code."""
    return upper(trimmed(column))


def code_or_unknown(column: ColumnOrName) -> Column:
    """Normalize a code for a non-nullable key column, defaulting to `UNKNOWN`."""
    return coalesce(code(column), lit(UNKNOWN))


def tidy(column: ColumnOrName) -> Column:
    """Trim, lowercase and collapse internal whitespace, preserving accents and non-Latin characters."""
    return lower(regexp_replace(trimmed(column), r"\s+", " "))


def clean_id(column: ColumnOrName) -> Column:
    """Trim an equipment ID and strip leading zeros if it is all digits: `007` becomes `7`, `01-A` is unchanged."""
    return regexp_replace(trimmed(column), r"^0+(?=\d+\z)", "")


@cache
def _build_ascii_mappings() -> tuple[str, str, str]:
    """Build NFKD-to-ASCII mappings: two `translate` strings for single characters and a JSON map for expansions."""
    replacements = {}
    for char in map(chr, range(0x80, 0x20000)):
        if unicodedata.decomposition(char):
            replacements[char] = (
                unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
            )
    single_char = {char: text for char, text in replacements.items() if len(text) == 1}
    multi_char = {char: text for char, text in replacements.items() if len(text) > 1}
    return (
        "".join(single_char),
        "".join(single_char.values()),
        json.dumps(multi_char, ensure_ascii=False),
    )


def to_ascii(column: ColumnOrName) -> Column:
    """Apply Unicode NFKD decomposition and drop non-ASCII characters, without a Python UDF."""
    column = as_column(column)
    unicode_chars, ascii_chars, multi_char_json = _build_ascii_mappings()
    multi_char_map = from_json(lit(multi_char_json), "map<string, string>")
    ascii_parts = transform(
        split(translate(column, unicode_chars, ascii_chars), ""),
        lambda char: when(octet_length(char) == 1, char).otherwise(
            try_element_at(multi_char_map, char)
        ),
    )
    return when(octet_length(column) == length(column), column).otherwise(
        array_join(ascii_parts, "")
    )


def folded(column: ColumnOrName, remove: str = NOISE_SYMBOLS) -> Column:
    """Normalize text for name matching. Null becomes an empty string.

    The result is lowercase ASCII with whitespace collapsed and the characters in `remove` stripped.
    """
    normalized = lower(translate(to_ascii(column), remove, ""))
    return coalesce(trim(regexp_replace(normalized, r"\s+", " ")), lit(""))


def snake_case(column: ColumnOrName) -> Column:
    """Normalize text and join its alphanumeric tokens with `_`, or return null if there are none."""
    slug = btrim(regexp_replace(folded(trimmed(column)), "[^a-z0-9]+", "_"), lit("_"))
    return nullif(slug, lit(""))


def contains_any(column: ColumnOrName, substrings: Collection[str]) -> Column:
    return as_column(column).rlike("|".join(map(re.escape, substrings)))


def strip_float_suffix(column: ColumnOrName) -> Column:
    """Trim and remove the trailing `.0` that spreadsheets add to codes inferred as numeric."""
    return regexp_replace(trimmed(column), r"\.0\z", "")


def pad_code(column: ColumnOrName, width: int) -> Column:
    """Left-pad a numeric code with zeros, or return null if it is too long, contains non-digits or is all zeros."""
    return lpad(null_unless_matches(column, rf"(?!0+\z)\d{{1,{width}}}"), width, "0")


def postal_code(column: ColumnOrName) -> Column:
    """Parse a five-digit postal code that may have been stored as a decimal number."""
    return pad_code(regexp_replace(column, r"\s+|\.[\s\d]*", ""), 5)


def assemble_phone(
    area: ColumnOrName, exchange: ColumnOrName, line: ColumnOrName
) -> Column:
    """Format phone number parts as NNN-NNN-NNNN, or return null if they do not fit that format."""
    dash = lit("-")
    return null_unless_matches(
        concat(trimmed(area), dash, trimmed(exchange), dash, trimmed(line)),
        r"\d{3}-\d{3}-\d{4}",
    )


def parse_flag(
    column: ColumnOrName,
    yes: Collection[str] = ("Y",),
    no: Collection[str] = ("N", "X"),
) -> Column:
    """Parse a flag as a boolean, or return null if unrecognized. By default, `X` (not applicable) is false."""
    flag = code(column)
    return when(flag.isin(*yes), True).when(flag.isin(*no), False)


def active_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return the names of the flags that are true, in the given order."""
    return array_compact(array(*(when(flag, name) for name, flag in flags.items())))


def record_id(*key_columns: ColumnOrName, separator: str = "_") -> Column:
    """Concatenate key columns into a readable ID, or return null if any of them is null."""
    parts = [
        part
        for column in key_columns
        for part in (lit(separator), as_column(column).cast("string"))
    ]
    return concat(*parts[1:])


def categorize(
    column: ColumnOrName,
    categories: Mapping[str, Collection[str]],
    default: Column | None = None,
) -> Column:
    """Map each alias to its canonical category. Category names map to themselves."""
    alias_map = {}
    for category, aliases in categories.items():
        for alias in (category, *aliases):
            if alias_map.setdefault(alias, category) != category:
                raise ValueError(
                    f"{alias!r} is listed under both {alias_map[alias]!r} and {category!r}"
                )
    category = try_element_at(
        from_json(lit(json.dumps(alias_map)), "map<string, string>"), column
    )
    return category if default is None else coalesce(category, default)
