import unicodedata

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from wattledger.functions import text


def test_trimmed_nulls_only_missing_value_sentinels(check):
    cases = {
        " a b\t": "a b",
        "\v.\r\n": None,
        "": None,
        "nan": None,
        None: None,
        "..": "..",
        "0.": "0.",
        "NaN": "NaN",
    }
    check(text.trimmed, cases)


def test_normalizes_codes_and_text(check):
    check(text.code, {" ng ": "NG", ".": None})
    check(text.code_or_unknown, {" xa": "XA", " ": "UNK", None: "UNK"})
    check(text.tidy, {" Río \t Claro ": "río claro", "nan": None})


def test_clean_id_strips_leading_zeros_only_from_numeric_ids(check):
    check(
        text.clean_id,
        {"007": "7", "00": "0", " 010 ": "10", "01-A": "01-A", "gt1": "gt1", ".": None},
    )


def test_folded_normalizes_to_lowercase_ascii_words(check):
    cases = {
        "Püma": "puma",
        "wolf?": "wolf",
        " A  {B}\n": "a b",
        "ﬁve ½": "five 12",
        "電力": "",
        None: "",
    }
    check(text.folded, cases)


def test_to_ascii_matches_unicodedata_for_every_character(frame):
    characters = [
        chr(point)
        for point in range(0x110000)
        if unicodedata.category(chr(point)) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        "".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    rows = (
        frame("raw string", [(raw,) for raw in texts])
        .repartition(4)
        .select("raw", text.to_ascii("raw"))
        .collect()
    )
    assert all(
        actual == unicodedata.normalize("NFKD", raw).encode("ascii", "ignore").decode()
        for raw, actual in rows
    )


def test_snake_case(check):
    check(
        text.snake_case,
        {
            " Black  Rock, No. 2 ": "black_rock_no_2",
            "--": None,
            "nan": None,
            "é$a": "ea",
        },
    )


def test_zero_pads_county_and_postal_codes(check):
    county_cases = {
        "5.0": "005",
        "123": "123",
        "0": None,
        "-5": None,
        "5000": None,
        "I9P": None,
    }
    check(lambda raw: text.pad_code(text.strip_float_suffix(raw), 3), county_cases)
    check(
        text.postal_code,
        {
            "2134.0": "02134",
            " 1 2 ": "00012",
            "00000": None,
            "123456": None,
            "12345-6": None,
        },
    )


def test_assemble_phone_requires_three_complete_parts(frame):
    # These phone numbers are fictitious.
    parts_df = frame(
        "a string, b string, c string",
        [("555", " 010", "0199"), ("555", "10", "0199"), ("555", None, "0199")],
    )
    assert [
        row[0] for row in parts_df.select(text.assemble_phone("a", "b", "c")).collect()
    ] == [
        "555-010-0199",
        None,
        None,
    ]


def test_parse_flag(check):
    check(text.parse_flag, {"y": True, "N": False, " X": False, "U": None, None: None})


def test_record_id_is_null_if_any_key_is_null(frame):
    keys_df = frame("a string, b int", [("steam", 1), ("steam", None)])
    assert collect_sorted_rows(keys_df.select(text.record_id("a", "b"))) == [
        (None,),
        ("steam_1",),
    ]


def test_categorize_preserves_canonical_names_and_rejects_overlaps(check):
    fuels = {"gas": ["nat. gas"], "oil": ["diesel"]}
    check(
        lambda raw: text.categorize(raw, fuels),
        {"gas": "gas", "diesel": "oil", "peat": None},
    )
    check(
        lambda raw: text.categorize(raw, fuels, col(raw)),
        {"nat. gas": "gas", "peat": "peat"},
    )
    with pytest.raises(ValueError, match="both"):
        text.categorize("raw", {"gas": ["fuel"], "oil": ["fuel"]})
