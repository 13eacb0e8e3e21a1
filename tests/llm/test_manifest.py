import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import edge_case_rows
from tests.llm.plain_merkle import digest, folded, leaf_of, reference_manifest
from wattledger.llm.manifest import (
    Manifest,
    ManifestLayout,
    build_manifest,
    proof_digest,
)

# The last two languages sort one way by UTF-8 bytes and the other way by UTF-16 code units.
GROUP_SIZES = {"en": 70, "de": 16, "fr": 17, "": 1, "～": 2, "😀": 5}


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    languages = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
    regular_rows = [
        {
            "doc_id": index * 37 % 127 - 9,
            "text": f"é {index}",
            "lang": lang,
            "source": "web",
            "n_chars": index,
        }
        for index, lang in enumerate(languages)
    ]
    return [
        *regular_rows,
        *(
            {"doc_id": key, "text": text}
            for key, text in [*edge_case_rows(), (900, "The same id.")]
        ),
    ]


@pytest.mark.parametrize(("arity", "block_height"), [(2, 8), (2, 2), (3, 2)])
def test_roots_and_proofs_match_reference_merkle_tree(
    documents, rows, many_blocks, arity, block_height
):
    manifest = build_manifest(
        documents(rows), ManifestLayout(arity=arity, block_height=block_height)
    )
    actual = (
        manifest.proofs()
        .select("leaf", "subroot", "root", "proof", proof_digest(col("proof")))
        .collect()
    )
    expected = [
        (*entry[1:], digest("".join(map("".join, entry[-1]))))
        for entry in reference_manifest(rows, arity)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert manifest.root() == expected[0][2]


def test_stored_manifest_detects_changed_unknown_and_missing_rows(
    spark, documents, rows, tmp_path, written_plans
):
    build_manifest(
        documents(rows), ManifestLayout(block_height=4), folder=str(tmp_path)
    )
    assert not re.findall(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )
    manifest = Manifest.load(spark, str(tmp_path))
    changed = [
        {**rows[0], "text": "é 0 "},
        {**rows[1], "lang": "de"},
        {**rows[2], "source": None},
    ]
    modified_df = documents([*changed, {"doc_id": 5000}, *rows[4:]])

    result_df = manifest.verify(modified_df)
    proofs = {row["doc_id"]: proof for row, *_, proof in reference_manifest(rows)}
    expected_failures = {
        row["doc_id"]: folded(leaf_of(row), proofs[row["doc_id"]]) for row in changed
    } | {5000: None}
    assert (
        dict(result_df.where("NOT verified").select("key", "folded_root").collect())
        == expected_failures
    )
    assert result_df.where("verified AND leaf = presented_leaf").count() == len(
        rows[4:]
    )
    assert collect_sorted_rows(manifest.missing(modified_df).select("key")) == [
        (rows[3]["doc_id"],)
    ]


def test_rebuilt_manifest_reports_changes_and_fails_verification_against_old_root(
    documents, rows
):
    edited = [
        {**rows[0], "text": None},
        {**rows[75], "lang": "fr"},
        rows[80],
        {"doc_id": 5000, "lang": "en"},
    ]
    new_rows = [
        *edited,
        *(row for index, row in enumerate(rows) if index not in (0, 75, 103)),
        {"text": "No id."},
    ]
    old, new = (
        build_manifest(documents(snapshot), ManifestLayout(block_height=4))
        for snapshot in (rows, new_rows)
    )
    before, after = (
        Counter((row.get("doc_id"), leaf_of(row)) for row in snapshot)
        for snapshot in (rows, new_rows)
    )
    added, removed = (
        Counter(key for key, _ in diff.elements())
        for diff in (after - before, before - after)
    )

    changes = new.changes_since(old).collect()
    assert {row.key: row[1:3] for row in changes} == {
        key: (added[key], removed[key]) for key in added | removed
    }
    assert Counter(row.change for row in changes) == {
        "added": 3,
        "changed": 2,
        "removed": 1,
    }
    assert old.changes_since(old).isEmpty()
    assert new.verify(documents(new_rows), new.root()).where("verified").count() == len(
        new_rows
    )
    assert new.verify(documents(new_rows), old.root()).where("verified").isEmpty()
    with pytest.raises(ValueError, match="one layout"):
        new.changes_since(Manifest(ManifestLayout(), old.entries, old.blocks))


def test_single_leaf_is_root_and_empty_manifest_has_no_root(documents):
    (row,) = (
        build_manifest(documents([(1, None)])).verify(documents([(1, None)])).collect()
    )
    assert (row.leaf, row.subroot, row.root, row.proof, row.verified) == (
        *[digest("1:1----")] * 3,
        [],
        True,
    )
    empty = build_manifest(documents([]))
    assert (
        empty.root() is None
        and empty.proofs().isEmpty()
        and empty.verify(documents([])).isEmpty()
    )


def test_layout_rejects_arity_below_two():
    with pytest.raises(ValueError, match="two children"):
        ManifestLayout(arity=1)
