import itertools
import random

import pytest
import xxhash

from tests.comparing import reference_connected_components
from tests.llm.corpora import (
    collect_and_check_passthrough,
    edge_case_rows,
    generate_text,
    split_words,
)
from wattledger.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    find_near_duplicate_groups,
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_simhash_components(fingerprints, max_distance):
    pairs = itertools.combinations_with_replacement(fingerprints, 2)
    return reference_connected_components(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


@pytest.mark.parametrize(
    "distance, crowded_bucket", [(3, 2), (3, 10**6), (4, 16), (1, 16)]
)
def test_hamming_components_match_all_pairs_reference(frame, distance, crowded_bucket):
    rng, fingerprints = random.Random(distance), {0, -1, -(2**63), 2**63 - 1}
    for cluster_size in (400, 30, 30, 5, 2):
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
            for _ in range(cluster_size)
        )
        fingerprints |= {to_signed_int64(centre ^ mask) for mask in flip_masks}
    components_df = hamming_components(
        frame("fingerprint long", [(value,) for value in fingerprints]),
        distance,
        crowded_bucket,
    )
    assert dict(
        components_df.select("fingerprint", "component").collect()
    ) == reference_simhash_components(fingerprints, distance)


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(1, 3000)
    near_duplicates = [
        (5, long_text),
        (3, f"{long_text} more"),
        (4, long_text.upper().replace(" ", "\n")),
        (None, long_text),
    ]
    return [
        *near_duplicates,
        (6, "one"),
        (7, "one two"),
        (8, "a b c d"),
        (8, "same id, other text"),
        *edge_case_rows(),
    ]


def test_computes_fingerprints_and_groups_near_duplicates(documents, rows):
    actual = collect_and_check_passthrough(find_near_duplicate_groups(documents(rows)))
    assert [row["fingerprint"] for row in actual] == [
        reference_simhash(row["text"]) for row in actual
    ]
    duplicate_pairs = {
        (row["doc_id"], row["component_id"])
        for row in actual
        if row["doc_id"] != row["component_id"]
    }
    assert duplicate_pairs == {(4, 3), (5, 3), (None, 3), (901, 900), (902, 900)}
    assert len(actual) == len(rows)


def test_keeps_one_row_per_near_duplicate_group(documents, rows):
    deduped_df = drop_near_duplicates(documents(rows))
    assert deduped_df.columns == documents([]).columns
    assert sorted(
        (row["doc_id"] for row in collect_and_check_passthrough(deduped_df)), key=str
    ) == [3, 6, 7, 8, 8, 900, 903, 904, 909, None]


def test_empty_input_returns_no_rows(documents):
    assert (
        collect_and_check_passthrough(find_near_duplicate_groups(documents([]))) == []
    )
