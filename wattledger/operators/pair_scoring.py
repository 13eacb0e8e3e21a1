"""NumPy kernels for scoring pairs of histories that share a posting list, run on one task's partition of the lists."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUMBERS_AT_ONCE = 2**17
PAIR_BATCH_SIZE = 2**20
# A history with at most this many candidates keeps them all and skips best-match pruning.
FEW_CANDIDATES_THRESHOLD = 4
# Added to every upper bound so that floating-point error cannot prune a match.
SCORE_TOLERANCE = 1e-9
PAIR_SCHEMA = "history bigint, other bigint, shared double, scored bigint"

_PAIR_ARROW_SCHEMA = pa.schema(
    {
        "history": pa.int64(),
        "other": pa.int64(),
        "shared": pa.float64(),
        "scored": pa.int64(),
    }
)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, position) arrays, yielded in chunks that never split a range."""
    offsets = np.cumsum(lengths) - lengths
    shifts = starts - offsets
    for chunk in np.split(
        np.arange(len(lengths)), np.flatnonzero(np.diff(offsets // NUMBERS_AT_ONCE)) + 1
    ):
        if len(range_idx := np.repeat(chunk, lengths[chunk])):
            yield range_idx, np.arange(len(range_idx)) + offsets[chunk[0]] + shifts[
                range_idx
            ]


class _NameVectors:
    """A batch of sparse name vectors, each with its terms in ascending order."""

    def __init__(self, terms: pa.ListArray, weights: pa.ListArray):
        self.lengths = terms.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.append(0, np.cumsum(self.lengths))
        self.weights = weights.flatten().to_numpy()
        self.terms = np.unique(terms.flatten().to_numpy(), return_inverse=True)[1]
        self.cells = (
            terms.value_parent_indices().to_numpy() * len(self.terms) + self.terms
        )

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each pair of rows. `left` must be sorted in ascending order."""
        cosines = np.zeros(len(left))
        for pair, pos in _expand_ranges(self.starts[right], self.lengths[right]):
            low = self.starts[left[pair[0]]]
            high = self.starts[left[pair[-1]] + 1]
            lookup_keys = left[pair] * len(self.terms) + self.terms[pos]
            left_pos = np.minimum(
                low + np.searchsorted(self.cells[low:high], lookup_keys),
                len(self.cells) - 1,
            )
            hits = np.flatnonzero(self.cells[left_pos] == lookup_keys)
            np.add.at(
                cosines,
                pair[hits],
                self.weights[left_pos[hits]] * self.weights[pos[hits]],
            )
        return cosines


class _Variants:
    """The variants of a batch of histories. Their `ranks` follow ascending ID order."""

    def __init__(self, variants: pa.ListArray, bases: np.ndarray):
        self.lengths = variants.value_lengths().to_numpy().astype(np.int64)
        self.bases = bases
        self.starts = np.cumsum(self.lengths) - self.lengths
        ids, periods, *numeric_fields = variants.flatten().flatten()
        self.ranks, self.periods = (
            pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
            * np.asarray(values.is_valid())
            for values in (ids, periods)
        )
        self.sizes, *self.amounts = (
            values.to_numpy(zero_copy_only=False) for values in numeric_fields
        )

    def hold_best_matches(
        self, left: np.ndarray, right: np.ndarray, base_dots: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs to keep so that every variant retains its best match in each period."""
        queries = np.append(left, right)
        candidates = np.append(right, left)
        keep = np.bincount(queries)[queries] <= FEW_CANDIDATES_THRESHOLD
        # Add self-pairs, because a history's own variants are candidates too.
        to_prune = np.unique(queries[~keep])
        queries = np.append(queries, to_prune)
        candidates = np.append(candidates, to_prune)
        keep = np.pad(keep, (0, len(to_prune)))
        base_dots = np.concatenate([base_dots, base_dots, self.bases[to_prune]])
        pending = np.flatnonzero(~keep)
        pending = pending[np.argsort(queries[pending], kind="stable")]
        for pair, query in _expand_ranges(
            self.starts[queries[pending]], self.lengths[queries[pending]]
        ):
            variant_order = np.argsort(query, kind="stable")
            pair = pending[pair[variant_order]]
            query = query[variant_order]
            for pos, candidate in _expand_ranges(
                self.starts[candidates[pair]], self.lengths[candidates[pair]]
            ):
                keep[
                    pair[pos[self._wins(query[pos], candidate, base_dots[pair[pos]])]]
                ] = True
        return keep[: 2 * len(left)].reshape(2, len(left)).any(axis=0)

    def _wins(
        self, query: np.ndarray, candidate: np.ndarray, base_dots: np.ndarray
    ) -> np.ndarray:
        """Flag each query's best candidate in every other period, by similarity to six decimals, then smallest ID."""
        dots = sum(
            (amount[query] * amount[candidate] for amount in self.amounts), base_dots
        )
        with np.errstate(invalid="ignore"):
            scaled_cosines = np.nan_to_num(
                np.rint(dots / np.sqrt(self.sizes[query] * self.sizes[candidate]) * 1e6)
            )
        radix = len(self.ranks) + 1
        sort_keys = scaled_cosines.astype(np.int64) * radix - self.ranks[candidate]
        group_ids = (
            pa.array(query * radix + self.periods[candidate])
            .dictionary_encode()
            .indices.to_numpy()
        )
        group_max = np.zeros(group_ids.max() + 1, np.int64)
        np.maximum.at(group_max, group_ids, sort_keys)
        return (sort_keys == group_max[group_ids]) & (
            self.periods[query] != self.periods[candidate]
        )


def _postings(
    table: pa.Table, name_weight: float, category_weight: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Expand entries into postings, yielding chunks of rows, list IDs, suffix norms and matched category weights."""
    terms, suffix_norms, entries, oversized = (
        table[name].combine_chunks()
        for name in ("terms", "tails", "entries", "crowded")
    )
    rows = entries.value_parent_indices().to_numpy()
    thresholds = table["need"].to_numpy()
    block_keys, matched_weights, num_shards, shard_ids = (
        field.to_numpy() for field in entries.flatten().flatten()
    )
    oversized, lengths = np.unique(
        oversized.flatten().to_numpy()
    ), terms.value_lengths().to_numpy().astype(np.int64)
    # Append a zero-weight sentinel term to every name, to cover pairs with no other term in common.
    terms, suffix_norms = (
        np.insert(values.flatten().to_numpy(), np.cumsum(lengths), 0)
        for values in (terms, suffix_norms)
    )
    lengths += 1
    for entry, pos in _expand_ranges(
        (np.cumsum(lengths) - lengths)[rows], lengths[rows]
    ):
        bound = (
            name_weight * suffix_norms[pos] + matched_weights[entry] + SCORE_TOLERANCE
        )
        eligible = np.flatnonzero(
            bound * bound
            >= thresholds[rows[entry]]
            * (name_weight * (suffix_norms[pos] > 0) + category_weight)
        )
        entry, pos = entry[eligible], pos[eligible]
        list_ids = block_keys[entry] ^ terms[pos]
        keep = (terms[pos] % num_shards[entry] == shard_ids[entry]) & ~np.isin(
            list_ids, oversized
        )
        yield rows[entry[keep]], list_ids[keep], suffix_norms[
            pos[keep]
        ], matched_weights[entry[keep]]


def find_similar_pairs(
    table: pa.Table, name_weight: float, category_weights: Mapping[str, float]
) -> Iterator[pa.RecordBatch]:
    """Yield pairs whose name and category dot product (`shared`) meets the threshold (`need`) of both histories.

    `table` has one row per history, with its `entries` in this partition's blocks and the oversized posting lists
    to skip (`crowded`). A pair is scored only in lists keyed on all its matching categories, and may be duplicated.
    Histories with many candidates are pruned to best-match pairs. A final row holds the number of pairs `scored`.
    """
    ids, spellings, bases, thresholds = (
        table[name].to_numpy() for name in ("history", "spelling", "base", "need")
    )
    categories = [
        (table[column].to_numpy(), weight)
        for column, weight in category_weights.items()
    ]
    vectors = _NameVectors(
        table["terms"].combine_chunks(), table["weights"].combine_chunks()
    )
    variants = _Variants(table["variants"].combine_chunks(), bases)
    rows, list_ids, suffix_norms, matched_weights = map(
        np.concatenate,
        zip(*_postings(table, name_weight, sum(category_weights.values()))),
    )
    # In any matching pair, at least one posting's bound against itself meets its threshold, so only those probe.
    is_probe = (
        name_weight * suffix_norms * suffix_norms + matched_weights + SCORE_TOLERANCE
    ) ** 2 >= (thresholds * bases)[rows]

    def meets_threshold(
        dots: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return dots * dots >= np.maximum(
            thresholds[left] * bases[right], thresholds[right] * bases[left]
        )

    def add_category_scores(
        initial: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return sum(
            (weight * (values[left] == values[right]) for values, weight in categories),
            initial,
        )

    def build_output_batch(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        pairs, dots = map(np.concatenate, zip(*buffer))
        pairs, unique_idx = np.unique(pairs, return_index=True)
        left, right = np.divmod(pairs, len(ids))
        keep = variants.hold_best_matches(left, right, dots[unique_idx])
        sorted_ids = np.sort([ids[left[keep]], ids[right[keep]]], axis=0)
        return pa.record_batch(
            [*sorted_ids, dots[unique_idx[keep]], pa.nulls(keep.sum(), pa.int64())],
            schema=_PAIR_ARROW_SCHEMA,
        )

    list_order = np.argsort(list_ids)
    _, list_starts, list_sizes = np.unique(
        list_ids[list_order], return_index=True, return_counts=True
    )
    starts = np.empty_like(list_order)
    lengths = np.empty_like(list_order)
    starts[list_order], lengths[list_order] = np.repeat(
        list_starts, list_sizes
    ), np.repeat(list_sizes, list_sizes)
    buffer, num_buffered, num_scored = [], 0, 0
    for probe, pos in _expand_ranges(starts, lengths * (is_probe & (lengths > 1))):
        candidate = list_order[pos]
        left, right = rows[probe], rows[candidate]
        bound = (
            name_weight * suffix_norms[probe] * suffix_norms[candidate]
            + matched_weights[probe]
        )
        eligible = np.flatnonzero(
            (~is_probe[candidate] | (left < right))
            & meets_threshold(bound, left, right)
        )
        eligible = eligible[
            add_category_scores(
                -matched_weights[probe[eligible]], left[eligible], right[eligible]
            )
            <= SCORE_TOLERANCE
        ]
        pairs = np.unique(left[eligible] * len(ids) + right[eligible])
        left, right = np.divmod(pairs, len(ids))

        cosines = np.ones(len(pairs))
        needs_cosine = (spellings[left] != spellings[right]) | (
            vectors.lengths[left] == 0
        )
        cosines[needs_cosine] = vectors.cosines(left[needs_cosine], right[needs_cosine])
        dots = add_category_scores(name_weight * cosines, left, right)
        is_similar = meets_threshold(dots, left, right)
        buffer.append((pairs[is_similar], dots[is_similar]))
        num_buffered = num_buffered + is_similar.sum()
        num_scored = num_scored + len(pairs)
        if num_buffered >= PAIR_BATCH_SIZE:
            yield build_output_batch(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield build_output_batch(buffer)
    yield pa.RecordBatch.from_pylist([{"scored": num_scored}], _PAIR_ARROW_SCHEMA)
