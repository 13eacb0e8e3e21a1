"""Vectorized Viterbi segmentation of words into vocabulary pieces.

For a unigram model, the best path has the highest total score. For a BPE model, the same lattice
also rejects adjacent pieces if BPE would have merged across their boundary. This leaves exactly
one path, which matches the BPE segmentation (Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from wattledger.llm.arrays import splitmix64_mix

NONE = -1
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_INDEX_BITS = 18


class PieceLattice:
    """A model's normal pieces, stored as arrays indexed by id, with sorted hashes for lookup.

    Each array ends with a sentinel for `NONE`, whose score of -inf excludes it from every path.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: np.ndarray, unknown: int, by_merging: bool
    ):
        self.unknown = unknown
        self.by_merging = by_merging
        self.scores = np.append(scores, -np.inf)
        self.longest = max(map(len, ids), default=1)
        self.powers = np.array(
            [pow(_HASH_BASE, n, 2**64) for n in range(self.longest + 1)], np.uint64
        )

        piece_ids = np.array(list(ids.values()), np.int32)
        code_points = (
            np.array(list(ids), f"U{self.longest}")
            .view(np.uint32)
            .reshape(len(ids), self.longest)
        )
        self.lengths, self.hashes = np.ones(len(self.scores), np.int64), np.zeros(
            len(self.scores), np.uint64
        )
        self.lengths[piece_ids], self.hashes[unknown] = list(map(len, ids)), _HASH_BASE
        for pos, column in enumerate(code_points.T):
            has_char = self.lengths[piece_ids] > pos
            self.hashes[piece_ids[has_char]] = _extend_hashes(
                self.hashes[piece_ids[has_char]], column[has_char]
            )

        sorted_ids = piece_ids[np.argsort(self.hashes[piece_ids])]
        self.keys = np.append(self.hashes[sorted_ids], np.uint64(2**64 - 1))
        self.key_ids = np.append(sorted_ids, NONE)
        prefixes = np.arange(2**_HASH_INDEX_BITS, dtype=np.uint64) << (
            64 - _HASH_INDEX_BITS
        )
        self.directory = np.searchsorted(self.keys, prefixes).astype(np.int32)

        # The pair that BPE merges into each piece, and the score of that merge. Single characters need no merge.
        self.halves, self.formed = np.full((2, len(self.scores)), NONE), np.full(
            len(self.scores), np.inf
        )
        piece_scores = dict(zip(ids, self.scores[piece_ids].tolist()))
        for piece, piece_id in ids.items() if by_merging else ():
            if pair := _find_last_merge(piece, piece_scores):
                self.halves[:, piece_id], self.formed[piece_id] = [
                    ids[part] for part in pair
                ], piece_scores[piece]

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or `NONE`. The leading bits select where probing starts in `keys`."""
        targets = hashes.ravel()
        slots = self.directory[(targets >> (64 - _HASH_INDEX_BITS)).view(np.int64)]
        pending = np.flatnonzero(self.keys[slots] < targets)
        while pending.size:
            slots[pending] += 1
            pending = pending[self.keys[slots[pending]] < targets[pending]]
        return np.where(self.keys[slots] == targets, self.key_ids[slots], NONE).reshape(
            hashes.shape
        )

    def segment(self, code_points: np.ndarray) -> np.ndarray:
        """Segment equal-length words, given as code points of shape (length, num_words).

        The result has the same shape, with each piece's id at its last character and `NONE` elsewhere.
        """
        length, num_words = code_points.shape
        _, last_piece = self._forward(
            code_points, np.zeros((1, num_words)), np.full((1, num_words), NONE)
        )
        on_path = np.zeros_like(last_piece, bool)
        word_idx = np.arange(num_words)
        ends = np.full(num_words, length)
        while word_idx.size:
            on_path[ends, word_idx] = True
            ends = ends - self.lengths[last_piece[ends, word_idx]]
            ends, word_idx = ends[ends > 0], word_idx[ends > 0]
        return np.where(on_path, last_piece, NONE)[1:]

    def segment_long(
        self, words: Sequence[np.ndarray], chunk_size: int, batch_size: int
    ) -> list[np.ndarray]:
        """Segment words of any length by processing batches of `chunk_size`-character chunks.

        A chunk depends only on the state of the last few positions before it. Each chunk is first run
        from the initial state, then rerun from the previous chunk's end state. Once every chunk has
        been run from its predecessor's end state, the result equals a single pass over the word. Paths
        converge quickly regardless of start state, so two passes usually suffice. When they do not, as
        with one repeated character, the chunks repeat too, and results are cached by (chunk, state).
        """
        overlap = self.longest
        initial_state = np.array(
            [[-np.inf] * overlap + [0], [NONE] * (overlap + 1)]
        ).tobytes()
        padded = (np.pad(word, (overlap, -len(word) % chunk_size)) for word in words)
        chunks = [
            [
                chunk.tobytes()
                for chunk in sliding_window_view(word, overlap + chunk_size)[
                    ::chunk_size
                ]
            ]
            for word in padded
        ]
        states = [[initial_state] * (len(word_chunks) + 1) for word_chunks in chunks]
        cache = {}
        while True:
            pending = set()
            for word_chunks, word_states in zip(chunks, states):
                for i, chunk in enumerate(word_chunks):
                    if cached := cache.get((chunk, word_states[i])):
                        word_states[i + 1] = cached[0]
                    else:
                        pending.add((chunk, word_states[i]))
            if not pending:
                break
            for batch in batched(pending, batch_size):
                cache.update(zip(batch, self._run_chunks(batch)))
        backpointers = (
            np.concatenate([cache[key][1] for key in zip(word_chunks, word_states)])
            for word_chunks, word_states in zip(chunks, states)
        )
        return [
            self._traced_back(last_piece[: len(word)])
            for word, last_piece in zip(words, backpointers)
        ]

    def _run_chunks(
        self, inputs: Sequence[tuple[bytes, bytes]]
    ) -> Iterator[tuple[bytes, np.ndarray]]:
        """Compute the end state and backpointers for each (chunk, start state) pair."""
        chunk_bytes, state_bytes = (b"".join(column) for column in zip(*inputs))
        best, last_piece = (
            np.frombuffer(state_bytes).reshape(len(inputs), 2, -1).transpose(1, 2, 0)
        )
        best, last_piece = self._forward(
            np.frombuffer(chunk_bytes, np.uint32).reshape(len(inputs), -1).T,
            best,
            last_piece,
        )
        end_states = np.stack([best - best[-1], last_piece])[
            :, -self.longest - 1 :
        ].transpose(2, 0, 1)
        return zip(
            (state.tobytes() for state in end_states),
            last_piece[self.longest + 1 :].T.astype(np.int32),
        )

    def _traced_back(self, last_piece: np.ndarray) -> np.ndarray:
        lengths = self.lengths[last_piece].tolist()
        path = np.full_like(last_piece, NONE)
        end = len(last_piece) - 1
        while end >= 0:
            path[end] = last_piece[end]
            end -= lengths[end]
        return path

    def _forward(
        self, code_points: np.ndarray, best: np.ndarray, last_piece: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the best score and last piece for every prefix of each word, given those of the first few."""
        (length, num_words), num_known = code_points.shape, len(best)
        word_idx = np.arange(num_words)
        padding = ((0, length + 1 - num_known), (0, 0))
        best = np.pad(best, padding).copy("C")
        last_piece = np.pad(last_piece, padding).astype(np.int64, "C")
        # Row n holds the hash of the n characters before the current end.
        hashes = np.zeros((min(length, self.longest) + 1, num_words), np.uint64)
        for end in range(1, length + 1):
            max_len = min(end, self.longest)
            hashes[1 : max_len + 1] = _extend_hashes(
                hashes[:max_len], code_points[end - 1]
            )
            if end < num_known:
                continue
            pieces = self.probe(hashes[max_len:0:-1])
            starts = slice(end - max_len, end)
            pieces[-1, pieces[-1] == NONE] = self.unknown
            if self.by_merging:
                pair_mask = (pieces != NONE) & (last_piece[starts] != NONE)
                is_forbidden = self._would_merge(
                    last_piece[starts][pair_mask], pieces[pair_mask]
                )
                pieces[pair_mask] = np.where(is_forbidden, NONE, pieces[pair_mask])
            path_scores = best[starts] + self.scores[pieces]
            best_idx = path_scores.argmax(axis=0)
            best[end], last_piece[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
        return best, last_piece

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check each pair for a higher-priority merge across its boundary by undoing merges, latest first."""
        inverse, pairs = pd.factorize(left * len(self.scores) + right)
        left, right = np.divmod(pairs, len(self.scores))
        would_merge = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_merge_score = right_merge_score = np.full(len(pairs), -np.inf)
        while pending.size:
            cross_score = self.scores[
                self.probe(
                    self.hashes[left] * self.powers[self.lengths[right]]
                    + self.hashes[right]
                )
            ]
            # On a tie, the leftmost pair is merged first.
            would_merge[pending] = (cross_score > left_merge_score) & (
                cross_score >= right_merge_score
            )
            last_score = np.minimum(self.formed[left], self.formed[right])
            split_left = last_score < self.formed[right]
            is_active = (last_score < np.inf) & ~would_merge[pending]
            left = np.where(split_left, self.halves[1, left], left)[is_active]
            right = np.where(split_left, right, self.halves[0, right])[is_active]
            left_merge_score = np.where(split_left, last_score, left_merge_score)[
                is_active
            ]
            right_merge_score = np.where(split_left, right_merge_score, last_score)[
                is_active
            ]
            pending = pending[is_active]
        return would_merge[inverse]


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return hashes * np.uint64(_HASH_BASE) + splitmix64_mix(
        code_points.astype(np.uint64)
    )


def _find_last_merge(piece: str, piece_scores: Mapping[str, float]) -> list[str]:
    """Return the two pieces that BPE merges to form `piece`, or an empty list for a single character."""
    parts, prev_score = list(piece), math.inf
    while len(parts) > 1:
        scores = [
            piece_scores.get(left + right, -math.inf)
            for left, right in zip(parts, parts[1:])
        ]
        if not -math.inf < max(scores) <= prev_score or not all(
            part in piece_scores for part in parts
        ):
            raise ValueError(
                f"The piece {piece!r} is not made by merges in order of their scores"
            )
        if len(parts) == 2:
            return parts
        prev_score = max(scores)
        pos = scores.index(prev_score)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return []
