"""Batched SentencePiece encoding and decoding without a shuffle."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wattledger.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from wattledger.llm.documents import text_or_empty
from wattledger.llm.execution import limit_arrow_batch_bytes
from wattledger.llm.viterbi import NONE, PieceLattice

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

_Piece = ModelProto.SentencePiece
_UNKNOWN_PENALTY = 10
_PAIR_BITS = 20
# Equal-length words are segmented in batches of about this many characters, sized to fit the CPU cache.
_CHARS_PER_BATCH = 2**17
# Longer words are split into chunks of this length, which are also processed in batches.
_CHARS_PER_CHUNK = 96


@dataclass(frozen=True)
class PieceModel:
    """A trained SentencePiece model stored as plain arrays, which are serialized with the tasks that use it."""

    lattice: PieceLattice
    surfaces: pa.Array
    byte_ids: np.ndarray
    may_adjoin: np.ndarray
    adds_prefix: bool
    squeezes_spaces: bool

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must not be null.

        Texts are split into words at boundaries that no piece can span, and each distinct word is segmented once.
        """
        normalized = [self._normalized(text) for text in texts.to_pylist()]
        chars = _code_points("".join(normalized))
        text_starts = lengths_to_offsets(np.array(list(map(len, normalized))))
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = ~self.may_adjoin[_hash_char_pairs(chars)]
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        words = to_binary_array(chars, word_starts).dictionary_encode()
        ids = self._encode_words(*from_binary_array(words.dictionary, np.uint32)).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_starts, text_starts)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(NONE).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.lattice.unknown,
        )
        content, offsets = from_binary_array(self.surfaces.take(valid_ids))
        texts = to_binary_array(
            content,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        if not self.adds_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _normalized(self, text: str) -> str:
        text = re.sub(" +", " ", text.strip(" ")) if self.squeezes_spaces else text
        return (f" {text}" if text and self.adds_prefix else text).replace(
            " ", SPACE_MARKER
        )

    def _encode_words(self, chars: np.ndarray, offsets: np.ndarray) -> pa.Array:
        piece_ending_at = np.empty(len(chars), np.int32)
        lengths = np.diff(offsets)
        long_words = [
            slice(offsets[word], offsets[word + 1])
            for word in np.flatnonzero(lengths > _CHARS_PER_CHUNK)
        ]
        chunk_params = _CHARS_PER_CHUNK, _CHARS_PER_BATCH // _CHARS_PER_CHUNK
        for word, path in zip(
            long_words,
            self.lattice.segment_long(
                [chars[word] for word in long_words], *chunk_params
            ),
        ):
            piece_ending_at[word] = path
        for length in np.unique(lengths[lengths <= _CHARS_PER_CHUNK]):
            word_starts = offsets[:-1][lengths == length]
            batch_size = 1 + _CHARS_PER_BATCH // length
            for batch_start in range(0, len(word_starts), batch_size):
                indices = (
                    np.arange(length)[:, None]
                    + word_starts[batch_start : batch_start + batch_size]
                )
                piece_ending_at[indices] = self.lattice.segment(chars[indices])

        # Byte fallback: encode out-of-vocabulary characters as UTF-8 byte pieces, if the model has them.
        is_fallback = (piece_ending_at == self.lattice.unknown) & (
            self.byte_ids.size > 0
        )
        counts = (piece_ending_at != NONE).astype(np.int64)
        counts[is_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars[is_fallback], "right"
        )
        ids = np.repeat(piece_ending_at, counts)
        fallback_bytes = chars[is_fallback].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_fallback, counts)] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load a unigram or BPE model file on the driver.

    `path` defaults to `DEFAULT_MODEL` in the directory set by the `TOKENIZER_DIR` environment variable.
    Models with character normalization rules or user-defined pieces raise a `ValueError`.
    """
    model = ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = [(piece.piece, piece.type) for piece in model.pieces]
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or any(kind in (_Piece.USER_DEFINED, _Piece.UNUSED) for _, kind in pieces)
    ):
        raise ValueError(
            "Only plain unigram and BPE models with identity normalisation are supported"
        )

    vocab = {
        text: piece_id
        for piece_id, (text, kind) in enumerate(pieces)
        if kind == _Piece.NORMAL
    }
    unknown_id = next(
        piece_id for piece_id, (_, kind) in enumerate(pieces) if kind == _Piece.UNKNOWN
    )
    scores = np.array([piece.score for piece in model.pieces])
    scores[unknown_id] = scores.min() - _UNKNOWN_PENALTY
    byte_pieces = sorted(
        (text, piece_id)
        for piece_id, (text, kind) in enumerate(pieces)
        if kind == _Piece.BYTE
    )

    may_adjoin = np.zeros(2**_PAIR_BITS, bool)
    piece_ends = np.cumsum(list(map(len, vocab)))[:-1] - 1
    may_adjoin[
        np.delete(_hash_char_pairs(_code_points("".join(vocab))), piece_ends)
    ] = True
    special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: trainer.unk_surface}
    surfaces = [
        (
            bytes.fromhex(text[3:5])
            if kind == _Piece.BYTE
            else special_surfaces.get(kind, text.replace(SPACE_MARKER, " ")).encode()
        )
        for text, kind in pieces
    ]
    return PieceModel(
        PieceLattice(
            vocab, scores, unknown_id, by_merging=trainer.model_type == TrainerSpec.BPE
        ),
        pa.array(surfaces),
        np.array([piece_id for _, piece_id in byte_pieces]),
        may_adjoin,
        normalizer.add_dummy_prefix,
        normalizer.remove_extra_whitespaces,
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add the `token_ids` of each `text`, matching the SentencePiece library's output without BOS or EOS tokens.

    Null or empty text produces no ids, and control piece literals are treated as ordinary text. Text
    without word boundaries is encoded in full, regardless of length.
    """
    limit_arrow_batch_bytes(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return model.encode(texts)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream use of the ids.
    return docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )


def decode_tokens(
    df: DataFrame, model: PieceModel, output_col: str = "text"
) -> DataFrame:
    """Decode each row's `token_ids` to text in `output_col`.

    With byte fallback and no whitespace collapsing, the round trip is lossless, except that SentencePiece
    treats its space marker U+2581 as a space. A null array decodes to empty text, control ids are skipped,
    null or out-of-range ids map to the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    limit_arrow_batch_bytes(df.sparkSession)

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn(
        output_col, make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `round_trip`, which is true if the ids decode to the input text.

    Encoding and decoding run in one pass on the Python worker, avoiding a second transfer of the ids.
    """
    limit_arrow_batch_bytes(docs.sparkSession)

    def encode_and_verify_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = model.encode(batch["text"])
            is_lossless = pc.equal(model.decode(ids), batch["text"].cast(pa.binary()))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, "round_trip": is_lossless}
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    encoded = texts.mapInArrow(
        encode_and_verify_batches,
        "doc_id long, token_ids array<int>, round_trip boolean",
    )
    return encoded.selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens", "round_trip"
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_char_pairs(chars: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters to a bucket index. A collision only causes a missed split."""
    buckets = chars[:-1] * np.uint32(0x9E3779B1)
    buckets += chars[1:] * np.uint32(0x85EBCA77)
    buckets >>= 32 - _PAIR_BITS
    return buckets
