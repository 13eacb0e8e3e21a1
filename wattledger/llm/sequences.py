"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

The algorithm balances the number of open sequences across fill levels, so one with exactly the right free
space is usually available. It is online: a task holds only its open sequences in memory, never its full input.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattledger.llm.execution import BATCH_BYTES, limit_arrow_batch_bytes, store
from wattledger.llm.tokenizing import ID_TYPE
from wattledger.operators.joins import attach

SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, token_bytes binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
ID_BYTES = ID_TYPE.itemsize


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        byte_offset = length * ID_BYTES
        return self._replace(ids=self.ids[:byte_offset]), self._replace(
            start=self.start + length, ids=self.ids[byte_offset:]
        )


class OpenSequenceBuffer:
    """Buffer of one stream's partially filled sequences. `counts` holds the number at each fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level where adding a piece minimizes the sum of squared counts (highest level on ties).

        Level 0 means a new sequence. Empty and full sequences are not counted.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        deltas = 2 * (target_counts - source_counts + 1)
        deltas[0] -= 1
        deltas[-1] -= 1
        deltas[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(deltas) - 1 - int(deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a sequence at the best fill level, and return that sequence if it is now full."""
        level = self.best_level(piece.length)
        sequence = []
        if level:
            sequence = self._at_level[level].pop()
            self.counts[level] -= 1
        sequence.append(piece)
        level += piece.length
        if level == self.capacity:
            return sequence
        self._at_level[level].append(sequence)
        self.counts[level] += 1
        return None

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Yield the remaining sequences, fullest first. With `top_up`, split the emptiest to fill the others."""
        levels = sorted(self._at_level, reverse=True)
        sequences = deque(
            sequence for level in levels for sequence in self._at_level[level]
        )
        while sequences:
            sequence = sequences.popleft()
            free_space = self.capacity - sum(piece.length for piece in sequence)
            while top_up and free_space and sequences:
                head, tail = sequences[-1].pop().cut(free_space)
                sequence.append(head)
                free_space -= head.length
                if tail.length:
                    sequences[-1].append(tail)
                elif not sequences[-1]:
                    sequences.pop()
            yield sequence


def pack_stream(
    pieces: Iterable[Piece], capacity: int, top_up: bool
) -> Iterator[list[Piece]]:
    """Pack pieces in input order, yielding each sequence once it is complete."""
    buffer = OpenSequenceBuffer(capacity)
    yield from filter(None, map(buffer.place, pieces))
    yield from buffer.close(top_up)


def pack_sequences(
    docs: DataFrame,
    capacity: int,
    *,
    pad_id: int = 0,
    top_up: bool = True,
    pieces_per_stream: int = 2**15,
    seed: int = 0,
) -> DataFrame:
    """Pack the `token_bytes` of each `doc_id` into sequences of at most `capacity` tokens.

    Returns one row per sequence with `sequence_id`, `n_tokens` (excluding padding), `token_bytes`
    and the document `pieces` it contains. A sequence is padded to `capacity` unless its length is
    a power of two. Sequence ids are unique but not consecutive.

    Documents are split at multiples of `capacity`. The pieces are hash-partitioned into streams of about
    `pieces_per_stream`, each packed independently, so the result depends on `seed` and not on the
    input partitioning. With `top_up`, at most one sequence per stream is padded, at the cost of
    extra splits in the few documents from the stream's emptiest sequences.

    Rows with null or empty `token_bytes` produce no pieces, a null `doc_id` is preserved, and other columns
    are dropped. Duplicate rows are all packed, and are assigned to streams by their input position.
    """
    if capacity < 1 or pieces_per_stream < 1:
        raise ValueError(
            "A sequence holds at least one id, and a stream at least one piece"
        )
    limit_arrow_batch_bytes(docs.sparkSession)
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    padding = np.array([pad_id], ID_TYPE).tobytes()
    row_type = to_arrow_type(schema)
    pieces, num_streams = _assign_pieces_to_streams(
        docs, capacity, pieces_per_stream, seed
    )

    def build_row(sequence_id: int, sequence: list[Piece]) -> tuple:
        *offsets, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        token_bytes = b"".join(piece.ids for piece in sequence) + padding * (
            0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        )
        piece_metadata = [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(sequence, offsets)
        ]
        return sequence_id, n_tokens, token_bytes, piece_metadata

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for stream_id, stream_rows in groupby(rows, itemgetter(0)):
            sequences = pack_stream(
                (Piece(*row[1:]) for row in stream_rows), capacity, top_up
            )
            output_rows = (
                build_row(i * num_streams + stream_id, sequence)
                for i, sequence in enumerate(sequences)
            )
            for chunk in batched(output_rows, 1 + BATCH_BYTES // (capacity * ID_BYTES)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    sorted_pieces = pieces.repartitionById(num_streams, "stream").sortWithinPartitions(
        "stream", "lot", "doc_id", "start"
    )
    return sorted_pieces.select("stream", *Piece._fields).mapInArrow(
        pack_partition, schema
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of the sequence's `token_bytes`."""
    pieces = sequences.selectExpr("sequence_id", "inline(pieces)", "token_bytes")
    piece_bytes = expr(
        f"substring(token_bytes, offset * {ID_BYTES} + 1, length * {ID_BYTES})"
    )
    return pieces.withColumn("token_bytes", piece_bytes)


def _assign_pieces_to_streams(
    docs: DataFrame, capacity: int, pieces_per_stream: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the document pieces with their `stream` and sort key (`lot`), and the number of streams."""
    tokenized_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "token_bytes",
        f"octet_length(token_bytes) div {ID_BYTES} AS doc_tokens",
        "xxhash64(doc_id, token_bytes) AS digest",
        "monotonically_increasing_id() AS address",
    )
    tokenized_docs = store(tokenized_docs, "tokenized_documents").where(
        "doc_tokens > 0"
    )
    num_pieces = tokenized_docs.selectExpr(
        f"coalesce(sum(ceil(doc_tokens / {capacity})), 1)"
    ).first()[0]
    num_streams = math.ceil(num_pieces / pieces_per_stream)
    duplicate_counts = store(
        tokenized_docs.groupBy("digest").count().where("count > 1"),
        "repeated_documents",
    )
    piece_starts = attach(tokenized_docs, duplicate_counts, ["digest"]).selectExpr(
        "*", f"explode(sequence(0, doc_tokens - 1, {capacity})) AS start"
    )
    pieces = piece_starts.selectExpr(
        *("doc_id", "start", "doc_tokens"),
        f"substring(token_bytes, start * {ID_BYTES} + 1, {capacity * ID_BYTES}) AS ids",
        f"xxhash64({seed}L, digest, start, if(count > 1, address, NULL)) AS lot",
    )
    return (
        pieces.withColumn("stream", expr(f"int(pmod(lot, {num_streams}))")),
        num_streams,
    )
