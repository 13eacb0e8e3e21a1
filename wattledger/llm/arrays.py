"""NumPy and Arrow steps that several operators apply to a batch inside a task."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the output function of SplitMix64."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each of some adjoining pieces starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first row of each run of equal rows."""
    is_first = np.zeros(len(columns[0]), bool)
    is_first[:1] = True
    for column in columns:
        is_first[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_first)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut some items into runs whose sizes, but for that of their last item, add up to less than `limit`."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)[1:]
    return [slice(*ends) for ends in pairwise([0, *starts.tolist(), len(sizes)])]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts, none of them null, at ASCII white space.

    Returns the 64-bit hashes of the distinct words, each word's place among those, and each text's
    number of words.
    """
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(pieces.flatten()), 0)
    words = pieces.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    lengths = np.bincount(
        pc.list_parent_indices(pieces).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return hashes, words.indices.to_numpy(), lengths


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Cut a contiguous array at `offsets` into binary values, without copying it."""
    borders = (offsets * data.itemsize).astype(np.int64)
    whole = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(borders), pa.py_buffer(data)],
    )
    return whole.cast(pa.binary())


def from_binary_array(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Undo `binary_array`: return the content of all values as one array, and the offsets of each in it."""
    if len(values) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, borders, data = values.buffers()
    borders = np.frombuffer(borders, np.int64, len(values) + 1, values.offset * 8)
    content = np.frombuffer(data, np.uint8)[borders[0] : borders[-1]].view(dtype)
    return content, (borders - borders[0]) // content.itemsize
