"""Tokenize texts with a `tokenizers` file, producing token ids in a layout that data loaders can memory-map."""

import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattledger.llm.arrays import (
    to_binary_array,
    from_binary_array,
    bounded_slices,
    lengths_to_offsets,
)
from wattledger.llm.documents import text_or_empty
from wattledger.llm.execution import limit_arrow_batch_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
MAX_BATCH_TEXT_BYTES = 16 * 2**20
REMEMBERED_BYTES = 16 * 2**20

# Byte-level vocabularies map printable bytes to themselves, and other bytes to code points starting at 256.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")
# UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenize_texts(
    docs: DataFrame, *, end_id: int, path: str | Path | None = None
) -> DataFrame:
    """Add `token_bytes`: the token ids of `text` followed by `end_id`, as little-endian unsigned 32-bit integers.

    `path` is read on the machine that submits the job, and defaults to `DEFAULT_TOKENIZER` in the
    directory set by the `TOKENIZER_DIR` environment variable. A null or empty text produces only
    `end_id`, and special token strings in the input are encoded as ordinary text.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    limit_arrow_batch_bytes(docs.sparkSession)
    # Python workers reuse broadcast values across tasks, so the encoder and its word cache are reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_state = tokenizer_broadcast.value
        encoder = worker_state.get("encoder") or worker_state.setdefault(
            "encoder", BatchEncoder(worker_state["definition"])
        )
        for texts in batches:
            chunks = bounded_slices(
                pc.binary_length(texts).to_numpy(), MAX_BATCH_TEXT_BYTES
            )
            yield pc.binary_join_element_wise(
                pa.concat_arrays(encoder.encode(texts[chunk]) for chunk in chunks),
                end_bytes,
                b"",
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream use of the ids.
    return docs.withColumn(
        "token_bytes",
        encode_batches.asNondeterministic()(make_valid_utf8(text_or_empty())),
    )


class TokenIdCache:
    """Encodes distinct texts and caches their ids until it reaches `REMEMBERED_BYTES`. Common words are cached early."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self.texts = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(self, distinct: pa.Array) -> pa.Array:
        indices = pc.index_in(self.texts, distinct)
        is_hit = indices.is_valid()
        hits = indices.filter(is_hit).to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        new_ids = self._encode(distinct.take(misses))
        ids = pa.concat_arrays([self._ids.filter(is_hit), new_ids]).take(
            np.concatenate([hits, misses]).argsort()
        )
        if self.texts.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self.texts = pa.concat_arrays([self.texts, distinct.take(misses)])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids


class BatchEncoder:
    """Produces the same ids as its tokenizer. With a plain byte-level one, each distinct word is encoded only once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.goes_by_word = _is_plain_byte_level(self.tokenizer)
        self.openings, self.rests = TokenIdCache(self._encode_letters), TokenIdCache(
            self._encode_whole
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the serialized token ids of each text. `texts` must not contain nulls."""
        if not self.goes_by_word:
            return self._encode_whole(texts)
        content, text_offsets = from_binary_array(texts)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[:-1] = content == ord(" ")
        space_indices = np.flatnonzero(is_boundary[:-1])
        is_boundary[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[
            content.take(space_indices + 1, mode="clip")
        ]
        # A text's trailing space does not start a word.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary_array(
            self._encode_words(words.dictionary.cast(pa.string())).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing their leading letters directly to the model since those need no pre-tokenization."""
        suffixes = pc.replace_substring_regex(
            words, r"^ ?\p{L}+", ""
        ).dictionary_encode()
        content, offsets = from_binary_array(words)
        boundaries = np.repeat(offsets, 2)[1:]
        boundaries[1::2] -= (
            pc.binary_length(suffixes.dictionary).take(suffixes.indices).to_numpy()
        )
        prefixes = to_binary_array(content, boundaries)[::2].dictionary_encode()
        prefix_ids = self.openings.ids_of(prefixes.dictionary.cast(pa.string()))
        suffix_ids = self.rests.ids_of(suffixes.dictionary)
        return pc.binary_join_element_wise(
            prefix_ids.take(prefixes.indices), suffix_ids.take(suffixes.indices), b""
        )

    def _encode_letters(self, prefixes: pa.Array) -> pa.Array:
        content, offsets = from_binary_array(prefixes)
        mapped_text = _BYTE_TO_UNICODE[content].tobytes().decode("utf-16-le")
        tokenize = self.tokenizer.model.tokenize
        return _serialize_ids(
            [
                [token.id for token in tokenize(mapped_text[a:b])]
                for a, b in pairwise(offsets.tolist())
            ]
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return _serialize_ids(
            [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer always splits at a word's leading space and at the end of a run of letters."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )


def _serialize_ids(ids: list[list[int]]) -> pa.Array:
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return to_binary_array(
        np.fromiter(chain.from_iterable(ids), ID_TYPE, offsets[-1]), offsets
    )
