import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    collect_and_check_passthrough,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wattledger.llm import tokenizing
from wattledger.llm.queries import pack_documents
from wattledger.llm.sequences import (
    Piece,
    pack_sequences,
    pack_stream,
    explode_sequence_pieces,
)
from wattledger.llm.tokenizing import DEFAULT_TOKENIZER, BatchEncoder, tokenize_texts

TOKENIZED_SCHEMA = "doc_id long, token_bytes binary"


def as_bytes(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def library_encoder(name: str):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library_ids():
    return library_encoder(DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def encoder() -> BatchEncoder:
    return BatchEncoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text()
    )


FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\xa0\u2003\u3000aé1.'’字😀\u0301",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder.goes_by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        as_bytes(library_ids(text)) for text in texts
    ]


def test_encoding_matches_reference_tokenizer_for_all_unicode_letters(
    encoder, library_ids
):
    text = "".join(
        f" a{chr(code_point)}'s"
        for code_point in range(0x110000)
        if chr(code_point).isalpha()
    )
    assert encoder.encode(pa.array([text]))[0].as_py() == as_bytes(library_ids(text))


def test_word_cache_preserves_token_ids_and_respects_size_limit(
    library_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1000)
    encoder = BatchEncoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text()
    )
    cache_sizes = []
    for seed in (0, 1, 0, 2):
        random_text = "".join(random.Random(seed).choices("abcé  ", k=3000))
        texts = [random_text, "", f"{generate_text(seed, 300)} ", " "]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            as_bytes(library_ids(text)) for text in texts
        ]
        cache_sizes.append(len(encoder.openings.texts))
    assert min(cache_sizes) == max(cache_sizes) > 100


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_texts_are_fully_tokenized_and_end_with_eos(documents, name):
    rows = collect_and_check_passthrough(
        tokenize_texts(
            documents(edge_case_rows()),
            end_id=7,
            path=Path(os.environ["TOKENIZER_DIR"], name),
        )
    )
    reference_encode = library_encoder(name)
    assert len(rows) == len(edge_case_rows())
    assert all(
        row["token_bytes"] == as_bytes([*reference_encode(row["text"]), 7])
        for row in rows
    )


@given(st.lists(st.integers(1, 12), max_size=60))
def test_pack_stream_matches_sum_of_squares_bin_packing(lengths):
    levels = []
    for length in lengths:
        candidates = [
            (level, [*levels[:i], level + length, *levels[i + 1 :]])
            for i, level in enumerate([*levels, 0])
        ]
        _, _, levels = min(
            (
                sum(
                    count**2
                    for level, count in Counter(new_levels).items()
                    if level < 12
                ),
                -old_level,
                new_levels,
            )
            for old_level, new_levels in candidates
            if max(new_levels) <= 12
        )
    pieces = [
        Piece(doc_id, 0, length, as_bytes([doc_id] * length))
        for doc_id, length in enumerate(lengths)
    ]
    without_top_up, with_top_up = (
        sorted(
            sum(piece.length for piece in sequence)
            for sequence in pack_stream(pieces, 12, top_up)
        )
        for top_up in (False, True)
    )
    assert without_top_up == sorted(levels)
    assert sum(with_top_up) == sum(lengths) and set(with_top_up[1:]) <= {12}


@pytest.mark.parametrize("top_up", [False, True])
def test_packs_every_token_once_regardless_of_partitioning(frame, top_up):
    rng = random.Random(0)
    tokens_by_doc = {
        doc_id: rng.choices(range(1, 2**32), k=rng.choice([1, 3, 9, 20, 32, 33, 41]))
        for doc_id in range(300)
    }
    tokens_by_doc |= {None: [5] * 7, 999: list(range(1, 4000))}
    docs_df = frame(
        TOKENIZED_SCHEMA,
        [
            *(
                (doc_id, as_bytes(token_ids))
                for doc_id, token_ids in tokens_by_doc.items()
            ),
            (1000, None),
            (1001, b""),
        ],
    )
    sequences_df, repartitioned_sequences_df = (
        pack_sequences(
            with_conflicting_columns(input_df), 32, top_up=top_up, pieces_per_stream=200
        )
        for input_df in (docs_df, docs_df.orderBy("token_bytes").repartition(5))
    )
    assert collect_sorted_rows(sequences_df) == collect_sorted_rows(
        repartitioned_sequences_df
    )

    rows = sequences_df.collect()
    for row in rows:
        offsets = np.cumsum([0, *(piece.length for piece in row.pieces)]).tolist()
        assert offsets == [*(piece.offset for piece in row.pieces), row.n_tokens]
        padding = 0 if row.n_tokens in (1, 2, 4, 8, 16) else 32 - row.n_tokens
        assert row.token_bytes[4 * row.n_tokens :] == as_bytes([0] * padding)
    assert len({row.sequence_id for row in rows}) == len(rows)

    restored = defaultdict(bytes)
    for piece in explode_sequence_pieces(sequences_df).orderBy("start").collect():
        assert (piece.start * 4, piece.doc_tokens) == (
            len(restored[piece.doc_id]),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert top_up or piece.start % 32 == 0
        restored[piece.doc_id] += piece.token_bytes
    assert restored == {
        doc_id: as_bytes(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert not top_up or sum(row.n_tokens < 32 for row in rows) <= 3


def test_duplicate_rows_are_all_packed_and_distributed_across_streams(frame):
    sequences_df = pack_sequences(
        frame(TOKENIZED_SCHEMA, [(1, as_bytes([4, 5]))] * 400), 8, pieces_per_stream=100
    )
    assert explode_sequence_pieces(sequences_df).count() == 400
    assert sequences_df.selectExpr("sequence_id % 4").distinct().count() == 4


def test_empty_input_returns_no_rows(documents):
    assert pack_sequences(tokenize_texts(documents([]), end_id=0), 8).collect() == []


def test_packed_sample_matches_reference_tokenizer_and_uses_fewest_sequences(
    spark, samples, library_ids
):
    folder = samples / "sf0.001"
    docs = pq.read_table(folder / "documents.parquet").to_pylist()
    tokens_by_doc = {row["doc_id"]: [*library_ids(row["text"]), 0] for row in docs}
    pieces = pack_documents(spark, str(folder)).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(
            as_bytes(tokens_by_doc[row.doc_id][row.start : row.start + row.length])
        )
        for row in pieces
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) == -(-total_tokens // 1024)
