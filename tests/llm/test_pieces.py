import itertools
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import collect_and_check_passthrough, edge_case_rows
from wattledger.llm.pieces import (
    DEFAULT_MODEL,
    decode_tokens,
    encode_texts,
    load_piece_model,
)

FRAGMENTS = strategies.sampled_from(
    [" ", "  ", "\n", "the", "ing", "a", "=", "é", "梦", "<s>", "▁", "0", "..", "ст"]
)
TEXTS = strategies.lists(FRAGMENTS | strategies.text(max_size=4), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@settings(deadline=None)
@given(texts=strategies.lists(TEXTS, max_size=8))
def test_token_ids_match_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_random_piece_concatenations_and_score_ties_match_sentencepiece(model, library):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(259, 32_000), k=6)).replace(" ", "")
        for _ in range(3000)
    ]
    texts += [char * length + "x" for char in " =a" for length in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_long_unbroken_texts_match_sentencepiece_with_bounded_forward_steps(
    model, library, monkeypatch
):
    rng = random.Random(0)
    steps = []
    original_forward = type(model.lattice)._forward

    def spy_forward(lattice, chars, *state):
        steps.append(len(chars))
        return original_forward(lattice, chars, *state)

    monkeypatch.setattr(type(model.lattice), "_forward", spy_forward)
    texts = [
        "=" * 10**6,
        "".join(rng.choices("ACGT", k=10**6)),
        "abc" * 30_000,
        " " * 5001 + "x",
    ]
    texts += [
        "".join(char * rng.randrange(2000) for char in "=-*/_a=-"),
        *("e" * n for n in range(90, 400)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert sum(steps) < 20_000


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path):
    # Build a synthetic vocabulary with random scores.
    rng, proto = random.Random(0), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for length in range(1, 5):
        for chars in itertools.product("ab▁", repeat=length):
            if length == 1 or rng.random() < 0.5:
                proto.pieces.add(piece="".join(chars), score=-rng.uniform(1, 9))
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [
        "".join(rng.choices("aabb ", k=rng.randrange(max_length)))
        for max_length in [25] * 300 + [900] * 20
    ]

    encoded = (
        load_piece_model(tmp_path / "unigram.model").encode(pa.array(texts)).to_pylist()
    )
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    for actual, expected in zip(encoded, reference.encode(texts)):
        assert reference.decode(actual) == reference.decode(expected)
        assert sum(map(reference.get_score, actual)) == pytest.approx(
            sum(map(reference.get_score, expected)), abs=1e-4
        )


def test_edge_case_documents_round_trip(documents, model, library):
    input_rows = [*edge_case_rows(), (1, "a" * 3000)]
    rows = collect_and_check_passthrough(
        decode_tokens(encode_texts(documents(input_rows), model), model, "decoded")
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        assert (row["token_ids"], row["decoded"]) == (
            library.encode(row["text"] or ""),
            row["text"] or "",
        )


def test_decode_handles_null_control_and_invalid_token_ids(frame, model, library):
    hello_ids = library.encode("Hello")
    ids_df = frame(
        "place int, token_ids array<int>",
        enumerate([None, [1, *hello_ids, 2], [*hello_ids, None, 99_999], [3 + 0xC3]]),
    )
    assert [
        row.text for row in decode_tokens(ids_df, model).orderBy("place").collect()
    ] == ["", "Hello", "Hello ⁇  ⁇ ", "\ufffd"]


def test_empty_input_returns_no_rows(documents, model):
    assert (
        collect_and_check_passthrough(
            decode_tokens(encode_texts(documents([]), model), model)
        )
        == []
    )
