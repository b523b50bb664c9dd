import random
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from stitchplan.llm.tokens.sentence_pieces import (
    SentencePieceModel,
    decode_ids,
    encode_with_round_trip_check,
    encode_texts,
)
from tests.llm.support import (
    make_edge_case_documents,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n.,aeinst01=é日本\U0001f9f5\U00013000▁",
    "   ",
    "the",
    "aaaa",
    "----",
    "ation",
]


def as_unigram(model: ModelProto) -> None:
    """Convert to unigram with random log probabilities, in 64ths so sums and ties are exact."""
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(200, 900) / 64 if piece.type == piece.NORMAL else 0


def without_byte_pieces(model: ModelProto) -> None:
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]


@cache
def both_models(change) -> tuple[SentencePieceModel, SentencePieceProcessor]:
    model = ModelProto.FromString(get_tokenizer_path(MODEL).read_bytes())
    if change:
        change(model)
    model_bytes = model.SerializeToString()
    return SentencePieceModel(model_bytes), SentencePieceProcessor(
        model_proto=model_bytes
    )


@pytest.mark.parametrize("change", [None, as_unigram, without_byte_pieces])
@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=9
    )
)
def test_encode_and_decode_match_reference_library(change, texts):
    model, reference = both_models(change)
    ids = model.encode(texts)
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids) == [
        reference.decode(row) if row else "" for row in ids.to_pylist()
    ]


def test_encodes_long_runs_without_split_points(monkeypatch):
    monkeypatch.setattr("stitchplan.llm.tokens.viterbi._CHARACTERS_AT_ONCE", 1000)
    model, reference = both_models(None)
    texts = [character * length for character in "a -" for length in (*range(40), 3001)]
    assert model.encode(texts).to_pylist() == reference.encode(texts)


def test_decodes_null_control_and_invalid_ids():
    model, reference = both_models(None)
    word_id = reference.piece_to_id("▁word")
    lead_byte_id = reference.piece_to_id("<0xE2>")
    ids = pa.array(
        [
            [word_id],
            None,
            [],
            [1, word_id, None, word_id, 2],
            [lead_byte_id, lead_byte_id],
            [-1],
            [10**6],
        ]
    )
    assert model.decode(ids[1:]) == ["", "", "word word", "\ufffd\ufffd", " ⁇ ", " ⁇ "]


def test_rejects_model_with_user_defined_pieces():
    model = ModelProto.FromString(get_tokenizer_path(MODEL).read_bytes())
    model.pieces[500].type = model.pieces[500].USER_DEFINED
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceModel(model.SerializeToString())


def test_edge_case_rows_round_trip(spark):
    rows, (_, reference) = make_edge_case_documents(), both_models(None)
    encoded_df = encode_texts(
        with_conflicting_columns(table(spark, rows)), get_tokenizer_path(MODEL)
    )
    actual = decode_ids(encoded_df, get_tokenizer_path(MODEL)).collect()
    assert Counter(
        (r.doc_id, r.text, *r.ids, r["dotted.name"]) for r in actual
    ) == Counter(
        (doc_id, text or "", *reference.encode(text or ""), "mine")
        for doc_id, text in rows
    )


def test_round_trip_fails_only_for_literal_whitespace_marker(spark):
    docs_df = table(spark, [*make_edge_case_documents(), (-1, "a\u2581b")])
    failed_df = encode_with_round_trip_check(docs_df, get_tokenizer_path(MODEL)).filter(
        "NOT round_trip"
    )
    assert [row.doc_id for row in failed_df.collect()] == [-1]
