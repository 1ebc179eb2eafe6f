"""Tests that the transducer produces the same token ids as SentencePiece and decodes them back to text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)
from tillcast.llm.queries import sentence_piece_ids
from tillcast.llm.sentence_pieces import PieceTransducer, encode_texts
from tillcast.llm.word_memo import WordTokenCache

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b  ",
    " " * 37 + "x",
    "a\tb\r\n\x00",
    "aaaaaaa ====---",
    "日本語 🙂 é e\u0301",
    "<s>a</s>",
]


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def transducer(model_path):
    return PieceTransducer(model_path)


def encode(transducer, texts, cache=None):
    cache = cache or WordTokenCache(transducer.encode_segments)
    return transducer.encode(pa.array(texts, pa.string()), cache).to_pylist()


def build_model_of_type(library, model_type):
    """Build a model of the given type from the reference vocabulary. Unigram models get synthetic scores."""
    model = ModelProto.FromString(library.serialized_model_proto())
    rng = random.Random(1)
    model.trainer_spec.model_type = model_type
    if model_type == TrainerSpec.UNIGRAM:
        for entry in model.pieces:
            # These multiples of 1/16 sum exactly, even in SentencePiece's single-precision arithmetic.
            entry.score = -rng.randrange(16, 256) / 16 * (entry.type == entry.NORMAL)
    return model


def build_compatibility_charsmap():
    spec = NormalizerSpec.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )
    return spec.precompiled_charsmap


def build_transducer_and_reference(model, model_dir):
    path = model_dir / "changed.model"
    path.write_bytes(model.SerializeToString())
    return PieceTransducer(str(path)), SentencePieceProcessor(model_file=str(path))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("aeinorst -=.\né▁"), max_size=4))
def test_encoding_matches_sentencepiece_for_arbitrary_text(transducer, library, texts):
    assert encode(transducer, texts) == [library.encode(text) for text in texts]


def test_unigram_model_selects_lowest_cost_segmentation(library, documents, tmp_path):
    transducer, reference = build_transducer_and_reference(
        build_model_of_type(library, TrainerSpec.UNIGRAM), tmp_path
    )
    texts = [*EDGE_CASE_TEXTS, *(documents[doc_id]["text"] for doc_id in range(30))]
    assert encode(transducer, texts) == reference.encode(texts) != library.encode(texts)


def test_applies_normalization_rules_and_removes_extra_whitespace(library, tmp_path):
    model = ModelProto.FromString(library.serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = build_compatibility_charsmap()
    model.normalizer_spec.remove_extra_whitespaces = True
    transducer, reference = build_transducer_and_reference(model, tmp_path)
    texts = [*EDGE_CASE_TEXTS, "ＡＢＣ ﬁne\u00a0 ½\u3000", "\x01", "ｶﾞ A\u030a"]
    assert encode(transducer, texts) == reference.encode(texts)


@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_merges_consecutive_unknown_characters_without_byte_fallback(
    library, tmp_path, model_type
):
    model = build_model_of_type(library, model_type)
    model.trainer_spec.byte_fallback = False
    del model.pieces[library.piece_to_id("<0x00>") : library.piece_to_id("<0xFF>") + 1]
    transducer, reference = build_transducer_and_reference(model, tmp_path)
    texts = [*EDGE_CASE_TEXTS, "𓀀𓀁", "𓀂", "", "a𓀀𓀁𓀂b 𓀀 𓀁", ""]
    assert encode(transducer, texts) == reference.encode(texts)
    assert encode(transducer, ["𓀀𓀁"])[0].count(reference.unk_id()) == 1
    assert encode(transducer, [""]) == [[]]


@pytest.mark.parametrize("model_type", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_user_defined_pieces_are_not_normalized_or_split(library, tmp_path, model_type):
    model = build_model_of_type(library, model_type)
    rng = random.Random(2)
    model.normalizer_spec.precompiled_charsmap = build_compatibility_charsmap()
    user_pieces = ["<turn>", "<turn>user", "ＡＢ", "\n\n", "▁<sep>"]
    for piece in user_pieces:
        model.pieces.add(piece=piece, type=ModelProto.SentencePiece.USER_DEFINED)
    transducer, reference = build_transducer_and_reference(model, tmp_path)
    parts = [
        *user_pieces,
        "<sep>",
        " ",
        "\n",
        "<",
        "turn",
        "user",
        "s",
        "Ａ",
        "Ｃ",
        "𓀀",
    ]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=8)) for _ in range(500))]
    assert encode(transducer, texts) == reference.encode(texts)
    text_with_markers = "a<turn>userＡＢ <sep>\n\nb"
    assert transducer.decode(
        pa.array(encode(transducer, [text_with_markers]))
    ).to_pylist() == [text_with_markers]


def test_rejects_word_level_model(library, tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        build_transducer_and_reference(
            build_model_of_type(library, TrainerSpec.WORD), tmp_path
        )


def test_full_cache_does_not_change_token_ids(transducer, library, documents):
    cache = WordTokenCache(transducer.encode_segments, max_bytes=20_000)
    for doc_id in range(20):
        assert encode(transducer, [documents[doc_id]["text"]], cache) == [
            library.encode(documents[doc_id]["text"])
        ]
