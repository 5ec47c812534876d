"""Ids, decoded texts and byte spans against the SentencePiece library itself."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from bagwatch.llm.piece_tokens import PieceEncoder, encode_texts, read_character_map

# Texts made up for these tests, odd spacing and rare characters on purpose.
TEXTS = [
    "", " ", "   a  b ", "▁", "a▁b ▁ c", "\x00\n\t", "日本語 の ﬁ x", "🙂🙂 a🙂", "<s></s><unk> <0x0A>", "　ａ　①² é é ",
    "a" * 5000, "x" * 1001 + "日" * 1200 + "▁ " * 600, "word " * 3000, "日本の語éxx🙂🙂" * 3000,
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_rules(model: bytes, rules: str, squeeze: bool) -> bytes:
    """The same vocabulary behind the library's own character map ``rules``."""
    spec = SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    definition = sentencepiece_model_pb2.ModelProto.FromString(model)
    definition.normalizer_spec.ParseFromString(spec.serialized_normalizer_spec())
    return definition.SerializeToString()


@pytest.mark.parametrize("rules,squeeze", [("identity", False), ("nfkc", False), ("nmt_nfkc_cf", True)])
def test_ids_and_spans_equal_the_library(model, rules, squeeze):
    model = with_rules(model, rules, squeeze)
    encoder, library = PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    *found, sizes = encoder.encode(TEXTS)
    for text, end, size in zip(TEXTS, np.cumsum(sizes), sizes):
        ids, starts, ends = (part[end - size : end] for part in found)
        assert ids.tolist() == library.encode(text, add_eos=True)
        raw = text.encode()
        assert starts[-1] == ends[-1]
        for i, piece in enumerate(library.encode(text, out_type="proto").pieces):
            if not encoder.is_byte[piece.id]:
                assert (starts[i], ends[i]) == (piece.begin, piece.end), (text, piece)
        if rules == "identity":
            assert b"".join(raw[a:b] for a, b in zip(starts, ends)) == raw


def test_character_map_is_read_whole(model):
    definition = sentencepiece_model_pb2.ModelProto.FromString(with_rules(model, "nfkc", False))
    entries = read_character_map(definition.normalizer_spec.precompiled_charsmap)
    assert entries["ﬁ"] == "fi" and entries["①"] == "1" and entries["é"] == "é" and len(entries) > 5000


def test_table(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = [None, *TEXTS, TEXTS[2]]
    rows = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)], "doc_id long, text string, `a b` string, ids int")
    found = {r.doc_id: r for r in encode_texts(rows).collect()}
    assert len(found) == len(texts) and encode_texts(rows.limit(0)).count() == 0
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert found[i].ids == ids and found[i].decoded == library.decode(ids) and found[i]["a b"] == "kept"
