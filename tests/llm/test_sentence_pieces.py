"""Sentence pieces: ids, spans and decoded texts against the sentencepiece library."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from tests.conftest import data_dir
from tickwise.llm.sentence_pieces import PieceEncoder, decoded_text, default_model, encode_documents

ODD = ["", " ", "  ", "a", " a  b ", "\n\t x\n", "héllo 你好 ꙮ\U0001f642", "<s> </s> <unk> <0x41>", "▁x ▁ ▁",
       "\x01", " \x01 \x02 a", "ﬁ ½ ｶﾞ　x　 b", "é À̀ 각", "​ ﻿", "x" * 5000, "ab " * 3000]


def model(charsmap: bool, **flags) -> bytes:
    with open(default_model(), "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if charsmap:
        rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    for name, value in flags.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


@pytest.mark.parametrize("charsmap", [False, True])
@pytest.mark.parametrize("single_spaces", [False, True])
@pytest.mark.parametrize("dummy_prefix", [False, True])
def test_pieces_and_spans_equal_the_library(spark, charsmap, single_spaces, dummy_prefix):
    made = model(charsmap, remove_extra_whitespaces=single_spaces, add_dummy_prefix=dummy_prefix)
    encoder, library = PieceEncoder(made), SentencePieceProcessor(model_proto=made)
    texts = [r.text or "" for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    for text in ODD + texts:
        want = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(*(part.tolist() for part in encoder.encode(text)))) == want, text[:100]


def test_documents_round_trip(spark):
    rows = [(1, None, 0), (None, "x y", 0), (2, "", 0), (3, "twice", 0), (3, "twice", 0), *((10 + k, t, 0) for k, t in enumerate(ODD))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = encode_documents(docs)
    library = SentencePieceProcessor(model_file=default_model())
    found = encoded.select("doc_id", "ids", decoded_text(encoded.ids).alias("text")).collect()
    want = [(k, library.encode(t or ""), library.decode(library.encode(t or ""))) for k, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert encode_documents(docs.where("false")).count() == 0
