"""Sentence pieces against the library on whole texts, and the round trip through their ids."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from fareline.llm.chunk_ids import tokenizer_path
from fareline.llm.sentence_pieces import decode_pieces, encode_pieces

MODEL = "piece_bpe_32k.model"
TEXTS = [
    "two  spaces   three\t tab \n line\r\n", " ", "   ", "a", " a", "a ", "", None, "▁mark ▁ of▁words ▁▁", "<s> </s> <unk> <0x0A>",
    "no break　wide line", "日本語のテキスト 한국어 😀😀 é é", "\x00 zero", "same words same words, same words.", "x" * 20_000, "word " * 30_000,
]


def test_ids_and_round_trip(spark):
    some = random.Random(3)
    texts = TEXTS + ["".join(some.choices("ab .,▁é\n\t日", k=some.randint(1, 60))) for _ in range(600)]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, "again", 1)], "doc_id long, text string, ids int")
    library = SentencePieceProcessor(model_file=tokenizer_path(MODEL))
    want = sorted([(i, library.encode(t or "")) for i, t in enumerate(texts)] + [(0, library.encode("again"))])
    encoded = encode_pieces(table, tokenizer_path(MODEL), decode=True)
    rows = sorted(map(tuple, encoded.collect()))
    assert [r[:2] for r in rows] == want
    assert [r[2] for r in rows] == [library.decode(ids) for _, ids in want]
    assert sorted(map(tuple, decode_pieces(encoded, tokenizer_path(MODEL)).collect())) == sorted((r[0], r[2]) for r in rows)
    assert encode_pieces(table.limit(0), tokenizer_path(MODEL)).count() == 0


def test_decoding_nothing(spark):
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert {tuple(r) for r in decode_pieces(rows, tokenizer_path(MODEL)).collect()} == {(1, ""), (2, "")}


def test_missing_model(spark):
    table = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(Exception, match="(?i)not found|no such file"):
        encode_pieces(table, "/no/such.model").collect()
