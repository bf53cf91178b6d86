"""Token files and token counts against plain Python on the real vocabulary."""

import json

import numpy as np

from fareline.llm.chunk_ids import load_tokenizer, tokenizer_path
from fareline.llm.token_counts import count_tokens
from fareline.llm.token_files import read_token_files, write_token_files

TEXTS = [
    "Plain words, and MORE of them.", "<|endoftext|>", "<|EndOfText|>", "a<|ENDOFTEXT|>b <|startoftext|> <|StartOfText|>,", "<| endoftext |>", "<|endoftext|", "x <|EndOfText|> X",
    "cat cats catsx theo Thing things unbelievably", "ÉCOLE Σας ΣΑΣ don't I'LL 1234", "", None, "日本語 ok",
]


def test_special_marks_in_token_files(spark, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    write_token_files(table, path, 1, str(tmp_path / "files"), fold=True)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    tokenizer = load_tokenizer(path)
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


def test_counts_keep_word_ends(spark):
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = set(json.load(file)["model"]["vocab"])
    tokenizer = load_tokenizer(path)

    def greedy(word):
        count = 0
        while word:
            ends = [n for n in range(len(word), 0, -1) if word[:n] + "</w>" * (n == len(word)) in vocabulary]
            if not ends:
                return 1
            word, count = word[ends[0] :], count + 1
        return count

    texts = [*TEXTS, " ".join(piece.removesuffix("</w>") for piece in sorted(vocabulary)[::7] if piece.isascii())]
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    words = {i: [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(t or ""))] for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in rows} == {i: (len(w), sum(map(greedy, w))) for i, w in words.items()}
