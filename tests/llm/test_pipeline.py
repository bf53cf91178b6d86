"""All stages of the corpus pipeline over planted documents."""

import random

import numpy as np

import corpus_pipeline
from fareline.llm.chunk_ids import load_tokenizer, tokenizer_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_what_it_should(spark, tmp_path):
    some = random.Random(3)
    vowels = {"xx": "aeiou", "yy": "äëïöü"}
    words = {k: ["".join(some.choice("bcdfgklm") + some.choice(v) for _ in range(some.randint(1, 3))) for _ in range(300)] for k, v in vowels.items()}
    texts = [(" ".join(some.choices(words[lang], k=80)), lang) for lang in vowels for _ in range(60)]
    item = " ".join(some.choices(words["xx"], k=20))
    copied = texts[5][0]
    # The address is made up for the test.
    planted = [(copied, "xx"), (copied + " " + words["xx"][0], "xx"), (texts[7][0] + " " + item, "xx"), (texts[70][0][:250] + " me@example.org " + texts[71][0][:250], "yy"), ("12 34 !!", None), (None, "xx")]
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in enumerate(texts + planted)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, words["xx"][1]), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    tokenizer = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    ids = {}
    for piece in packed:
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    found = {i: tokenizer.decode(x[:-1]) for i, x in ids.items()}
    private = 123
    assert set(found) == set(range(120)) | {private}
    assert found[private] == planted[3][0].replace("me@example.org", "<email>")
    assert all(found[i] == texts[i][0] for i in range(120))
