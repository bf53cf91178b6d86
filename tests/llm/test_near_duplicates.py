"""Near duplicates where shared buckets or families are large."""

import random

import numpy as np

from fareline.llm import near_duplicates as module
from fareline.llm.near_duplicates import near_duplicates


def test_bucket_of_unlike_texts_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_DOCS", 16)
    some = np.random.default_rng(3)
    bits = some.integers(-(2**63), 2**63 - 1, (60, 7))
    # Every signature has a partner that differs in a few places; all share one bucket.
    partner = bits ^ (some.integers(0, 2**63 - 1, bits.shape) & 0x0101010101010101)
    rows = [(k, [5], x.tolist()) for k, x in enumerate(np.concatenate([bits, partner]), 1)]
    nodes = spark.createDataFrame(rows, "set_id long, bands array<long>, bits array<long>")
    family = dict(map(tuple, module._families(nodes).collect()))
    assert family == {k: (k - 1) % 60 + 1 for k in range(1, 121)}


def test_family_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_DOCS", 10)
    some = random.Random(4)
    template = [f"w{k}" for k in range(150)]
    texts = []
    for k in range(90):
        words = list(template)
        for place in some.sample(range(150), k % 12):
            words[place] = f"x{some.random()}"
        texts.append(" ".join(words))
    sets = [{tuple(x.split(" ")[i : i + 4]) for i in range(147)} for x in texts]
    root = list(range(90))
    for _ in range(90):
        for i in range(90):
            root[i] = min(root[j] for j in range(90) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
        if all(root[root[i]] == root[i] for i in range(90)):
            break
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(documents, shingle_words=4).collect()}
    assert len(set(root)) > 3 and got == dict(enumerate(root))


def test_rows_with_one_id_and_different_texts(spark):
    some = random.Random(6)
    a, b = (" ".join(f"v{some.random()}" for _ in range(40)) for _ in range(2))
    rows = [(1, a), (1, b), (2, a + " end"), (3, b + " end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1)]
