"""Spelling groups against every pair of words compared in plain Python."""

import random
from collections import Counter
from itertools import combinations

import pytest

from fareline.llm.spellings import group_spellings, pivots, rarest_pairs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def grouped(texts):
    """What the operator should give for words of five letters that occur three times."""
    words = Counter()
    for text in texts:
        run = ""
        for letter in (text or "") + " ":
            if letter.isascii() and letter.isalpha() or "À" <= letter <= "ÿ":
                run += letter.lower() if letter.isascii() else letter
            else:
                words[run] += 1
                run = ""
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(x, key=lambda y: (-words[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in form.items() if words[x] >= 2 * words[w]}
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Invented words over few letters, so that pairs of letters repeat, with misspelt ones and odd texts."""
    some = random.Random(4)
    words = ["".join(some.choices("abé", k=some.randint(4, 9))) for _ in range(250)]
    words += ["a" * n for n in range(4, 16)] + ["ab" * n for n in range(2, 8)] + ["separate", "seperate", "seprate", "Separate", "sèparate", "Éclair", "éclair"]
    texts = [" ".join(w for w in words for _ in range(some.choice((1, 2, 3, 3, 4, 7, 15, 40)))) for _ in range(2)]
    return [*texts, "separate-seperate_SEPARATE9seprate" * 3, "b" * 200_000 + " ", None, "", " 12 ", "x" * 5000]


def test_groups_equal_a_comparison_of_all_words(spark, texts):
    table = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = [tuple(r) for r in group_spellings(table).collect()]
    want = grouped(texts)
    assert len(rows) == len(want) > 150 and set(rows) == want
    assert sum(r[1] is not None for r in want) > 50 and any(r[1] != r[2] and r[1] for r in want)
    assert group_spellings(table.limit(0)).count() == 0
    with pytest.raises(ValueError, match="least_length"):
        group_spellings(table, least_length=3)


def test_pivots_are_the_cheapest_disjoint_pairs():
    some = random.Random(2)
    for _ in range(500):
        word = "".join(some.choices("abcd", k=some.randint(4, 12)))
        counts = {x + y: some.randint(1, 5) for x in "abcd" for y in "abcd"}
        pairs = rarest_pairs(word, counts)[:3]
        cost = {at: count for count, _, at in pairs}
        first, second = pivots(pairs)
        assert second - first >= 2
        assert cost[first] + cost[second] == min(cost[a] + cost[b] for a in cost for b in cost if b - a >= 2)
