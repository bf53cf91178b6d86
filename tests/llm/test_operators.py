"""Each operator on small rows that the tests build, against plain Python."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from fareline.llm import decontamination, repeated_text
from fareline.llm.chunk_ids import library_encoder, tokenizer_path
from fareline.llm.components import connected_components
from fareline.llm.decontamination import find_benchmark_items
from fareline.llm.languages import identify_languages, learn_languages
from fareline.llm.near_duplicates import near_duplicates
from fareline.llm.packing import pack_documents, piece_lengths
from fareline.llm.personal_data import find_personal_data, mask_personal_data
from fareline.llm.repeated_text import remove_repeats
from fareline.llm.token_counts import PieceCounter, count_tokens
from fareline.llm.token_files import decode_numbers, encode_numbers, read_token_files, write_token_files
from fareline.llm.url_rules import alias_links, judge_urls
from fareline.llm.vector_search import nearest_vectors

DOCUMENTS = "doc_id long, text string, spans int, row_id int"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(300)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared passages, odd white space and empty rows."""
    base, passage = prose(200), prose(14)
    near = base.split(" ")
    near[50], near[120] = "changed", "words"
    rows = [base, " ".join(near), base, prose(30) + " " + passage + "\n" + prose(9), prose(5) + passage, None, "", " \n\t", "one two", "ONE  two"]
    rows += ["É x  y's, 12!?\x1f z" * 3, "日本語 テキスト。" * 9, prose(3000), "a" * 5000, base.upper()]
    return [(i, x) for i, x in enumerate(rows)] + [(3, rows[3]), (None, base), (4, "another text with the same id")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, x, 7, 8) for i, x in texts], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (5, 5), (None, 1), (3, 1)] + [(100, i) for i in range(101, 160)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7, 5: 5} | {i: 100 for i in range(100, 160)}


def test_near_duplicates(texts, documents, empty):
    sets = []
    for _, text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = [i for i, _ in texts]
    least = {r: min((ids[k] for k in range(len(ids)) if root[k] == r and ids[k] is not None), default=None) for r in root}
    want = sorted(((i, len(s), least[r]) for i, s, r in zip(ids, sets, root, strict=True)), key=str)
    got = near_duplicates(documents, shingle_words=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == want
    assert near_duplicates(empty).count() == 0


def test_benchmark_items(spark, documents, empty):
    item = prose(30)
    words = item.split(" ")
    reworded = " ".join(w for i, w in enumerate(words) if i % 6)  # five sixths of the words
    rows = [(1, prose(90) + " " + item.upper() + ", " + prose(40)), (2, prose(50) + " " + reworded + " " + prose(70)), (3, prose(200)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows + [(i, prose(150)) for i in range(10, 60)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, bench).collect()} == {(1, 7), (2, 7)}
    assert find_benchmark_items(empty, bench).count() == 0
    assert find_benchmark_items(documents, bench.limit(0)).count() == 0


def test_short_benchmark_items(spark):
    some = random.Random(8)
    items = [" ".join(some.sample(WORDS, n)) for n in (5, 8, 16) for _ in range(30)]
    # Of the items with 16 words, every fourth word is missing.
    copies = [" ".join(w for i, w in enumerate(x.split(" ")) if k < 60 or i % 4) for k, x in enumerate(items)]
    rows = [(k, " ".join(some.choices(WORDS, k=70 + k)) + " " + x + " " + " ".join(some.choices(WORDS, k=90))) for k, x in enumerate(copies)]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    missed = set(range(90)) - {r.doc_id for r in found.collect() if r.doc_id == r.item_id}
    assert not missed


def test_packing(texts, documents, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    want = sorted([*ids, 0] for ids in library_encoder(path)([x or "" for _, x in texts]))
    rows = pack_documents(documents, path, longest=64).collect()
    rows.sort(key=lambda r: r.sequence_id)
    got = []
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0
        if r.start == 0:
            got.append([])
        assert len(got[-1]) == r.start
        got[-1] += ids
    assert sorted(got) == want and len({r.sequence_id for r in rows}) == len(rows)
    assert piece_lengths(151, 64) == [64, 64, 16, 4, 2, 1]
    assert pack_documents(empty, path).count() == 0


def test_numbers_survive_their_encoding():
    lists = [], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7], [], list(range(0, 70000, 13))
    for some in (*([x] for x in lists), lists, lists[::-1], []):
        counts = np.array([len(x) for x in some], np.int64)
        numbers = np.array([n for x in some for n in x], np.uint32)
        control, data = encode_numbers(numbers, counts)
        assert len(control) == len(data) == len(some)
        assert decode_numbers(control, data, counts).tolist() == numbers.tolist()
        for i, x in enumerate(some):
            assert decode_numbers(control[i : i + 1], data[i : i + 1], counts[i : i + 1]).tolist() == x


def test_token_files(spark, texts, documents, empty, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    encoded = library_encoder(path)([x or "" for _, x in texts])
    want = sorted(((-1 if i is None else i, [*ids, 1]) for (i, _), ids in zip(texts, encoded, strict=True)))
    write_token_files(documents, path, 1, str(tmp_path / "a"), fold=True)
    rows = sorted(read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    got = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    assert sorted(got) == want and [i for i, _ in got] == sorted(i for i, _ in got)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    write_token_files(empty, path, 1, str(tmp_path / "b"))
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_piece_counts(documents, empty):
    vocabulary = ["a", "b", "ab", "abc", "bcd", "cde", "abcdx", "e"]

    def greedy(word):
        count = 0
        while word:
            piece = max((v for v in vocabulary if word.startswith(v)), key=len, default=None)
            if piece is None:
                return 1
            word, count = word[len(piece) :], count + 1
        return count

    counter = PieceCounter(vocabulary)
    for _ in range(3000):
        word = "".join(RANDOM.choices("abcdex", k=RANDOM.randint(0, 9)))
        assert counter.count(word) == greedy(word), word
    path = tokenizer_path("word_bpe_49k.json")
    rows = {r.doc_id: r for r in count_tokens(documents, path).collect()}
    assert rows[5].n_tokens == rows[6].n_words == 0 and rows[8].n_words == 2
    assert count_tokens(empty, path).count() == 0


def test_urls(spark):
    link = '<link rel="canonical" href="https://a.com/bad/1">'
    rows = [
        (1, "https://a.com/bad/1", None), (2, "http://other.net/copy", link), (3, "http://ok.net/copy", link), (4, "http://x.A.com/bad?q", ""),
        (5, "http://new.net/", '<meta http-equiv="refresh" content="0; url=http://other.net/copy">'), (6, None, link), (7, "no scheme", None), (8, "http://aa.com/bad/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame([("a.com", "/", "allow"), ("a.com", "/bad", "block"), ("ok.net", "/", "allow")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, alias_links(pages).where("url not like '%ok.net%'")).collect()}
    assert got == {
        1: ("a.com", "/bad/1", "a.com/bad", "block"), 2: ("other.net", "/copy", None, "block"), 3: ("ok.net", "/copy", "ok.net/", "allow"),
        4: ("x.a.com", "/bad", "a.com/bad", "block"), 5: ("new.net", "/", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("aa.com", "/bad/", None, "allow"),
    }
    assert judge_urls(pages.limit(0), rules, alias_links(pages.limit(0))).count() == 0


def test_relative_aliases(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    page = "https://A.com/x/y/z?q=1#f"
    wanted = {
        "/en/1": "https://a.com/en/1", "//b.org/p": "https://b.org/p", "new?a=://": "https://a.com/x/y/new?a=://", "../up/./1": "https://a.com/x/up/1",
        "../../../..": "https://a.com/", "?p=2": "https://a.com/x/y/z?p=2", "#top": None, "mailto:me": None, "http://c.net/k": "http://c.net/k",
    }
    for html in canonical, refresh:
        pages = spark.createDataFrame([(page, html.format(x)) for x in wanted], "url string, html string")
        assert sorted(r.target for r in alias_links(pages).collect()) == sorted(x for x in wanted.values() if x)
    rows = [(1, "http://a.com/bad", None), (2, "http://a.com/copy/1", canonical.format("/bad")), (3, "http://a.com", refresh.format("copy/1")), (4, "none", canonical.format("/bad"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame([("a.com", "/bad", "block")], "host string, path string, verdict string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, rules, alias_links(pages)).collect()} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_personal_data(spark, documents, empty):
    # All addresses and numbers are made up for the test.
    rows = [
        ("é mail a.b@c.de_f@g.hi, 1.2.3.256 then 10.0.0.1.", ["email:7:15", "email:15:22", "ip:39:47"]),
        ("pay 4111 1111-11111111 or 4111111111111112", ["card:4:22"]),
        ("+1 (555) 010-0000x +12", ["phone:0:17"]),
        ("account GB82 WEST 1234 5698 7654 32, phone 555-010-0000; 555-010-0001", ["iban:8:35", "local_phone:43:55", "local_phone:57:69"]),
        ("x" * 50_000 + "1" * 50_000 + "." * 9, []), (None, []), ("", []),
        ("IBAN DE89370400440532013000 BIC COBADEFFXXX, DE89 3704 0044 0532 0130 00 12 euros", ["iban:5:27", "iban:45:72"]),
        ("NO93 8601 1117 947 GB82 WEST 1234 5698 7654 32 DE88370400440532013000", ["iban:0:18", "iban:19:46"]),
    ]
    docs = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {i: spans for i, (_, spans) in enumerate(rows)}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == "é mail <email><email>, 1.2.3.256 then <ip>." and masked[5] is None
    assert mask_personal_data(documents).columns == documents.columns and mask_personal_data(empty).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 8))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [1.0] * 7 + [None]), (1003, [float("nan")] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, 600, 20):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        away[query] = np.inf
        best = np.lexsort((np.arange(600), away))[:10].tolist()
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(abs(r.score - away[r.vec_id]) < 1e-12 for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == list(range(50, 60))
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_far_vectors_have_all_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 8))
    vectors[:12] = np.repeat(rng.standard_normal((4, 8)) * 1000, 3, axis=0) + rng.standard_normal((12, 8)) / 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id < 12")).collect()
    for query in range(12):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        away[query] = np.inf
        own = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert own == list(enumerate(np.argsort(away)[:10].tolist(), 1))


def test_scattered_vectors_among_groups_have_all_neighbours(spark):
    rng = np.random.default_rng(5)
    middles = rng.standard_normal((40, 16)) * 3
    vectors = np.concatenate([np.repeat(middles, 145, axis=0) + rng.standard_normal((5800, 16)) / 1000, rng.standard_normal((200, 16)) * 3]) + 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id >= 5800 or vec_id % 200 = 0")).collect()
    found = {query: [] for query in [*range(0, 5800, 200), *range(5800, 6000)]}
    for row in sorted(got, key=lambda r: r.rank):
        found[row.query_id].append(row.vec_id)
    for query, own in found.items():
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        away[query] = np.inf
        assert own == np.argsort(away)[:10].tolist()


def test_languages(spark, documents, empty):
    vowels = {"xx": "aeiou", "yy": "äëïöü"}
    rows = []
    for lang, letters in vowels.items():
        words = ["".join(RANDOM.choice("bcdfgklm") + RANDOM.choice(letters) for _ in range(RANDOM.randint(1, 3))) for _ in range(120)]
        rows += [(len(rows) + i, " ".join(RANDOM.choices(words, k=60)), lang) for i in range(80)]
    table = spark.createDataFrame([*rows, (999, "unlabelled", None), (998, None, "xx")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(table, learn_languages(table.where("doc_id % 3 <> 1"))).collect()}
    held_out = [(lang, found[i]) for i, _, lang in rows if i % 3 == 1]
    assert np.mean([lang == r.lang_pred and r.accepted for lang, r in held_out]) > 0.95
    assert found[998].lang_pred == "und" and not found[998].accepted
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(documents, {}).where("lang_pred <> 'und'").count() == 0
    assert identify_languages(empty, learn_languages(table.limit(0))).count() == 0


def test_languages_behind_a_common_header(spark):
    some, header, rows = random.Random(9), prose(100), []
    for lang, letters in {"xx": "aeiou", "yy": "äëïöü"}.items():
        words = ["".join(some.choice("bcdfgklm") + some.choice(letters) for _ in range(some.randint(1, 3))) for _ in range(120)]
        rows += [(len(rows) + i, header * (i < 60) + " " + " ".join(some.choices(words, k=400 if i < 60 else 60)), lang) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = learn_languages(table.where(f"text like '{header[:20]}%'"))
    plain = {i: lang for i, text, lang in rows if not text.startswith(header)}
    found = [r for r in identify_languages(table, languages).collect() if r.doc_id in plain]
    assert len(found) == 40 and all(r.accepted and r.lang_pred == plain[r.doc_id] for r in found)


def test_repeated_text(texts, documents, empty):
    length, first = 50, {}
    raw = [(i, (x or "").encode()) for i, x in texts]
    for i, text in raw:
        for s in range(len(text) - length + 1):
            if i is not None:
                first[text[s : s + length]] = min(i, first.get(text[s : s + length], i))
    want = []
    for i, text in raw:
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - length + 1):
            if i is not None and first[text[s : s + length]] < i:
                gone[s : s + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want.append((str(i), len(text), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(documents, length).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeats(empty, length).count() == 0


def test_common_line_is_spread(spark, monkeypatch):
    compare, most = repeated_text._repeats, repeated_text.GROUP_RUNS

    def watched(batches, length):
        def counted():
            sizes = Counter()
            for batch in batches:
                sizes.update(d for d, x in zip(batch["digit"].to_pylist(), batch["bytes"].to_pylist(), strict=True) if x)
                assert max(sizes.values(), default=0) <= most
                yield batch

        return compare(counted(), length)

    monkeypatch.setattr(repeated_text, "_repeats", watched)
    line, some = "a line that very many of the texts have", random.Random(6)
    rows = [(i, "".join(some.choices("abcdefgh", k=30)) + line + "".join(some.choices("xyz", k=12 if i % 2 else 30))) for i in range(most + 2000)]
    first, want = {}, {}
    for i, text in rows:
        gone = set()
        for s in range(len(text) - 49):
            if first.setdefault(text[s : s + 50], i) < i:
                gone.update(range(s, s + 50))
        want[i] = len(gone)
    assert 100 < sum(n > 0 for n in want.values())
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == want


def test_passages_end_with_their_text():
    rng = np.random.default_rng(1)
    before = np.array([0, 3, 3, 60, 61, 100])
    hashes = rng.integers(0, 1 << 60, 100).astype(np.uint64)
    directions = rng.standard_normal((decontamination.FEATURES, decontamination.DIRECTIONS)).astype(np.float32)
    for size, (starts, text, passages) in zip([4, 16, 32], decontamination._passages(hashes, before, directions, [4, 16, 32]), strict=True):
        for start, end, passage in zip(starts, before[text + 1], passages, strict=True):
            words = hashes[start : min(start + size, end)] % np.uint64(decontamination.FEATURES)
            assert np.allclose(passage, directions[words.astype(int)].sum(0), atol=1e-4)
