"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from fareline.llm.personal_data import find_personal_data, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def base_spans(text):
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if confirmed(kind, m[0])]


def masked(text, spans):
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += text[at:start], f"<{kind}>"
        at = max(at, end)
    return "".join(parts) + text[at:]


def test_spans_and_masks_equal_plain_python(spark):
    some = random.Random(7)
    tokens = ["a.b@c.de", "@", ".", "+", "1", "12", "255", "10.0.0.1", "4111 1111-1111 1111", "+1 (555) 010-0000", " ", " ", "é", "-", "(", ")", "x", "\n", "555-010-0000", "GB82 WEST 1234 5698 7654 32"]
    texts = ["".join(some.choices(tokens, k=some.randint(1, 40))) for _ in range(1500)]
    # Many spans in one text, and blocks of exactly 256 characters.
    texts += ["".join(some.choices(tokens, k=30_000)), "10.0.0.1 " * 2000, "x" * 256, "x" * 248 + "10.0.0.1", "x" * 256 + "10.0.0.1" + "y" * 248]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s)[:3] for s in r.spans] for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        base = base_spans(text)
        assert [s for s in found[i] if s[0] in PATTERNS] == base, text
        more = [s for s in found[i] if s[0] not in PATTERNS]
        assert not any(a[1] < b[2] and b[1] < a[2] for a in more[:50] for b in base), text
    assert sum(s[0] not in PATTERNS for spans in found.values() for s in spans) > 100
    assert {r.doc_id: r.text for r in mask_personal_data(docs).collect()} == {i: masked(text, found[i]) for i, text in enumerate(texts)}


def test_five_megabytes_of_numbers(spark):
    text = " ".join(f"{i % 256}.1.2.3 {7000 + i} call 555-010-0000 or" for i in range(140_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(docs).select(F.length("text").alias("n"), F.size("spans").alias("spans"))
    assert tuple(found.first()) == (len(text), 280_000) and len(text) > 5_000_000
    assert mask_personal_data(docs).select(F.regexp_count("text", F.lit("<ip>")).alias("n")).first().n == 140_000
