"""Vector codes, licence scans and collocations against plain versions on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from vpgraph.llm import collocations, licences, vector_codes


# ------------------------------------------------------------------ vector codes


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes with Python's integers; ``rows`` holds (id, vector, label)."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(Fraction(x) * scale) for x in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:entries]
    books = [[cut(whole[i], p) for i in first] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min(range(len(book)), key=lambda j: (far(v, book[j]), j))
    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [nearest(cut(v, p), book) for v in whole]
            for j in range(len(book)):
                mine = [cut(v, p) for v, n in zip(whole, near) if n == j]
                if mine:
                    book[j] = [sum(c) // len(mine) for c in zip(*mine)]
    out = []
    for r, v in zip(kept, whole):
        code = [nearest(cut(v, p), books[p]) for p in range(parts)]
        out.append((r[0], r[2], "".join(f"{c:02x}" for c in code), sum(far(cut(v, p), books[p][c]) for p, c in enumerate(code))))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return out, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("size", [1.0, 3e5, 2e9])
def test_codes_equal_plain_arithmetic(spark, size):
    draw = random.Random(3)
    rows = [(draw.randrange(60), [draw.uniform(-size, size) for _ in range(8)], draw.choice([None, 1, 2])) for _ in range(80)]
    rows += rows[:5] + [(900, None, 1), (901, [1.0, None] + [0.0] * 6, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] + [0.0] * 7, 2)]
    table = spark.createDataFrame(rows, "id long, vector array<double>, label int").repartition(3)
    books = vector_codes.fit(table, parts=4, entries=5, rounds=3)
    want, checksum = plain_codes(rows, 4, 5, 3, vector_codes.SCALE)
    assert vector_codes.digest(books) == checksum
    got = [tuple(r) for r in vector_codes.encode(table, books).select("id", "label", "code", "error").collect()]
    fits = [(i, x, c, e if e < 1 << 63 else None) for i, x, c, e in want]
    assert sorted(got, key=str) == sorted(fits, key=str)


def test_products_of_large_integers_are_exact():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-(1 << 29), 1 << 29, (20, 7)), draw.integers(-(1 << 29), 1 << 29, (7, 5))
    assert (vector_codes.exact_products(a, b).astype(object) == a.astype(object) @ b.astype(object)).all()


def test_label_errors_of_common_rare_and_missing_labels(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "HOT_LABELS", 3)
    labels = [None] * 10 + [1] * 10 + [2, 2, 3]
    codes = spark.createDataFrame([(i, x, "00", i) for i, x in enumerate(labels)], "id long, label int, code string, error long")
    got = {r["id"]: r["label_error"] for r in vector_codes.with_label_errors(codes).collect()}
    assert got == {i: sum(j for j, y in enumerate(labels) if x == y) for i, x in enumerate(labels)}


def test_no_vectors_give_no_codebook(spark):
    assert vector_codes.fit(spark.createDataFrame([(1, None, None)], "id long, vector array<float>, label int")) is None


# ------------------------------------------------------------------ licences


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places = [(i, label) for phrase, label in licences.NOTICES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None), ",".join(sorted({x for _, x in places}))


def test_notices_equal_a_plain_search(spark):
    draw = random.Random(5)
    bits = ["GNU", "General", "public", "LICENSE", "apache", "Apache License", "cc", "by", "MIT", "license", "é", "x1", "mit-license", "cc_by"]
    texts = ["".join(draw.choice(bits) + draw.choice([" ", ", ", "\n", "-", "\x00", " "]) for _ in range(draw.randrange(40))) for _ in range(150)]
    texts += [None, "", "mit license " * 5000, "MITlicense", "mit license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: tuple(r)[1:6] for r in licences.licences(rows).collect()}
    assert got == {i: plain_places(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize(
    "expression, order",
    [
        ("a or b and c", "a b c and or"),
        ("(a or b) and c", "a b or c and"),
        ("a with x or b", "a x with b or"),
        ("a b", None), ("(a", None), ("a)", None), ("or a", None), ("", None), ("a and", None), ("()", None),
    ],
)
def test_postfix(expression, order):
    got = licences.postfix(licences._TOKEN.findall(expression))
    assert got == (order.split() if order else None)


def test_expressions_take_the_freest_of_a_choice_and_the_strictest_of_all():
    assert licences.evaluate("MIT OR GPL-2.0-only") == ({"mit", "gpl"}, 1.0)
    assert licences.evaluate("MIT AND GPL-2.0-only").freedom == licences.FREEDOM["gpl"]
    assert licences.evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == ({"gpl"}, pytest.approx(0.7))


def test_tags_and_further_notices_add_labels():
    found = licences.scan(b"/* SPDX-License-Identifier: (Apache-2.0 OR MIT) */\nAll rights reserved.\nSPDX-License-Identifier: LGPL-2.1+ -->\n")
    assert (found.base_labels, found.labels, found.score) == ("", "all-rights-reserved,apache,lgpl,mit", 0.0)
    assert licences.scan(b"Under CC BY-NC 4.0")[2:] == (1, 1, "cc-by", "cc-by,cc-by-nc", licences.FREEDOM["cc-by-nc"])


# ------------------------------------------------------------------ collocations


def plain_collocations(rows, least, longest, ranks):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    wanted = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[1:][i : i + k]) for p, n in wanted.items() for k in range(2, len(p) - 1) for i in range(len(p) - k) if n >= wanted[(p[0], *p[1:][i : i + k])]}
    found = []
    for p, a in wanted.items():
        if p in inner:
            continue
        lang, n = p[0], totals[p[0]]
        score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[(lang, *p[k:])]), k, counts[p[:k]], counts[(lang, *p[k:])]) for k in range(2, len(p)))
        found.append((lang, -score, -a, " ".join(p[1:]).encode(), l, r, n))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= ranks:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, n, -score))
    return out


def texts_with_phrases(seed, n):
    draw = random.Random(seed)
    words = ["a", "b", "C", "d", "é", "f'g", "#", "hh", "i j"] + [f"w{i}" for i in range(60)]
    make = lambda: "".join(draw.choice(words[: draw.choice([4, 9, 69])]) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(draw.randrange(60)))
    rows = [(make(), draw.choice(["en", "en", "de", None])) for _ in range(n)]
    return rows + rows[:20] + [(None, "en"), ("", None), ("...", "de"), ("a b " * 3000, "en"), ("Once upon a time. " * 40, "en")]


def test_collocations_equal_a_plain_count(spark):
    rows = texts_with_phrases(1, 400)
    table = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    for ranks in (2000, 25):
        got = [tuple(r) for r in collocations.collocations(table, least=12, ranks=ranks).collect()]
        assert sorted(got) == plain_collocations(rows, 12, 5, ranks)


def test_no_frequent_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([("a b", "en")], "text string, lang string")).count() == 0


def test_trie_bursts_and_leaves_in_sorted_runs():
    draw = random.Random(2)
    trie, want, runs = collocations.PhraseTrie(burst=8), Counter(), []
    for _ in range(4000):
        phrase = b"".join(min(draw.randrange(12), draw.randrange(12)).to_bytes(8, "big") for _ in range(3))
        trie.add(phrase, 2)
        want[phrase] += 2
        if len(trie) > 500:
            runs.append(list(trie.take(200)))
            assert len(trie) <= 200
    runs.append(list(trie.take(0)))
    assert len(trie) == 0 and all(run == sorted(run) for run in runs)
    got = Counter()
    for run in runs:
        got.update(dict(run))
    assert got == want


def test_registered_functions_read_the_whole_tables(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert licences.document_licences(spark, small_dir).count() == n
    codes = vector_codes.embedding_codes(spark, small_dir)
    assert codes.where(F.length("code") == 2 * vector_codes.PARTS).count() == codes.count() > 0
