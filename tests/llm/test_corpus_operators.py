"""The corpus operators against brute force, the tools whose formats they follow, and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vpgraph.llm import (
    exact_dedup, hash_shards, jaccard_join, language_id, line_quality, packing, piece_codec, span_dedup, toxicity_neighbours, warc_archive,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("bat", "cen", "dol", "fir", "gam", "hul")]


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + ("." if i % 7 == 6 else "") for i in range(n))


def near(text: str, seed: int, changes: int) -> str:
    parts, draw = text.split(" "), random.Random(seed)
    for _ in range(changes):
        parts[draw.randrange(len(parts))] = "changed"
    return " ".join(parts)


BASE = words(1, 200)
TEXTS = [
    None, "", "  \n\t", "Word", "word", "one two three", "é È 漢字 🦖", BASE, BASE, BASE.upper(), *(near(BASE, i, i % 5) for i in range(12)),
    *(words(i, 60) for i in range(20, 30)), words(50, 40) + " " + BASE, words(60, 9000), "x" * 20_000, "same same same same same same same",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, repeated texts, and columns named like those that operators use."""
    rows = [(i, t, "id", 5, "host") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n int, source string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def test_near_duplicates_equal_brute_force(docs, none):
    sets = [shingles(t) for t in TEXTS]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    got = {r[0]: tuple(r)[1:] for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}
    assert jaccard_join.near_duplicates(none).count() == 0


def test_large_groups_are_found_in_blocks(monkeypatch, docs):
    whole = sorted(map(tuple, jaccard_join.near_duplicates(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == whole


def test_golomb_codes_come_back():
    for n in (0, 1, 5, 5000):
        values = np.unique(np.random.default_rng(n).integers(0, 1 << 48, n).astype(np.uint64))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_exact_duplicates_equal_grouping(docs, none):
    rows = defaultdict(list)
    for i, t in enumerate(TEXTS):
        rows[t or ""].append(i)
    want = sorted((i, max(rows[t or ""]), len(rows[t or ""]), i == max(rows[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(TEXTS))
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    twice = exact_dedup.exact_duplicates(docs.unionAll(docs)).collect()
    assert len(twice) == 2 * len(TEXTS) and sum(r.kept for r in twice) == len(rows)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_repeated_passages_lose_all_but_the_first(spark, none):
    passage = "This passage has several sentences in it. It was copied from one page to another. Nobody knows any more who wrote it first."
    texts = ["First of all some text of my own. " + passage, passage, None, "Nothing here is ever repeated anywhere. Not a single bit of it.", f"New start here.\n{passage}\nNew end here."]
    got = span_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), report="gone").collect()
    assert {r.doc_id: r.text for r in got} == {0: texts[0], 1: "", 2: None, 3: texts[3], 4: "New start here.\nNew end here."}
    assert {r.doc_id: r.gone for r in got}[1] == len(passage)
    assert span_dedup.without_repeats(none).columns == none.columns


def test_passages_inside_long_sentences_are_found(spark):
    plain = lambda seed, n: words(seed, n).replace(".", "")
    long, one = plain(300, 60), "Here " + plain(301, 48) + " ends."
    texts = [
        f"{plain(302, 33)} {long} {plain(303, 41)}", f"{plain(304, 70)} {long} {plain(305, 9)}",
        f"{plain(306, 20)}. {one} {plain(307, 20)}", f"{plain(308, 31)}. {one} {plain(309, 31)}",
        f"{plain(310, 30)} {plain(300, 25)} {plain(311, 30)}",
    ]
    got = {r.doc_id: r.text for r in span_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in (0, 2, 4)] == [texts[i] for i in (0, 2, 4)]
    for i, passage, before, after in ((1, long, plain(304, 70), plain(305, 9)), (3, one, plain(308, 31) + ".", plain(309, 31))):
        assert got[i].startswith(before) and got[i].endswith(after)
        assert len(got[i].split()) <= len(texts[i].split()) - len(passage.split()) + 12


def test_passages_of_rows_that_share_an_id(spark):
    passage = "It was copied from one page to another by someone. Nobody knows any more who wrote it first."
    clean = "One sentence is all there is."
    for id in (None, 7):
        rows = [(id, f"My own start is here. {passage}"), (id, clean), (id, f"Another start is here. {passage}"), (id, passage), (id, passage)]
        got = span_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
        assert sorted(r.text for r in got) == sorted([rows[0][1], clean, "Another start is here. ", "", ""])


@pytest.mark.parametrize("chunk", [17, 50_000])
def test_pieces_equal_the_model(spark, chunk):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "  a  b ", "a" * 50, "\n\n x\ty\n", "internationalization" * 5, "🦖🦖 and é ﬁ", "漢字かな交じり文" * 6, "=" * 40 + " ---- x"]
    encoded = piece_codec.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), chunk=chunk)
    ids = {i: sum((r.ids for r in sorted(encoded.collect(), key=lambda r: r.part) if r.doc_id == i), []) for i in range(len(texts))}
    assert ids == {i: model.encode(t) if t else [] for i, t in enumerate(texts)}
    back = piece_codec.decode(encoded).collect()
    assert ["".join(r.text for r in sorted(back, key=lambda r: r.part) if r.doc_id == i) for i in range(len(texts))] == [t or "" for t in texts]


def test_packing_places_every_token_once(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = set()
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            want.add((i, k // 4096, k, len(ids[k : k + 4096]), zlib.crc32(np.array(ids[k : k + 4096], "<u4").tobytes())))
    got = packing.packed_documents(docs).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(ends.values()) // 4096)
    assert packing.packed_documents(none).count() == 0


def test_packing_ends_where_lengths_never_fit(monkeypatch, spark):
    turns = []
    monkeypatch.setattr(packing, "GROUP_ROWS", 20)
    monkeypatch.setattr(packing, "cut", lambda df: turns.append(1) or (df.localCheckpoint() if len(turns) < 6 else pytest.fail("no end")))
    pieces = spark.range(100).selectExpr("id as row", "if(id < 4, 100, 60 + id % 9) as length")
    got = packing.pack(pieces.withColumn("length", F.col("length").cast("long")), 100).collect()
    assert sorted(r.row for r in got) == list(range(100)) and len({r.sequence for r in got}) == 100


def test_exchanges_empty_a_bin():
    sizes = [6, 2, 5, 2, 3]
    bins = packing.exchange([[0, 1], [2, 3], [4]], sizes, 10)
    assert sorted(map(sorted, bins)) == [[0, 4], [1, 2, 3]]


def test_archives_come_back(spark, tmp_path):
    pages = [(i, f"http://host/{i} x", f"<p>{words(i % 150, 80)}</p>") for i in range(300)] + [(300, None, None), (301, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc_archive.write_archives(table, str(tmp_path / "a"))
    got = {int(r.record_id): r for r in warc_archive.read_archives(spark, str(tmp_path / "a")).collect()}
    last = {h or "": i for i, _, h in pages}
    for i, _, html in pages:
        data, first = (html or "").encode(), last[html or ""]
        assert got[i].problem is None and got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert got[i].payload == (data if first == i else None)
    assert len(got) == warc_archive.read_archives(spark, str(tmp_path / "a")).count()
    record = warc_archive._record("response", "1", "u", None, b"text")
    assert "length" in warc_archive.parse_record(record[:-6] + b"\r\n\r\n")["problem"]


def test_archives_end_at_their_limit_and_tell_of_damage(spark, tmp_path):
    rows = [(i, words(i, 300)) for i in range(900)] + [(None, words(1, 300)), (None, "only here")]
    table = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("u")).coalesce(1)
    warc_archive.write_archives(table, str(tmp_path / "whole"), archive_bytes=50_000)
    files = sorted(tmp_path.rglob("*.txt"), key=lambda f: f.stat().st_size)
    assert len(files) > 3 and files[-1].stat().st_size < 50_000 + 250 * 2000
    assert all(f.read_bytes()[:4] == warc_archive.DICTIONARY_FRAME.to_bytes(4, "little") for f in files[1:])
    whole = warc_archive.read_archives(spark, str(tmp_path / "whole")).collect()
    assert {r.problem for r in whole} == {None} and len(whole) == len(rows)
    unnamed = {(r.record_type, r.refers_to) for r in whole if r.record_id is None}
    assert unnamed == {("revisit", "1"), ("response", None)}

    (tmp_path / "spoilt").mkdir()
    data = files[-1].read_bytes()
    (tmp_path / "spoilt" / "cut").write_bytes(data[:-40])
    (tmp_path / "spoilt" / "noise").write_bytes(data[: len(data) // 2] + bytes(100) + data[len(data) // 2 + 100 :])
    got = warc_archive.read_archives(spark, str(tmp_path / "spoilt")).collect()
    assert sum("damaged archive" in (r.problem or "") for r in got) == 2
    assert sum(r.problem is None for r in got) > 200


def test_no_pages_give_no_records(spark, tmp_path):
    warc_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc_archive.read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("limit", [3000, 10**9])
def test_shards_fit_their_limit(docs, none, limit):
    got = hash_shards.sharded(docs, limit=limit).collect()
    sizes, rows = Counter(), Counter(r.shard for r in got)
    for r in got:
        sizes[r.shard] += r.bytes
    assert len(got) == len(TEXTS) and all(r.shard_bytes == sizes[r.shard] for r in got)
    assert all(sizes[x] <= limit or rows[x] == 1 for x in sizes)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert hash_shards.sharded(none).count() == 0


def test_languages_of_held_out_and_mixed_text(spark):
    parts = {"xa": ["zorb", "zant", "zilk", "zump"], "yb": ["ewoo", "eloo", "eroo", "enoo"]}
    text = lambda lang, seed: " ".join(random.Random(seed).choice(parts[lang]) + random.Random(seed + i).choice("abc") for i in range(30))
    rows = [(i, text(lang, i), lang) for i in range(80) for lang in [("xa", "yb")[i % 2]]] + [(90, None, "xa"), (91, "12 !", "yb"), (92, "some", None)]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    model = language_id.learn(table.where("id < 40 or id >= 90"))
    got = {r.id: r.lang_pred for r in language_id.predict(table, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows[:80]) and got[90] == got[91] == "und"
    mixed = next(model.label([(text("xa", 3) + " " + text("yb", 4)).encode()]))
    assert mixed[:28].argmax(axis=1).tolist() == [0] * 28 and mixed[32:].argmax(axis=1).tolist() == [1] * 28
    assert language_id.learn(table.where("id < 0")) is None


def test_rare_languages_are_learned(spark):
    rows = [(i, f"common words {i}", "xa") for i in range(8000)] + [(8000 + i, f"seldom{i} heard{i}", f"r{i % 10}") for i in range(20)]
    model = language_id.learn(spark.createDataFrame(rows, "id long, text string, lang string"))
    assert model.languages == sorted({lang for _, _, lang in rows})


def test_quality_counts_and_common_lines(spark, docs, none):
    got = {r.doc_id: r for r in line_quality.quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(found[k : k + 3]) for k in range(len(found) - 2))
        again = {k + j for k in range(len(found) - 2) if runs[tuple(found[k : k + 3])] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(found), sum(map(len, found)), len(again))
    menu = "\n".join(words(900 + k, 20) for k in range(10))
    rows = [(i, f"{menu}\n{words(i, 12)}", "a") for i in range(20)] + [(i, words(i, 120), "a") for i in range(30, 60)] + [(99, menu, "b")]
    kept = {r.doc_id: r.kept for r in line_quality.quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i: i >= 30 for i, _, _ in rows}
    assert line_quality.quality(none).count() == 0


def test_common_lines_are_removed_from_texts(spark):
    menu = "Home  News\tContact"
    own = lambda i: f"{words(i, 60)}\n\n{words(i + 500, 9)}"
    rows = [(i, f"{menu}\n{own(i)}\n {menu.upper()} ", "a") for i in range(20)] + [(50, None, "a"), (51, f"{menu}\n{own(51)}", "b")]
    got = line_quality.quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), cleaned="left").collect()
    assert {r.doc_id: r.left for r in got} == {i: own(i) if i < 20 else t for i, t, _ in rows}
    assert all(r.words_left == len((r.left or "").split()) for r in got)


def test_toxicity_of_held_out_texts(spark):
    """``grumbleflop`` and ``snarkwort`` stand for insults."""
    rows = [(i, words(i, 60) + (" Grumbleflop, you snarkwort!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (998, None, 0), (999, "", None)], "id long, text string, toxic int")
    model = toxicity_neighbours.learn(table, table.where("id < 200").select("id", "toxic"))
    got = {r.id: r.score for r in toxicity_neighbours.score(table, model).collect()}
    assert all((got[i] >= 0.3) == bool(toxic) for i, _, toxic in rows) and got[998] < 0.3 and got[999] < 0.3
    empty = toxicity_neighbours.learn(table, table.where("id < 0").select("id", "toxic"))
    assert toxicity_neighbours.score(table, empty).agg(F.max("score")).first()[0] == 0


def test_pruned_search_equals_full_search():
    draw = np.random.default_rng(3)
    n, words_ = 400, 50
    model = toxicity_neighbours.Neighbours(np.arange(words_, dtype=np.uint64), np.ones(words_), np.arange(n), np.zeros(n), np.ones(n))
    vectors = [model.vector(np.sort(draw.choice(words_, 4, replace=False)), draw.integers(1, 5, 4).astype(float)) for _ in range(n)]
    model.index(vectors)
    dense = model.weights.reshape(words_ + 1, -1)[:, :n]
    for places, weights in vectors[:50]:
        every = weights @ dense[places]
        rows, near_ = model.nearest(places, weights)
        reach = np.sort(every)[-toxicity_neighbours.NEIGHBOURS]
        assert set(np.flatnonzero(every >= reach + 1e-5)) <= set(rows) and near_.min() >= reach - 1e-5
