"""Text operators against plain versions, on rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from contrail.llm import (
    components,
    decontamination,
    fingerprints,
    html_text,
    line_dedup,
    near_duplicates,
    quality,
    sentence_pieces,
    sharding,
    token_store,
    warc,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(rng, n):
    return " ".join(f"w{rng.randrange(400)}" + rng.choice(["", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base = [prose(rng, rng.choice([3, 40, 120])) for _ in range(40)]
    texts = [*base, None, "", "  \n ", "!!! ???", "one two", "é漢字 Ünïcode", "x" * 5000, base[1], base[1]]
    for t in base[:25]:
        words = t.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts.append("\n".join(["start of its own"] + [base[3]] * 3))
    return [(i * 3, t, "a", "b", "c", "d") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # extra columns with names that the operators use themselves
    return spark.createDataFrame([*rows, (None, "no id", "", "", "", "")], "doc_id long, text string, id string, band string, score string, slot string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_near_duplicates_are_the_linked_classes(docs, rows, none):
    bags = {}
    for i, t, *_ in rows:
        w = WORD.findall((t or "").lower())
        bags[i] = Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()
    low = {i: i for i in bags}
    text = {i: t or "" for i, t, *_ in rows}
    for _ in range(4):
        for a, b in itertools.combinations(bags, 2):
            both = sum((bags[a] & bags[b]).values())
            if text[a] == text[b] or both and both >= 0.8 * (bags[a].total() + bags[b].total() - both):
                low[a] = low[b] = min(low[a], low[b])
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: found[i] for i in low} == low
    assert None in found and len(found) == len(rows) + 1
    assert near_duplicates.near_duplicates(none).count() == 0


def test_crowds_of_edited_copies_lose_no_link(spark):
    # made-up copies of one text that is missing itself: most are just not similar enough to each other
    rng = np.random.default_rng(5)
    text, bags, made = [f"w{k}" for k in range(200)], {}, []
    for i in range(90):
        w = text[: 200 - int(rng.integers(0, 25))]
        for at in rng.integers(0, len(w), int(rng.integers(2, 6))):
            w[at] = f"e{i}x{at}"
        bags[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)}
        made.append((i, " ".join(w)))
    low, before = {i: i for i in bags}, None
    linked = [(a, b) for a, b in itertools.combinations(bags, 2) if len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b])]
    while low != before:
        before = dict(low)
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    assert 3 < len(set(low.values())) < 87
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == low


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    weights = rng.choice([0.5, 1.0, 2.0, 3.5], 300)
    given = np.concatenate([elements[:200], elements[100:]]), np.concatenate([weights[:200], weights[100:]])
    s = near_duplicates.dart_signatures(*given, np.repeat([0, 1], 200), 3, 4000)
    assert abs((s[0] == s[1]).mean() - weights[100:200].sum() / weights.sum()) < 0.04
    assert not s[2].any()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


def test_decontamination_finds_every_window(spark, docs, rows, none):
    items = [("q1", rows[2][1]), ("q2", "one two"), ("q3", None), ("q4", "..."), (None, rows[5][1]), ("q0", rows[2][1]), ("q5", "changed")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    strings = {}
    for name, t in items:
        w = WORD.findall((t or "").lower())
        for k in range(len(w) - min(13, len(w)) + 1 if w else 0):
            strings.setdefault(tuple(w[k : k + 13]), set()).add(name)
    expected = {}
    for i, t, *_ in rows:
        w, hit, names = WORD.findall((t or "").lower()), set(), set()
        for s, own in strings.items():
            for k in range(len(w) - len(s) + 1):
                if tuple(w[k : k + len(s)]) == s:
                    hit |= set(range(k, k + len(s)))
                    names |= own - {None}
        sha = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(names), sha, bool(hit) and 20 * len(hit) >= len(w))
    for limit in (10**6, 60):  # all at once, and in several blocks
        found = {r.doc_id: tuple(r)[1:6] for r in decontamination.contamination(docs, bench, block_chars=limit).collect()}
        assert {i: found[i] for i in expected} == expected
    assert not decontamination.contamination(docs, bench.limit(0)).where("contaminated").count()
    assert decontamination.contamination(none, bench).count() == 0


def test_repeated_passages_go_and_first_ones_stay(spark, docs, none):
    rng = random.Random(3)
    passage, own = prose(rng, 70), [prose(rng, 60) for _ in range(4)]
    given = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}"), (3, f"{passage}\n{own[3]}"), (4, None), (5, "short"), (6, "short"), (7, "")]
    df = spark.createDataFrame(given, "doc_id long, text string")
    found = dict(line_dedup.without_repeats(df).collect())
    assert found[1] == given[0][1] and found[2].strip() == own[2] and found[3].strip() == own[3]
    assert [found[i] for i in (4, 5, 6, 7)] == [None, "short", "short", ""]
    assert line_dedup.without_repeats(docs).columns == docs.columns and line_dedup.without_repeats(docs).count() == docs.count()
    assert line_dedup.without_repeats(none).count() == 0


def test_repeated_passages_go_from_the_middle_of_a_line(spark):
    rng = random.Random(4)
    words = lambda n: [f"{rng.randrange(10**6):x}" for _ in range(n)]
    given, left = [], {}
    for i in range(0, 120, 2):
        passage = words(50)
        if i % 4:
            passage[rng.randrange(50)] += "."
        before, after = words(1 + i % 37), words(i % 23)
        given += [(i, " ".join(words(i % 11) + passage + words(9))), (i + 1, " ".join(before + passage + after))]
        left[i + 1] = before, after
    signs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(200))
    given += [(200, signs), (201, "一二三四五" + signs)]
    found = dict(line_dedup.without_repeats(spark.createDataFrame(given, "doc_id long, text string")).collect())
    assert all(found[i] == t for i, t in given if i % 2 == 0)
    for i, (before, after) in left.items():
        rest = found[i].split()
        # up to twelve words at either end of a copy stay with the text around it
        assert rest[: len(before)] == before and rest[len(rest) - len(after) :] == after and len(rest) <= len(before + after) + 25
    assert found[201].startswith("一二三四五") and len(found[201]) < 35


def test_sharding_is_even_and_stable(docs, none):
    few, more = [f"s{i}" for i in range(10)], [f"s{i}" for i in range(11)]
    a, b = sharding.lookup_table(few, 1009), sharding.lookup_table(more, 1009)
    assert max(Counter(a).values()) - min(Counter(a).values()) <= 1
    assert sum(x != y for x, y in zip(a, b, strict=True)) < 1009 / 4
    placed = sharding.placed(docs, "doc_id", few, 1009)
    assert {few[a[r.slot]] == r.shard for r in placed.collect()} == {True} and placed.count() == docs.count()
    assert sharding.placed(none, "doc_id").count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(few, 1000)


def test_quality_on_held_out_rows(spark, docs):
    rng = random.Random(5)
    good = [(i, prose(rng, 80), 1) for i in range(0, 600, 2)]
    bad = [(i, " ".join([f"w{rng.randrange(9)}###"] * 60), 0) for i in range(1, 600, 2)]
    df = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    labels = df.select("doc_id", "quality").union(spark.createDataFrame([(1, None), (99999, 0)], "doc_id long, quality int"))
    found = quality.scored(df.drop("quality"), labels).join(df, "doc_id").where("held_out").collect()
    assert len(found) > 60 and all(r.predicted == r.quality for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert quality.scored(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()
    assert quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9]), np.ones(4)).tolist() == [0.1, 0.4, 0.4, 0.9]


def test_fingerprints_follow_the_text(docs, rows, none):
    found = {r.doc_id: r for r in fingerprints.fingerprints(docs.where("doc_id is not null")).collect()}
    texts = [t or "" for _, t, *_ in rows]
    by_text = {}
    for k, (i, *_) in enumerate(rows):
        t, n = texts[k], texts[(k + 1) % len(texts)]
        edited = t[: len(t) - len(t) // 2] + n[: len(t) // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        by_text.setdefault(t, set()).add(found[i].fingerprint)
    assert all(len(x) == 1 for x in by_text.values())
    assert np.mean([r.near_edited for r in found.values()]) > 2 * np.mean([r.near_next for r in found.values() if r.near_next < 1])
    assert fingerprints.fingerprints(none).count() == 0


def test_tokens_come_back_from_their_shards(spark, docs, rows, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(docs.where("doc_id is not null"), f"{tmp_path}/t", path)
    found = {r.doc_id: tuple(r)[1:] for r in token_store.token_digests(spark, f"{tmp_path}/t").collect()}
    start = 0
    for (i, *_), e in zip(rows, Tokenizer.from_file(path).encode_batch([t or "" for _, t, *_ in rows], add_special_tokens=False), strict=True):
        ids = np.array([*e.ids, 2], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_store.write_tokens(none, f"{tmp_path}/e", path)
    assert token_store.token_digests(spark, f"{tmp_path}/e").count() == 0


def test_grammar_compression_is_exact():
    rng = np.random.default_rng(2)
    for ids in (np.tile([1, 1, 1, 2, 3], 3000), rng.integers(0, 4, 20_000), np.zeros(5000, int), np.array([5])):
        last = rng.random(len(ids)) < 0.01
        last[-1] = True
        rules, lengths, sequence, ends = token_store.compress(ids, last)
        assert (token_store.expand(rules, sequence) == ids).all() and ends.sum() == last.sum()
        assert [len(token_store.expand(rules, np.array([65536 + k]))) for k in range(min(50, len(rules)))] == lengths[:50].tolist()


def test_pieces_equal_the_library(spark, docs, rows, none):
    path = sentence_pieces.model_file()
    model = sentence_pieces.Model(path)
    tokens = sentence_pieces.decoded(sentence_pieces.encoded(docs, path), path)
    found = {r.doc_id: r for r in tokens.collect()}
    for i, t, *_ in rows:
        assert found[i].ids == model.processor.encode(t or "") and found[i].text == (t or "")
    assert sentence_pieces.encoded(none, path).count() == 0
    rng = random.Random(4)
    for letters in ("ab", "aeinrst", "=-", "a漢1"):
        text = "".join(rng.choice(letters) for _ in range(300))
        assert model.scanned(text, chunk=37) == model.processor.encode("\n" + text)[model.lead :]


def test_archives_hold_every_page(spark, tmp_path):
    page = "<p>" + "long enough to be revisited " * 9
    given = [(3, "http://a/ b", page), (1, "u", page), (2, None, None), (5, "é", "tiny"), (6, "x", "tiny"), (9, "x\r\nInjected: 1", page)]
    pages = spark.createDataFrame([*given, *[(100 + i, "u", f"{i} {page}") for i in range(40)]], "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"{tmp_path}/w")
    found = {r.page_id: r for r in warc.read_archives(archives, f"{tmp_path}/w").collect()}
    assert len(found) == 46 and {i: found[i].refers_to for i in (1, 2, 3, 5, 6, 9)} == {1: None, 2: None, 3: 1, 5: None, 6: None, 9: 1}
    for i, _, html in given:
        raw = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert found[i].payload == (b"" if found[i].refers_to else raw)
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{tmp_path}/e"), f"{tmp_path}/e").count() == 0
    good = warc.record_bytes(1, "u", b"x", hashlib.sha256(b"x").hexdigest(), None, False, "2024-01-01T00:00:00Z")
    assert warc.parsed(good, "").payload == b"x"
    for wrong in (good[:-1], good.replace(b"WARC/1.1", b"WARC/9"), good.replace(b"\r\n\r\nx", b"\r\n\r\ny")):
        with pytest.raises(ValueError):
            warc.parsed(wrong, "")


def test_main_text_without_what_surrounds_it(spark):
    html = """<html><head><title>T</title></head><body><header><p>Site, name.</p></header><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies, as all do.</div><article><h1>Title</h1><p>One &amp; <b>two</b>,
    three.<p>Four<br>five</p><script>if (a < b) { "</p>" }</script><form>Sign up</form><aside>More</aside></article>
    <section id="comments"><p>A reader wrote a long comment, with commas, and stops. And more.</p></section><footer>End</footer>"""
    assert html_text.main_text(html) == "Title\nOne & two, three.\nFour five"
    assert [html_text.main_text(x) for x in ("", "plain", "<<a <b", "<script>x", "<p>" * 3000 + "x")] == ["", "plain", "<<a <b", "", "x"]
    pages = spark.createDataFrame([(1, "u", html), (2, None, None)], "page_id long, url string, html string")
    assert [r.n_chars for r in html_text.extracted(pages).orderBy("page_id").collect()] == [len("Title\nOne & two, three.\nFour five"), 0]


@pytest.mark.parametrize("n", [1, 10, 100])
def test_main_text_keeps_content_around_its_largest_part(n):
    said = "A paragraph of some length, with a comma, and a full stop."
    body = " ".join([said] * n)
    for page in (
        f"<div><p>{said}</p><div><p>{body}</p></div><p>{said}</p></div>",
        f"<div><p>{said}</p><blockquote><p>{said}</p><p>{body}</p></blockquote><p>{said}</p></div>",
        f"<main><p>{said}</p><article><p>{body}</p></article><p>{said}</p></main>",
    ):
        text = html_text.main_text(page).split("\n")
        assert text[0] == text[-1] == said and body in text, page[:90]


def test_only_documents_emptied_by_the_removal_of_passages_go(spark):
    passage = prose(random.Random(8), 80)
    df = spark.createDataFrame([(1, passage), (2, passage), (3, ""), (4, " \n"), (5, None)], "doc_id long, text string")
    found = dict(corpus_pipeline.new_passages(spark, df, "").collect())
    assert found == {1: passage, 3: "", 4: " \n", 5: None}


def test_pipeline_keeps_columns(spark, docs, tmp_path):
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, 90, 3)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", "a b c d e f g h i j k l m n")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, given, str(tmp_path)).columns == docs.columns
        assert corpus_pipeline.STAGES[-1][1](spark, given, str(tmp_path)).count() == given.count()
