"""Ranked search, phrase mining and URL verdicts against plain versions, on rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from contrail.llm import phrases, ranked_search, url_filter

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
ODD = [None, "", " \t\n", "...!?", "É ÉTÉ é", "a\x00b a\x00b", "漢字 漢字, 漢字", "One one ONE one", "x" * 300_000, "end.", "start"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    common = [f"c{i}" for i in range(12)]
    texts = []
    for _ in range(150):
        w = [rng.choice(common) if rng.random() < 0.6 else f"r{int(rng.paretovariate(0.7))}" for _ in range(rng.choice([2, 30, 90]))]
        if rng.random() < 0.4:
            at = rng.randrange(len(w))
            w[at:at] = "New York stock exchange closed".split()
        texts.append("".join(x + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for x in w))
    texts += [*ODD, texts[0], texts[0]]
    return [(i * 7, t, (None, "en", "fr")[i % 3], "x", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # extra columns with names that the operators use themselves
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, n string").repartition(5)


def plain_search(rows, items, best):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {i: Counter(term.findall((t or "").translate(LOWER))) for i, t, *_ in rows}
    counts = {i: c for i, c in counts.items() if c}
    n, total, held = len(counts), sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    asked = defaultdict(set)
    for name, text in items:
        asked[name].update(term.findall((text or "").translate(LOWER)))
    out = []
    for name, terms in asked.items():
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scores += [(-s, i)] if s > 0 else []
        out += [(name, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:best])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [20, 200_000])
def test_ranked_search(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "TERMS_PER_BLOCK", block)
    items = [("a", rows[3][1]), ("b", "c1 c2 c3 stock"), ("b", "exchange r1"), ("none", "unheard"), ("null", None), (None, "漢字 é"), ("same", "c1"), ("é", "ÉTÉ")]
    found = ranked_search.ranked(ranked_search.index(docs), spark.createDataFrame(items, "item_id string, text string"), best=7)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_search(rows, items, 7)


def test_ranked_search_without_rows(spark, docs):
    items = spark.createDataFrame([(1, "c1")], "item_id long, text string")
    assert ranked_search.ranked(ranked_search.index(docs.limit(0)), items).count() == 0
    assert ranked_search.ranked(ranked_search.index(docs), items.limit(0)).count() == 0


def test_bounds_skip_segments_and_keep_every_match():
    rng = np.random.default_rng(2)
    pairs = np.array([[0, 1], [2, 3]])
    asked = ranked_search.Queries(np.arange(6), [np.arange(6)], pairs)
    lists = [np.sort(rng.choice(200, n, replace=False)) for n in (150, 150, 90, 80, 20, 5)]
    impacts = [rng.integers(1, 100 * (t + 1), len(x)) for t, x in enumerate(lists)]
    both = [np.intersect1d(lists[a], lists[b]) for a, b in pairs]
    exact = np.zeros((6, 200), np.int64)
    for t in range(6):
        exact[t, lists[t]] = impacts[t]
    joint = [exact[list(p)][:, b].sum(axis=0).max() for p, b in zip(pairs, both, strict=True)]
    columns = [range(200), range(6), [len(x) for x in lists], np.concatenate(lists), np.concatenate(impacts), range(2), [len(b) for b in both], np.concatenate(both), joint]
    segment = ranked_search.Segment(asked, [ranked_search.pa.array(list(map(int, c))) for c in columns])
    total = exact.sum(axis=0)
    for least in (1, 200, 600, 900, int(total.max()), int(total.max()) + 1):
        found, score = segment.best(np.array([0, 1]), np.array([4, 5]), least)
        assert found.tolist() == np.flatnonzero(total >= least).tolist() and score.tolist() == total[found].tolist()


def plain_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, 6):
                counts[lang].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i : i + m] for p, a in kept.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if f[p[i : i + m]] <= a}
        found = []
        for p in kept.keys() - inside:
            s, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-s, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, r, words[lang], -s) for i, (s, a, p, left, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [7, 1_000_000])
def test_phrases(docs, rows, monkeypatch, blocks):
    monkeypatch.setattr(phrases, "WORDS_PER_BLOCK", blocks)
    monkeypatch.setattr(phrases, "PHRASES_PER_TRIE", 10 * blocks)
    expected = plain_phrases(rows, 4, 40)
    assert any("new york stock exchange closed" == r[2] for r in expected)
    assert sorted(tuple(r) for r in phrases.collocations(docs, min_count=4, top=40).collect()) == expected


def test_one_trie_is_held_at_a_time(docs, monkeypatch):
    steps, make, store = [], phrases.trie, phrases.stored
    monkeypatch.setattr(phrases, "PHRASES_PER_TRIE", 10)
    monkeypatch.setattr(phrases, "trie", lambda given: steps.append(len(given)) or make(given))
    monkeypatch.setattr(phrases, "stored", lambda rows, label: steps.append(0) or store(rows, label))
    phrases.collocations(docs, min_count=4)
    tries = [i for i, n in enumerate(steps) if n]
    assert len(tries) > 3 and all(steps[i + 1] == 0 for i in tries)


def test_phrases_need_frequent_words(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs, min_count=10**6).count() == 0


def test_tries_hold_exactly_their_phrases():
    rng = np.random.default_rng(0)
    given = np.unique(rng.integers(1, [3, 40, 3000, 2**20, 2**29], (5000, 5)), axis=0)
    given[::3, 3:] = 0
    given = np.unique(given, axis=0)
    known = phrases.trie(given)
    row = np.append(np.column_stack([np.zeros(len(given), np.int64), given]).ravel(), rng.integers(0, 50, 5000)).astype(np.int32)
    wanted = {tuple(p[p > 0].tolist()): i for i, p in enumerate(given)}
    for n, (at, found) in enumerate(phrases.matches(known, row, 5), 1):
        runs = {i: wanted.get(tuple(row[i : i + n].tolist())) for i in range(len(row) - n + 1) if row[i : i + n].all()}
        assert dict(zip(at.tolist(), found.tolist(), strict=True)) == {i: p for i, p in runs.items() if p is not None}


def test_addresses_and_rules(spark):
    cases = {
        "http://Blog.Example.ORG/es/1?x#y": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/://b/": ("a.com", "/de/://b/", "com/de/", "block"),
        "http://a.com?/fr/": ("a.com", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "HTTP://É.com/FR/": ("É.com", "/FR/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # an extra column with a name that the operator uses itself
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate([*cases, None])], "page_id long, url string, good int, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages, url_filter.RULES).collect()}
    assert found == dict(enumerate([*cases.values(), cases[None]]))
    assert url_filter.judged(pages.limit(0), url_filter.RULES).count() == 0


def test_reputation_is_shared_by_domains(spark, monkeypatch):
    # made-up hosts: one domain is bad throughout, another has one bad host; each also has a host with hardly any judged page
    shares = {f"h{i}.bad.net": (40, 0.05) for i in range(8)} | {f"h{i}.fine.org": (40, 0.95) for i in range(8)} | {"spam.fine.org": (400, 0.02), "hot.fine.org": (3000, 0.9)}
    rows = [(f"http://{h}/{i}", int(i < n * s)) for h, (n, s) in shares.items() for i in range(n)]
    rows += [("http://new.bad.net/", None), ("http://new.fine.org/", None), ("http://one.fine.org/", 0)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, good int")
    whole = {r.host: r for r in url_filter.judged(pages).collect()}
    blocked = {h for h, r in whole.items() if r.verdict == "block"}
    assert blocked - {"new.bad.net"} == {"spam.fine.org", *(h for h in shares if h.endswith("bad.net"))}
    assert whole["new.bad.net"].good_share < 0.4 < whole["one.fine.org"].good_share <= whole["new.fine.org"].good_share
    assert abs(whole["hot.fine.org"].good_share - 0.9) < 0.01
    # the same result when hosts are sent to the pages or pages to the hosts
    monkeypatch.setattr(url_filter, "HOT_HOSTS", 2)
    again = url_filter.judged(pages).collect()
    assert len(again) == len(rows)
    assert {r.host: r.good_bound for r in again} == pytest.approx({h: r.good_bound for h, r in whole.items()})
