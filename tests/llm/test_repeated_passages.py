import random

from contrail.llm import line_dedup

WORDS = "and the of tion hand red year ko дом улица 你好世界 ä. Yes. no! x".split(" ")


def made_texts(seed: int, n: int) -> list[str]:
    """Made-up texts that share passages, lines and odd white space."""
    rng = random.Random(seed)
    some = lambda k: "".join(rng.choice(WORDS) + rng.choice(["", " ", " ", " ", "  ", "\n", " \r\n"]) for _ in range(k))
    shared = [some(rng.randint(5, 60)) for _ in range(6)]
    return ["".join(rng.choice([some(rng.randint(1, 30)), rng.choice(shared)]) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def whole_line(pieces: list[str], i: int) -> bool:
    starts = lambda x: "\n" in x[: len(x) - len(x.lstrip())]
    return (i == 0 or starts(pieces[i])) and (i == len(pieces) - 1 or starts(pieces[i + 1]))


def without_repeats(texts: list[list[str]]) -> list[str]:
    """The same removal, text by text."""
    seen, out = set(), []
    for pieces in texts:
        sizes = [max(len(p), 17 if whole_line(pieces, i) else 0) for i, p in enumerate(pieces)]
        covered = set()
        for i in range(len(pieces) - 2):
            end = i + 3
            while sum(sizes[i:end]) < 50 and end < len(pieces):
                end += 1
            if sum(sizes[i:end]) >= 50:
                key = tuple(p.strip(" \t\r\n") for p in pieces[i:end])
                covered |= set(range(i, end)) if key in seen else set()
                seen.add(key)
        out.append("".join(p for i, p in enumerate(pieces) if i not in covered))
    return out


def test_removal_equals_a_plain_version(spark, monkeypatch):
    texts = [*made_texts(5, 150), "", " \n ", "x" * 3000, "\n\n", "дом" * 500]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = [r.p for r in df.select("doc_id", line_dedup.lines(df["text"]).alias("p")).orderBy("doc_id").collect()]
    assert ["".join(p) for p in pieces] == texts
    expected = without_repeats(pieces)
    assert sum(a != b for a, b in zip(texts, expected, strict=True)) > 50
    for hot in (line_dedup.HOT, 1.0):
        monkeypatch.setattr(line_dedup, "HOT", hot)
        assert [r.text for r in line_dedup.without_repeats(df).orderBy("doc_id").collect()] == expected


def test_three_short_lines_are_a_passage(spark):
    given = [(1, "Before this.\nab\ncd\nef\nAfter this."), (2, "Other text.\nab\ncd\nef\nMore text."), (3, "Some text with ab cd ef in it.")]
    found = dict(line_dedup.without_repeats(spark.createDataFrame(given, "doc_id long, text string")).collect())
    assert found == {1: given[0][1], 2: "Other text.\nMore text.", 3: given[2][1]}
