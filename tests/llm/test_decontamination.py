"""Benchmark passages in documents against a plain Python search."""

import random
import re

import numpy as np

from sheaf.llm.decontamination import mark_passages, with_contamination
from sheaf.llm.fm_index import FmIndex


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, width):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        for k in range(max(1, len(item) - width + 1) if item else 0):
            window = item[k : k + width]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(2)
    for size, letters in ((1, 1), (50, 1), (400, 3), (3000, 40)):
        text = rng.integers(0, letters, size)
        phrases = np.full((60, 4), -1)
        for row in phrases:
            n = rng.integers(1, 5)
            row[4 - n :] = rng.integers(0, letters + 1, n)
        expected = {(i, k) for i, p in enumerate(phrases) for q in [p[p >= 0]] for k in range(size - len(q) + 1)
                    if (text[k : k + len(q)] == q).all()}
        which, at = FmIndex(text).find(phrases)
        assert sorted(zip(which.tolist(), at.tolist())) == sorted(expected)


def test_same_as_brute_force(spark):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choice(["a", "B", "b", "é", "x1"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, some(rng.choice([3, 4, 9, 12]))) for i in range(12)] + [(50, None), (51, " - "), (52, "")]
    docs = [(i, some(rng.choice([0, 2, 3, 4, 30, 90])), "x", 5) for i in range(90)]
    docs += [(100, None, None, None), (101, "", "", 1), (102, "zz " * 50_000 + items[3][1], "x", 2), (102, "again", "x", 2)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, hit_from string, n_words int").repartition(3)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted((i, *brute_force(t, items, 4)) for i, t, *_ in docs)
    for block in (10**6, 40):  # one pass, several passes
        got = with_contamination(mark_passages(table, bench, 4, block)).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == expected
    assert any(n for _, _, n, _ in expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    bench = spark.createDataFrame([], "item_id int, text string")
    assert with_contamination(mark_passages(docs, bench)).first().contaminated is False
    assert mark_passages(docs.limit(0), spark.createDataFrame([(1, "a")], bench.schema)).count() == 0
