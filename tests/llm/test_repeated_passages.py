"""Shared passages against a plain Python search for equal windows."""

import random

import pytest

from sheaf.llm.repeated_passages import find_repeated_passages

SCHEMA = "doc_id bigint, text string, start string, suffix string"


def brute_force(rows, passage):
    holders = {}
    words = {i: (t or "").split() for i, t in rows}
    for i, w in words.items():
        for k in range(len(w) - passage + 1):
            holders.setdefault(tuple(w[k : k + passage]), set()).add(i)
    out = {}
    for i, w in words.items():
        covered = sorted({x for k in range(len(w) - passage + 1) if len(holders[tuple(w[k : k + passage])]) > 1 for x in range(k, k + passage)})
        if covered:
            out[i] = covered
    return out


@pytest.mark.parametrize("gaps", [(1, 30), (0, 0, 1)])
def test_covers_the_same_words(spark, gaps):
    """All words are found, whether passages lie apart or touch."""
    rng = random.Random(11)
    some = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = [some(n) for n in (19, 20, 21, 45, 200)]
    rows = []
    for i in range(150):
        text = some(rng.choice([0, 5, 60]))
        for _ in range(rng.choice([0, 1, 1, 3])):
            text += rng.choice(shared) + some(rng.choice(gaps))
        rows.append((i * 11 - 300, " ".join(text)))
    rows += [(9000, None), (9001, ""), (9002, "a " * 30_000), (9003, "b " * 19)]
    found = find_repeated_passages(spark.createDataFrame([(*r, "", None) for r in rows], SCHEMA).repartition(4), 20, 6).collect()
    got = {}
    for r in found:
        assert r.end - r.start >= 20 and r.other_ids and r.doc_id not in r.other_ids
        got.setdefault(r.doc_id, []).extend(range(r.start, r.end))
    expected = brute_force(rows, 20)
    assert got.keys() == expected.keys() and all(set(x) <= set(expected[i]) for i, x in got.items())
    assert sum(map(len, got.values())) == sum(map(len, expected.values()))


def covered(spark, texts):
    rows = [(i, t, "", "") for i, t in enumerate(texts)]
    found = find_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4), 20, 6).collect()
    return {i: sorted({x for r in found if r.doc_id == i for x in range(r.start, r.end)}) for i in {r.doc_id for r in found}}


def test_passage_repeated_within_a_document(spark):
    """Every occurrence counts, not only the one that sorts next to the other document."""
    some = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = some("s", 30)
    texts = [" ".join(f"{some(f'a{k}x', 25)} {shared}" for k in range(5)), f"{some('b', 25)} {shared} {some('c', 25)}"]
    assert covered(spark, texts) == brute_force(list(enumerate(texts)), 20)


def test_passage_that_ends_in_common_text(spark):
    """Pairs share words of their own before a notice that all documents hold."""
    some = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{some(f'd{i}x', 9)} {some(f'p{i // 2}x', 12)} {some('notice', 15)} {some(f'e{i}x', 9)}" for i in range(400)]
    assert covered(spark, texts) == brute_force(list(enumerate(texts)), 20)


def test_odd_rows(spark):
    assert find_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(60)))
    rows = [(None, text, "", ""), (1, text, None, None), (1, text, "", "")]
    assert find_repeated_passages(spark.createDataFrame(rows, SCHEMA)).count() == 0
