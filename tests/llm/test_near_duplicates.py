"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

from sheaf.llm import near_duplicates
from sheaf.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id bigint, text string, set_key string, component string"


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"New{rng.random()}"
    return words


def test_same_as_all_pairs(spark):
    rng = random.Random(9)
    letters = [f"w{k}" for k in range(500)]
    passage = [rng.choice(letters) for _ in range(60)]
    texts = []
    for _ in range(12):  # chains of slightly changed copies, and texts that only share a passage
        words = [rng.choice(letters) for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            words = changed(rng, words, rng.choice([0, 1, 1, 2]))
            texts.append(words)
        texts.append(passage + [rng.choice(letters) for _ in range(rng.choice([5, 10, 17, 20, 25, 200]))])
    rows = [(i * 3 - 40, rng.choice([" ", "\n", "  "]).join(w)) for i, w in enumerate(texts)]
    rng.shuffle(rows)
    rows += [(9000, None), (9001, ""), (9002, " "), (9003, "one two"), (9004, "ONE two"), (9005, "two one"), (9006, "z " * 40_000)]
    got = near_duplicate_groups(spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_large_group_around_the_limit(spark):
    rng = random.Random(12)
    original = [f"w{i}" for i in range(130)]
    notice = [f"n{i}" for i in range(25)]
    # Copies with 0 to 6 changed words: five changes or more leave most of them below three quarters.
    texts = [original] + [changed(rng, original, rng.choice([0, 1, 3, 4, 4, 5, 5, 6])) for _ in range(260)]
    texts += [t[: rng.choice([90, 110, 125])] for t in texts[1:40]]             # cut short
    texts += [t + notice for t in texts[40:80]] + [notice + [f"x{i}-{k}" for k in range(9)] for i in range(20)]  # with a shared notice
    lacking = original[:50] + [f"y{k}" for k in range(5)] + original[55:]
    texts += [changed(rng, lacking, rng.choice([2, 3, 4])) for _ in range(30)]  # the same change, then others
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(5)).collect()
    expected = brute_force(rows)
    assert len({c for *_, c in expected}) > 30  # many copies stay outside the large group
    assert sorted(map(tuple, got)) == expected


def test_few_pairs_around_a_large_group(spark, monkeypatch):
    """Copies changed in different places are not all compared with each other."""
    rng = random.Random(5)
    original = [f"w{i}" for i in range(150)]
    texts = [original] + [changed(rng, original, rng.choice([1, 2, 3, 4])) for _ in range(700)]
    find_pairs, found = near_duplicates._outside_pairs, []

    def counted(*args):
        pairs = find_pairs(*args)
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_outside_pairs", counted)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert found[0] < 2 * len(texts)


def test_links_beside_rows_without_an_id(spark):
    rng = random.Random(6)
    rows = [(None, "a text without an id")]
    for i in range(0, 60, 2):
        words = [f"w{rng.random()}" for _ in range(80)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(changed(rng, words, 1)))]
    got = near_duplicate_groups(spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).coalesce(1)).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(i, i - i % 2) for i in range(60)]


def test_odd_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "", ""), (4, "a b c d e f", "", ""), (4, "g h", "", ""), (7, "A b c d e f", "", "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(4, 1, 4), (4, 2, 4), (7, 2, 4), (None, 2, None)]
