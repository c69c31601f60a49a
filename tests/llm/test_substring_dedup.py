"""Repeated passages against a plain Python version."""

import random
import re

from sheaf.llm.substring_dedup import remove_repeated_passages

WIDTH = 4


def brute_force(rows, width):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k : k + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_same_as_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        n = rng.choice([0, 1, 3, 4, 5, 30, 200])
        rows.append((i * 7 - 50, "".join(rng.choice(["a", "b", "é", "longer-than-eight-letters", "c\x00d"])
                                         + rng.choice([" ", "  ", "\n", "\t", "\x0b"]) for _ in range(n))))
    rows += [(9001, None), (9002, ""), (9003, " \n "), (9004, "x " * 50_000), (9005, "x " * 40), (9006, "y" * 100_000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(df, WIDTH).collect()}
    assert got == brute_force(rows, WIDTH)


def test_intervals_are_maximal(spark):
    rows = [(1, "a b c d e f g h"), (2, "x a b c d e f y e f g h")]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string"), WIDTH)
    row = out.where("doc_id = 2").first()
    assert (row.removed_from, row.removed_to, row.kept_text) == ([1, 8], [7, 12], "x y")


def test_odd_rows(spark):
    schema = "bucket string, doc_id bigint, text string, owners int"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = "one two three four five"
    rows = [("b", None, text, 1), ("b", None, text, 1), (None, 3, text, 2), ("c", 3, text, None), ("c", 5, text, 3)]
    got = remove_repeated_passages(spark.createDataFrame(rows, schema), WIDTH).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 0), (3, 0), (3, 0), (5, 5)]
