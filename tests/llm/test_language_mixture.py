"""Languages of made-up texts, with held-out documents, mixtures and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from sheaf.llm.language_mixture import identify_languages, mixtures

SCHEMA = "doc_id bigint, text string, lang string, chunk string, label string"

#: Made-up languages: each builds its words from its own syllables, some of which are shared.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ren", "sa", "lo"],
    "bb": ["sch", "ung", "ver", "ein", "to", "sa"],
    "cc": ["é", "eau", "tion", "que", "mi", "lo"],
}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_documents_and_mixtures(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang, rng.choice([5, 40, 300])).upper() if i % 9 == 0 else sentence(rng, lang, 30), lang)
            for i, lang in enumerate(rng.choice(list(SYLLABLES)) for _ in range(300))]
    mixed = {1000 + i: (a, b, n) for i, (a, b, n) in enumerate([("aa", "bb", 200), ("bb", "cc", 100), ("aa", "cc", 300)])}
    # Mixed texts carry a wrong label; they are held out, so it must not matter.
    rows += [(i, sentence(rng, a, n) + "\n" + sentence(rng, b, 2 * n), "aa") for i, (a, b, n) in mixed.items()]
    frame = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in identify_languages(frame, F.col("doc_id") % 3 == 0).collect()}
    held_out = [r for r in rows if r[0] % 3 and r[0] < 1000]
    assert len(got) == len(rows)
    assert np.mean([got[i].language == lang for i, _, lang in held_out]) > 0.97
    assert np.mean([len(got[i].languages) == 1 for i, *_ in held_out]) > 0.95
    for i, (a, b, _) in mixed.items():
        if i % 3:
            assert got[i].languages == [b, a] and got[i].language == b
            assert abs(got[i].share - 2 / 3) < 0.08 and abs(sum(got[i].shares) - 1) < 1e-6


def test_shares_are_the_most_likely(spark):
    rng = np.random.default_rng(2)
    sizes = [50, 1, 80]
    likelihood = np.exp(-3 * rng.random((sum(sizes), 2)))
    likelihood[131 - 40 :, 0] = np.exp(-9)
    likelihood[51 : 91, 1] = np.exp(-9)
    times = rng.integers(1, 4, sum(sizes)).astype(float)
    first = np.concatenate([[0], np.cumsum(sizes)])
    found = mixtures(likelihood, times, first)
    grid = np.linspace(0, 1, 2001)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        total = (times[a:b, None] * np.log(likelihood[a:b, :1] * grid + likelihood[a:b, 1:] * (1 - grid))).sum(0)
        if found[i].min() > 0:
            assert abs(found[i, 0] - grid[total.argmax()]) < 0.01
        else:
            assert found[i, 0] == (total[-1] >= total[0])
    assert found[2].min() > 0.3  # one half of its words is likely in one language only, the other in the other


def test_odd_rows(spark):
    rows = [(1, "ka to mi", "aa"), (2, None, "aa"), (3, "", None), (4, "12 … !", "aa"), (None, "ka to", None), (5, "ka ka", "aa"), (5, "ka ka", "bb"),
            (6, "日本語", None), (7, "ka " * 30_000, None), (8, "x", None)]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted(((r.doc_id or 0, r.language, r.languages) for r in identify_languages(frame, F.col("doc_id") < 5).collect()))
    assert got == [(0, "aa", ["aa"]), (1, "aa", ["aa"]), (2, "und", []), (3, "und", []), (4, "und", []), (5, "aa", ["aa"]), (5, "aa", ["aa"]),
                   (6, "aa", ["aa"]), (7, "aa", ["aa"]), (8, "aa", ["aa"])]
    assert {r.language for r in identify_languages(frame, F.lit(False)).collect()} == {"und"}
    assert identify_languages(frame.limit(0), F.lit(True)).count() == 0
