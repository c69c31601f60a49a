"""Shared lines against a plain Python version."""

import random

from sheaf.llm.line_dedup import remove_shared_lines

SPACE = " \t\n\x0b\f\r"


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_force(rows):
    holders = {}
    split = {i: (text or "").split("\n") for i, text in rows}
    for i, lines in split.items():
        for line in lines:
            holders.setdefault(ascii_lower(line.strip(SPACE)), set()).add(i)
    out = {}
    for i, lines in split.items():
        kept = [x for x in lines
                if not (len(k := ascii_lower(x.strip(SPACE))) >= 20 and len(holders[k]) >= 3 and i < max(holders[k]))]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_same_as_brute_force(spark):
    rng = random.Random(3)
    pool = [f"A shared line, number {k}" for k in range(30)] + ["É" * 20, "é" * 20, "x" * 19, "y" * 20, "", "  "]
    change = [str, str.upper, lambda x: f" \t{x}\r", lambda x: x + "\xa0"]
    rows = [(i * 97 - 900, "\n".join(rng.choice(change)(rng.choice(pool)) for _ in range(rng.choice([0, 1, 3, 9, 200]))))
            for i in range(120)]
    rows += [(99_991, None), (99_992, ""), (99_993, "\n\n"), (99_994, "z" * 300_000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in remove_shared_lines(df).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, run string, keep string, line string"
    assert remove_shared_lines(spark.createDataFrame([], schema)).count() == 0
    line = "the same long enough line"
    rows = [(None, line, "r", "k", None)] * 3 + [(1, line, None, "k", "l"), (1, line, None, "k", "l"), (2, line, "", "", "")]
    out = remove_shared_lines(spark.createDataFrame(rows, schema))
    assert out.where("n_dropped > 0").count() == 0 and out.count() == 6
    assert out.columns == ["doc_id", "text", "run", "keep", "line", "n_lines", "n_dropped", "kept_text"]
