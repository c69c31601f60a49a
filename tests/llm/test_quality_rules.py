"""Quality counts against a plain Python version, and verdicts on made-up good and bad texts."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from sheaf.llm.quality_rules import jensen_shannon_distance, judge_documents

SCHEMA = "doc_id bigint, text string, lang string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_same_as_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(["a", "b", "é|", "É", "the", "c#"]) + rng.choice([" ", "\n", "  ", "\x0b", "\r\n"])
                        for _ in range(rng.choice([0, 1, 2, 3, 4, 60, 150]))), rng.choice(["en", None, "xx"])) for i in range(80)]
    rows += [(100, None, None), (101, "", "en"), (102, "\n \n", "en"), (103, "w" * 200_000, "de"), (103, "a a a a", "de")]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    fields = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert sorted((r.doc_id, *fields(r)) for r in got) == sorted((i, *counts(t)) for i, t, _ in rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_distance(spark):
    row = spark.range(1).select(*[jensen_shannon_distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q))) for p, q in
                                  (([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([1.0, 0.0], [0.5, 0.5]))]).first()
    assert row[:2] == (0.0, 1.0)
    assert row[2] == pytest.approx(math.sqrt((math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5 * math.log2(2)) / 2))


def test_rejects_unusual_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = judge_documents(docs).join(labels, "doc_id").where("not base_failed")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.3


def test_empty_table_and_clashing_columns(spark):
    schema = SCHEMA + ", characters string, m string, kept boolean"
    assert judge_documents(spark.createDataFrame([], schema)).count() == 0
    assert judge_documents(spark.createDataFrame([(1, "a", "en", "x", None, None)], schema)).first().base_failed
