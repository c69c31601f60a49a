"""Rankings, splits and unbeaten rows against comparisons of all rows."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sheaf.operators.ranking import rank_in_group, unbeaten
from sheaf.plans.race import overall_ranking, pace_split

RESULTS = "page_id bigint, url string, nom_prenom string, temps string, dossard bigint, temps_min bigint, groupe string"


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_one_group_over_many_tasks(spark, fixed_partitions):
    rng = random.Random(1)
    rows = [("big", rng.randrange(400)) for _ in range(3000)] + [("small", 5), ("small", 5), ("small", 1), (None, 1), ("small", None)]
    frame = spark.createDataFrame(rows, "k string, v int")
    got = rank_in_group(frame, ["k"], "v").collect()
    expected = [(k, v, 1 + sum(x is not None and x < v for y, x in rows if y == k)) for k, v in rows if k and v is not None]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert frame.where("k = 'big'").distinct().repartitionByRange("k", "v").select(F.spark_partition_id()).distinct().count() > 3


def finisher(page, event, name, seconds):
    h, m, s = seconds // 3600, seconds // 60 % 60, seconds % 60
    minutes = 60 * h + m
    return page, f"http://example.org/r?EventID={event}&c={page}", name, f"{h}:{m:02d}:{s:02d}", 7, minutes, "Rapide" if minutes < 60 else "Lent"


def test_overall_ranking_merges_pages(spark):
    rows = [finisher(1, "e", "a", 3000), finisher(2, "e", "b", 3000), finisher(2, "e", "c", 2999), finisher(1, "e", "d", 4000),
            finisher(3, "f", "x", 10), finisher(3, "f", "x", 10), finisher(4, "", "none", 5)]
    rows += [(5, "http://example.org/?eventid=e", "none", "0:00:05", None, 0, "Rapide"), (6, None, "none", "0:00:05", None, 0, "Rapide")]
    got = overall_ranking(spark.createDataFrame(rows, RESULTS)).select("event_id", "nom_prenom", "finish_s", "overall_rank", "gap_s").collect()
    assert sorted(map(tuple, got)) == [("e", "a", 3000, 2, 1), ("e", "b", 3000, 2, 1), ("e", "c", 2999, 1, 0), ("e", "d", 4000, 4, 1001),
                                       ("f", "x", 10, 1, 0), ("f", "x", 10, 1, 0)]


def test_split_same_as_trying_all(spark):
    rng = random.Random(2)
    times = {1: [30, 40, 50], 2: [60], 3: [60, 60], 4: [59, 61], 5: [10, 11, 20, 21, 30, 31]} | {
        page: [rng.randrange(20, 20 + rng.choice([3, 90, 400])) for _ in range(rng.choice([4, 30, 300]))] for page in range(10, 40)}
    rows = [finisher(page, "e", "n", 60 * t + 1) for page, own in times.items() for t in own]
    got = {r.page_id: r for r in pace_split(spark.createDataFrame(rows, RESULTS)).collect()}

    def deviations(own):
        return sum(x * x for x in own) - Fraction(sum(own) ** 2, len(own))

    for page, own in times.items():
        if len(set(own)) < 2:
            assert page not in got
            continue
        left, split = min((deviations([x for x in own if x <= s]) + deviations([x for x in own if x > s]), s) for s in set(own) - {max(own)})
        fast, slow = [x for x in own if x <= split], [x for x in own if x > split]
        r = got[page]
        assert (r.split_min, r.n_fast, r.n_slow) == (split, len(fast), len(slow))
        assert r.relabelled == sum((x < 60) != (x <= split) for x in own)
        assert [r.mean_fast, r.mean_slow, r.explained] == pytest.approx([sum(fast) / len(fast), sum(slow) / len(slow), float(1 - left / deviations(own))])


def test_unbeaten_same_as_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.randrange(12) / 4, float(rng.randrange(9)), rng.randrange(-3, 20)) for _ in range(800)]
    rows += [("c", 1.0, 1.0, 1)] * 3 + [(None, 0.0, 0.0, 0), ("a", None, 0.0, -9), ("a", 0.0, 0.0, None)]
    got = unbeaten(spark.createDataFrame(rows, "g string, x double, y double, z bigint").repartition(5), "g", ["x", "y", "z"]).collect()
    whole = [r for r in rows if None not in r]
    groups = defaultdict(list)
    for r in whole:
        groups[r[0]].append(r[1:])
    beaten = lambda r: any(o != r[1:] and all(a <= b for a, b in zip(o, r[1:])) for o in groups[r[0]])
    assert sorted(map(tuple, got)) == sorted(r for r in whole if not beaten(r))
