"""Runner ratings against least squares over all results."""

import math
import random

import numpy as np
import pytest

from sheaf.plans.ratings import plain_name, rate_runners

RESULTS = "event_id string, name string, sexe string, finish_s bigint"


def test_same_as_least_squares(spark):
    rng = random.Random(4)
    runners = [(f"Runner {i}", rng.choice("MF"), rng.gauss(0, 0.1)) for i in range(60)]
    rows = [(f"e{e}", name, sex, round(1000 * (e + 1) * math.exp(level + rng.gauss(0, 0.03))))
            for e in range(12) for name, sex, level in rng.sample(runners, rng.choice([1, 9, 30]))]
    rows += rows[:5] + [("e1", None, "M", 5), ("e1", "  ", "M", 5), ("e1", "Runner 1", "M", 0), ("", "Runner 1", "M", 9), ("lone", "Éva  LE ", None, 777)]
    ratings, courses = rate_runners(spark.createDataFrame(rows, RESULTS).repartition(3))
    used = [(e, plain_name(n), s, t) for e, n, s, t in rows if e and t and plain_name(n)]
    events, people = sorted({r[0] for r in used}), sorted({r[1:3] for r in used}, key=str)
    x = np.zeros((len(used) + len(people), len(events) + len(people)))
    y = np.zeros(len(x))
    for i, (e, n, s, t) in enumerate(used):
        x[i, events.index(e)] = x[i, len(events) + people.index((n, s))] = 1
        y[i] = math.log(t)
    x[len(used) :, len(events) :] = np.eye(len(people))
    found = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {(r.name, r.sexe): r for r in ratings.collect()}
    assert set(got) == set(people) and ("EVA LE", None) in got
    for i, person in enumerate(people):
        own = [r for r in used if r[1:3] == person]
        assert (got[person].n_results, got[person].n_events) == (len(own), len({r[0] for r in own}))
        assert got[person].time_ratio == pytest.approx(math.exp(found[len(events) + i]), rel=1e-9)
    assert {r.event_id: r.course for r in courses.collect()} == pytest.approx(dict(zip(events, found)))


def test_no_results(spark):
    ratings, courses = rate_runners(spark.createDataFrame([], RESULTS))
    assert ratings.count() == courses.count() == 0
