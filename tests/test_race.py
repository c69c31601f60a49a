"""Race pages: parser edge cases, and jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import math
import re
import statistics

import numpy as np
from pyspark.sql import functions as F
import pytest

from sheaf.operators import stats
from sheaf.plans import race
from sheaf.session import materialize
from sheaf.sources.html import extract_rows, parse_table_rows


def test_parser_drops_empty_cells_and_decodes():
    assert parse_table_rows("<tr><span> a </span><span></span><span>b</span></tr>") == [["a", "b"]]
    assert parse_table_rows("<tr><span> a </span><span></span></tr>", drop_empty=False) == [["a", ""]]
    assert parse_table_rows("<tr><span>A &amp; B&#39;s &lt;x&gt;</span></tr>") == [["A & B's <x>"]]
    # nested cells each give their full text
    assert parse_table_rows("<tr><span>x<span>y</span></span></tr>") == [["xy", "y"]]
    # a row without cells, and a row left open before the next one
    assert parse_table_rows("<tr><td>no cells</td></tr><tr><span>1</span><tr><span>2</span>") == [[], ["1"], ["2"]]
    assert parse_table_rows("<li><a>k</a></li>", row_tag="li", cell_tag="a") == [["k"]]
    # made-up markup: cells left open, and rows inside rows
    assert parse_table_rows("<tr><td><span>a</td><td><span>b</span></td></tr>") == [["a", "b"]]
    assert parse_table_rows("<tr><span>a</span><td><table><tr><span>i</span></tr></table></td><span>z</span></tr>") == [
        ["a", "i", "z"], ["i"]]
    assert parse_table_rows("<ul><li><b>a</b><ul><li><b>i</b></ul><b>z</b></ul>", "li", "b") == [["a", "i", "z"], ["i"]]


# ---------------------------------------------------------------- plain-Python versions

_TIME = re.compile(r"^\d+:\d+:\d+$")
_INT = re.compile(r"^[+-]?\d+$")


def _expected_results(pages):
    latest = {}
    for p in pages:
        if p["http_status"] == 200:
            key = (p["fetched_at"], p["page_id"])
            if p["url"] not in latest or key > latest[p["url"]][0]:
                latest[p["url"]] = (key, p)
    out = []
    for _, p in latest.values():
        rows = parse_table_rows(p["html"], drop_empty=False)
        hidx = next((i for i, r in enumerate(rows)
                     if all(n in r for n in race.RESULTS_HEADER)), None)
        if hidx is None:
            continue
        header = rows[hidx]
        pos = {n: header.index(n) for n in race.RESULTS_HEADER}
        for r in rows[hidx + 1:]:
            if len(r) != len(header) or not _TIME.match(r[pos["Temps"]]):
                continue
            h, m, _ = (int(x) for x in r[pos["Temps"]].split(":"))
            minutes = 60 * h + m
            out.append((p["page_id"], p["url"],
                        int(r[pos["Class."]]) if _INT.match(r[pos["Class."]]) else None,
                        r[pos["Nom"]] + " " + r[pos["Club"]], r[pos["Temps"]],
                        int(r[pos["Dossard"]]) if _INT.match(r[pos["Dossard"]]) else None,
                        minutes, "Rapide" if minutes < 60 else "Lent"))
    return out


@pytest.fixture(scope="module")
def odd_pages(spark, data_root):
    return [r.asDict() for r in race.read_pages(spark, f"{data_root}/odd").collect()]


def test_results_match_plain_python(spark, data_root, odd_pages):
    got = sorted(tuple(r) for r in race.race_results_clean(spark, f"{data_root}/odd").collect())
    want = sorted(_expected_results(odd_pages))
    assert got == want


def test_quarantine_reasons(spark, data_root, odd_pages):
    got = {r.page_id: r.reason for r in race.race_page_quarantine(spark, f"{data_root}/odd").collect()}
    latest = {}
    for p in odd_pages:
        if p["http_status"] == 200:
            key = (p["fetched_at"], p["page_id"])
            latest[p["url"]] = max(latest.get(p["url"], key), key)
    want = {}
    for p in odd_pages:
        if p["http_status"] != 200:
            want[p["page_id"]] = "http_status"
        elif latest[p["url"]] != (p["fetched_at"], p["page_id"]):
            want[p["page_id"]] = "superseded"
        elif not any(all(n in r for n in race.RESULTS_HEADER)
                     for r in parse_table_rows(p["html"], drop_empty=False)):
            want[p["page_id"]] = "no_results_header"
    assert got == want


def test_latest_fetch_counts(spark, data_root, odd_pages):
    got = {r.url: (r.page_id, r.n_fetches) for r in race.race_page_latest(spark, f"{data_root}/odd").collect()}
    for url, (pid, n) in got.items():
        fetches = [p for p in odd_pages if p["url"] == url]
        ok = [p for p in fetches if p["http_status"] == 200]
        assert n == len(fetches)
        assert pid == max(ok, key=lambda p: (p["fetched_at"], p["page_id"]))["page_id"]


# ---------------------------------------------------------------- statistics

def _values(spark, groups: dict[str, list[float]]):
    rows = [(k, float(x)) for k, xs in groups.items() for x in xs]
    return spark.createDataFrame(rows, "g string, x double")


def test_quartiles_interpolate_linearly(spark):
    df = _values(spark, {"a": [1, 2, 4, 10], "b": [7]})
    got = {r.g: (r.q25, r.q50, r.q75) for r in stats.group_quantiles(df, ["g"], "x").collect()}
    assert got == {"a": (1.75, 3.0, 5.5), "b": (7.0, 7.0, 7.0)}


def test_fixed_width_histogram_closes_last_bin(spark):
    df = _values(spark, {"a": [0, 3, 4, 8], "b": [5, 5], "c": [0, 13]})
    got = sorted(tuple(r) for r in stats.fixed_width_histogram(df, ["g"], "x", 4).collect())
    assert got == [("a", 0, 0.0, 4.0, 2), ("a", 1, 4.0, 8.0, 2), ("b", 0, 5.0, 9.0, 2),
                   ("c", 0, 0.0, 4.0, 1), ("c", 1, 4.0, 8.0, 0), ("c", 2, 8.0, 12.0, 0),
                   ("c", 3, 12.0, 16.0, 1)]


def test_shared_bins_follow_the_width_rules(spark):
    rng = np.random.default_rng(3)
    xs = np.round(rng.normal(60, 12, 157)).tolist()
    rows = [("r", "Rapide" if x < 60 else "Lent", float(x)) for x in xs]
    df = spark.createDataFrame(rows, "r string, grp string, x double")
    got = stats.shared_bin_histogram(df, ["r"], "grp", "x").collect()
    a = np.array(xs)
    n, rng_ = len(a), a.max() - a.min()
    iqr = np.percentile(a, 75) - np.percentile(a, 25)
    width = min(rng_ / (math.log2(n) + 1), 2 * iqr / n ** (1 / 3))
    bins = math.ceil(rng_ / width)
    assert {r.bin for r in got} == set(range(bins))
    for grp in ("Rapide", "Lent"):
        sub = a[a < 60] if grp == "Rapide" else a[a >= 60]
        idx = np.minimum(np.floor((sub - a.min()) * bins / rng_).astype(int), bins - 1)
        want = np.bincount(idx, minlength=bins)
        have = [0] * bins
        for r in got:
            if r.grp == grp:
                have[r.bin] = r.n
        assert have == want.tolist()
    assert sum(r.n for r in got) == n


def test_kernel_density_matches_direct_sum(spark):
    xs = [35.0, 40.0, 40.0, 41.0, 50.0, 62.0, 70.0]
    df = _values(spark, {"a": xs, "single": [3.0], "flat": [4.0, 4.0]})
    got = {(r.g, r.point): (r.x, r.density) for r in stats.gaussian_kde(df, ["g"], "x", 200).collect()}
    assert {g for g, _ in got} == {"a"}
    a = np.array(xs)
    h = a.std(ddof=1) * len(a) ** (-0.2)
    for j in (0, 57, 199):
        g = a.min() + j * (a.max() - a.min()) / 199
        dens = np.exp(-((g - a) / h) ** 2 / 2).sum() / (len(a) * h * math.sqrt(2 * math.pi))
        x, d = got[("a", j)]
        assert math.isclose(x, g) and math.isclose(d, dens, rel_tol=1e-9)


def test_describe_and_normal_interval(spark):
    xs = [3.0, 5.0, 5.0, 9.0, 11.0]
    df = _values(spark, {"a": xs, "b": [2.0]})
    d = {r.g: r for r in stats.describe(df, ["g"], ["x"]).collect()}
    a = np.array(xs)
    assert d["a"]["count"] == 5 and math.isclose(d["a"].std, a.std(ddof=1))
    assert (d["a"].q25, d["a"].q50, d["a"].q75) == tuple(np.percentile(a, [25, 50, 75]))
    assert d["b"].std is None
    ci = {r.g: r for r in stats.normal_mean_ci(df, ["g"], "x").collect()}
    half = 1.96 * a.std(ddof=1) / math.sqrt(5)
    assert math.isclose(ci["a"].lo, a.mean() - half) and math.isclose(ci["a"].hi, a.mean() + half)
    assert ci["b"].lo is None and ci["b"].n == 1


def test_bootstrap_interval_within_tolerance(spark):
    rng = np.random.default_rng(11)
    groups = {"big": rng.gamma(2.0, 10.0, 400).tolist(), "small": [1.0, 2.0, 9.0], "one": [5.0]}
    df = _values(spark, groups)
    got = {r.g: r for r in stats.bootstrap_mean_ci(df, ["g"], "x", resamples=1000, seed=5).collect()}
    assert set(got) == {"big", "small"}
    for g, r in got.items():
        a = np.array(groups[g])
        assert a.min() <= r.lo <= r.mean <= r.hi <= a.max()
    a = np.array(groups["big"])
    se = a.std(ddof=1) / math.sqrt(len(a))
    assert abs(got["big"].lo - (a.mean() - 1.96 * se)) <= 0.25 * se
    assert abs(got["big"].hi - (a.mean() + 1.96 * se)) <= 0.25 * se


def test_approx_quartiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    res = race.race_results_clean(spark, tables)
    values = {}
    for r in res.select("page_id", "temps_min").collect():
        values.setdefault(r.page_id, []).append(r.temps_min)
    for r in race.race_time_quartiles_approx(spark, tables).collect():
        xs = sorted(values[r.page_id])
        n = len(xs)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = xs[max(1, math.floor((p - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((p + 0.01) * n)) - 1]
            assert lo <= v <= hi


def test_histogram_counts_add_up(spark, data_root):
    tables = f"{data_root}/sf0.01"
    n_per_page = {r.page_id: r["count"] for r in
                  race.race_results_clean(spark, tables).groupBy("page_id").count().collect()}
    sums = {}
    for r in race.finish_time_histogram(spark, tables).collect():
        sums[r.page_id] = sums.get(r.page_id, 0) + r.n
    assert sums == n_per_page


def test_category_rank_counts_finishers_in_order(spark, data_root):
    rows = race.category_rank(spark, f"{data_root}/odd").collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r.page_id, []).append(r.rank)
    for ranks in by_page.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert all(r.matches == (r.classement == r.rank) for r in rows)


def test_rows_padding_and_header_variants_match_plain_python(spark, data_root, odd_pages):
    tables = f"{data_root}/odd"
    rows = {(r.page_id, r.row_idx): r.cells for r in race.html_rows_extract(spark, tables).collect()}
    want_rows = {(p["page_id"], i): cells for p in odd_pages
                 for i, cells in enumerate(parse_table_rows(p["html"]))}
    assert rows == want_rows
    padded = race.ragged_to_columns(spark, tables).collect()
    widths = {}
    for (pid, _), cells in want_rows.items():
        widths[pid] = max(widths.get(pid, 0), len(cells))
    for r in padded:
        cells = want_rows[(r.page_id, r.row_idx)]
        assert r.width == widths[r.page_id]
        assert r.padded == cells + [None] * (r.width - len(cells))
    variants = {tuple(r.header): (r.n_pages, r.first_page_id)
                for r in race.results_header_variants(spark, tables).collect()}
    want = {}
    for p in odd_pages:
        if p["http_status"] != 200:
            continue
        parsed = parse_table_rows(p["html"])
        if len(parsed) > race.BANNER_ROWS:
            h = tuple(parsed[race.BANNER_ROWS])
            n, first = want.get(h, (0, p["page_id"]))
            want[h] = (n + 1, min(first, p["page_id"]))
    assert variants == want


def test_positional_parse_follows_the_fixed_layout(spark, data_root, odd_pages):
    got = sorted((r.page_id, r.position, r.classement, r.nom_prenom, r.temps, r.dossard, r.temps_min)
                 for r in race.race_results_positional(spark, f"{data_root}/odd").collect())
    used = {r.page_id for r in race.race_page_latest(spark, f"{data_root}/odd").collect()}
    want = []
    for p in odd_pages:
        if p["page_id"] not in used:
            continue
        rows = parse_table_rows(p["html"])[race.BANNER_ROWS:]
        if not rows:
            continue
        header, body = rows[0], rows[1:]
        for pos, cells in enumerate(body, start=1):
            cell = lambda name: cells[header.index(name)] if name in header and header.index(name) < len(cells) else None
            num = lambda v: int(v) if v is not None and _INT.match(v) else None
            temps = cell("Temps")
            minutes = None
            if temps is not None and _TIME.match(temps):
                h, m, _ = (int(x) for x in temps.split(":"))
                minutes = 60 * h + m
            bib = num(cell("Dossard"))
            want.append((p["page_id"], pos, num(cell("Class.")),
                         (cell("Nom") or "") + " " + (cell("Club") or ""), temps,
                         bib if bib is not None else num(cell("Categ.")), minutes))
    assert got == sorted(want)


def test_positional_parse_keeps_every_runner(spark):
    # A made-up page with more runners than the usual page has.
    cells = lambda *texts: "<tr>" + "".join(f"<span>{t}</span>" for t in texts) + "</tr>"
    header = cells("Pos", "Class.", "Temps", "Nom", "Club", "Categ.", "Dossard", "Sexe")
    html = cells("banner") * race.BANNER_ROWS + header + "".join(
        cells(i, i, "1:02:03", f"N{i}", "C", "S", i + 500, "M") for i in range(1, 151))
    page = spark.sql("SELECT 1L AS page_id, 'u' AS url, timestamp'2024-05-01 10:00:00' AS fetched_at, 200 AS http_status").selectExpr(
        "*", f"'{html}' AS html")
    assert sorted(r.dossard for r in race.positional_results(page).collect()) == list(range(501, 651))
    assert race.positional_results(page, keep_rows=86).count() == 85


def test_per_race_figures_match_numpy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    res = race.race_results_clean(spark, tables).collect()
    by_race, by_group = {}, {}
    for r in res:
        by_race.setdefault(r.page_id, []).append(r)
        by_group.setdefault((r.page_id, r.groupe), []).append(r.temps_min)
    for r in race.race_time_quartiles(spark, tables).collect():
        xs = np.array([x.temps_min for x in by_race[r.page_id]])
        assert np.allclose([r.q25, r.q50, r.q75], np.percentile(xs, [25, 50, 75]))
    for r in race.race_time_describe(spark, tables).collect():
        xs = np.array([getattr(x, r.column) for x in by_race[r.page_id] if getattr(x, r.column) is not None],
                      dtype=float)
        assert r["count"] == len(xs)
        if len(xs):
            assert math.isclose(r.mean, xs.mean()) and r.min == xs.min() and r.max == xs.max()
            assert np.allclose([r.q25, r.q50, r.q75], np.percentile(xs, [25, 50, 75]))
            assert (r.std is None) if len(xs) < 2 else math.isclose(r.std, xs.std(ddof=1))
    for r in race.pace_group_centres(spark, tables).collect():
        xs = np.array(by_group[(r.page_id, r.groupe)])
        assert r.n == len(xs) and math.isclose(r.median, np.median(xs)) and math.isclose(r.mean, xs.mean())
    for r in race.pace_group_quartiles(spark, tables).collect():
        xs = np.array(by_group[(r.page_id, r.groupe)])
        assert np.allclose([r.q25, r.q50, r.q75], np.percentile(xs, [25, 50, 75]))


def test_bootstrap_ignores_the_partitioning(spark):
    df = spark.range(3000).select((F.col("id") % 3).cast("string").alias("g"), (F.col("id") * 37 % 101 / 7).alias("x"))
    found = [sorted(map(tuple, stats.bootstrap_mean_ci(df.repartition(n), ["g"], "x", resamples=200).collect())) for n in (4, 8, 16)]
    for other in found[1:]:
        for a, b in zip(found[0], other):
            assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], rel=1e-9)


def test_quantiles_of_a_group_over_many_tasks(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 4990, "big").otherwise(F.col("id").cast("string")).alias("g"), (F.rand(3) * 900).alias("x"))
    df = df.unionByName(spark.createDataFrame([("two", 1.0), ("two", 2.0), ("two", None), ("same", 5.0), ("same", 5.0)], "g string, x double"))
    df = materialize(df, "quantile_test")
    expected = {r.g: (r.q25, r.q50, r.q75) for r in stats.group_quantiles(df, ["g"], "x").collect()}
    got = stats.group_quantiles_ranged(df, ["g"], "x").collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.q25, r.q50, r.q75) == pytest.approx(expected[r.g])


def test_bootstrap_interval_has_the_normal_width(spark):
    rng = np.random.default_rng(23)
    xs = rng.normal(100.0, 15.0, 500)
    df = _values(spark, {"a": xs.tolist()})
    se = xs.std(ddof=1) / math.sqrt(len(xs))
    widths = [r.hi - r.lo for seed in (1, 2, 3)
              for r in stats.bootstrap_mean_ci(df, ["g"], "x", seed=seed).collect()]
    assert abs(np.mean(widths) / (2 * 1.96 * se) - 1) < 0.08


def test_density_of_groups_of_different_size(spark):
    df = spark.range(300).selectExpr("if(id < 290, 'large', 'small') AS g", "id * id % 97 AS x")
    dens = stats.gaussian_kde(df, ["g"], "x", 20)
    got = {(r.g, r.point): r.density for r in dens.collect()}
    assert len(got) == 40
    for g, ids in (("large", range(290)), ("small", range(290, 300))):
        xs = [i * i % 97 for i in ids]
        h = statistics.stdev(xs) * len(xs) ** -0.2
        for j in range(20):
            at = min(xs) + j * (max(xs) - min(xs)) / 19
            want = sum(math.exp(-(((at - x) / h) ** 2) / 2) for x in xs) / (len(xs) * h * math.sqrt(2 * math.pi))
            assert math.isclose(got[g, j], want, rel_tol=1e-9)


def test_pages_are_decoded_from_arrow_batches(spark):
    """Pages are made up; a batch of them never becomes a pandas frame."""
    pages = spark.createDataFrame([(1, "<tr><span>a</span></tr><tr></tr>", "u"), (2, None, "v"), (None, "<tr><span>b</span>", None)],
                                  "page_id bigint, html string, url string")
    rows = extract_rows(pages, keep=["url"])
    assert "MapInArrow" in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, map(tuple, rows.collect()))) == ["(1, 0, ['a'], 'u')", "(1, 1, [], 'u')", "(None, 0, ['b'], None)"]
