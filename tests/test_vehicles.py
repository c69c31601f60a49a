"""Vehicle jobs compared with their reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.functions.numbers import parse_decimal_comma, round_half_even
from sheaf.plans import vehicles as v
from tests.compare import assert_same, duck

CASES = [
    ("vehicles_typed_read", v.vehicles_typed_read, v.VEHICLES_TYPED_READ_SQL),
    ("vehicles_clean", v.vehicles_clean, v.VEHICLES_CLEAN_SQL),
    ("brand_value_counts", v.brand_value_counts, v.BRAND_VALUE_COUNTS_SQL),
    ("fuel_value_counts", v.fuel_value_counts, v.FUEL_VALUE_COUNTS_SQL),
    ("fuel_means", v.fuel_means, v.FUEL_MEANS_SQL),
    ("fuel_brand_counts", v.fuel_brand_counts, v.FUEL_BRAND_COUNTS_SQL),
    ("segment_brand_score_ranking", v.segment_brand_score_ranking, v.SEGMENT_BRAND_SCORE_RANKING_SQL),
    ("segment_mean_ci", v.segment_mean_ci, v.SEGMENT_MEAN_CI_SQL),
    ("segment_top_brands", v.segment_top_brands, v.SEGMENT_TOP_BRANDS_SQL),
    ("pollutant_min_max", v.pollutant_min_max, v.POLLUTANT_MIN_MAX_SQL),
    ("unimputed_nox_rows", v.unimputed_nox_rows, v.UNIMPUTED_NOX_ROWS_SQL),
    ("electric_column_counts", v.electric_column_counts, v.ELECTRIC_COLUMN_COUNTS_SQL),
    ("vehicle_duplicates", v.vehicle_duplicates, v.VEHICLE_DUPLICATES_SQL),
    ("vehicle_null_percentages", v.vehicle_null_percentages, v.VEHICLE_NULL_PERCENTAGES_SQL),
    ("classify_columns_by_nulls", v.classify_columns_by_nulls, v.CLASSIFY_COLUMNS_BY_NULLS_SQL),
    ("sparse_column_report", v.sparse_column_report, v.SPARSE_COLUMN_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_vehicle_jobs_match_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables, sql))


def specs(spark, rows):
    """Typed vehicles from dictionaries; what a row leaves out has a usual value."""
    usual = {"cnit": "C1", "marque": "M", "libelle_modele": "L", "energie": "ESSENCE", "conso_vitesse_mixte_min": 5.0,
             "conso_vitesse_mixte_max": 6.0, "essai_co2_type_1": 100.0, "essai_hc": 0.1, "essai_nox": 0.02, "essai_hcnox": 0.12,
             "essai_particules": 0.0, "prix_vehicule": 20000, "date_de_mise_a_jour": None, "gamme": "MOY"}
    kinds = {"prix_vehicule": "bigint", "date_de_mise_a_jour": "date"}
    text = {"cnit", "marque", "libelle_modele", "energie", "gamme"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string' if c in text else 'double')}" for c in usual)
    return spark.createDataFrame([tuple((usual | r).values()) for r in rows], schema)


def test_imputation_from_total(spark):
    known = [(None, 2.0, 5.0), (1.0, None, 5.0), (None, None, 5.0), (None, 7.0, 5.0)]
    typed = specs(spark, [{"essai_hc": hc, "essai_nox": nox, "essai_hcnox": both} for hc, nox, both in known])
    out = v.clean_stages(typed, until=6)[6].select("essai_hc", "essai_nox").collect()
    assert sorted(map(tuple, out), key=str) == sorted([(3.0, 2.0), (1.0, 4.0), (None, None), (-2.0, 7.0)], key=str)


def test_price_report_levels(spark):
    rows = [{"gamme": g, "energie": e, "prix_vehicule": p, "essai_nox": (p or 0) / 1e6} for g, e, p in [
        ("LUXE", "ESSENCE", 10), ("LUXE", "ESSENCE", 20), ("LUXE", "GAZOLE", 40), (None, "GAZOLE", 30), ("A B", "GAZOLE", None), (None, "ESSENCE", 50)]]
    # With so many more rows, the one without a price is a rare gap, which the cleaning drops.
    rows += [{"gamme": "MOY", "energie": "GAZOLE", "prix_vehicule": 100 + i, "essai_nox": 1.0} for i in range(20)]
    found = v.type_price_report(v.clean_stages(specs(spark, rows), carried=("gamme",))[10]).collect()
    got = {(r.level, r.gamme, r.energie): r for r in found}
    kept = [r for r in rows if r["prix_vehicule"]]
    for level, columns in v.PRICE_REPORT_LEVELS.items():
        groups = {}
        for r in kept:
            key = (level, *(r[c] if c in columns else None for c in ("gamme", "energie")))
            groups.setdefault(key, []).append(r)
        assert {k for k in got if k[0] == level} == set(groups)
        for key, own in groups.items():
            r, prices = got[key], sorted(x["prix_vehicule"] for x in own)
            assert r.n_vehicles == len(own) and r.share == pytest.approx(len(own) / len(kept))
            assert (r.price_q1, r.price_median, r.price_q3) == pytest.approx(tuple(np.quantile(prices, [0.25, 0.5, 0.75])))
            assert r.mean_nox == pytest.approx(np.mean([x["essai_nox"] for x in own])) and r.mean_pgr_cumul == pytest.approx(102.5)


def test_comparable_scores_same_as_least_squares(spark, odd):
    stages = v.clean_stages(v.vehicles_typed_read(spark, odd), carried=("masse_om_min", "puissance_maximale"))
    got = {r.marque: r for r in v.comparable_scores(stages[10]).collect()}
    rows = stages[10].select("marque", "energie", "PGR_cumul", "masse_om_min", "puissance_maximale").na.drop().toPandas()
    one_hot = np.hstack([(rows[c].to_numpy()[:, None] == np.unique(rows[c])) for c in ("energie", "marque")]).astype(float)
    x = np.hstack([np.ones((len(rows), 1)), one_hot, rows[["masse_om_min", "puissance_maximale"]].to_numpy(float) / [1000, 100]])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))  # rows that pull every coefficient but the constant towards zero
    found = np.linalg.lstsq(np.vstack([x, penalty]), np.concatenate([rows["PGR_cumul"], np.zeros(x.shape[1])]), rcond=None)[0]
    brands, fuels = np.unique(rows["marque"]), rows["energie"].nunique()
    usual = (x @ np.where((np.arange(x.shape[1]) > fuels) & (np.arange(x.shape[1]) < x.shape[1] - 2), 0, found)).mean()
    assert set(got) == set(brands)
    for brand, own in zip(brands, found[1 + fuels : -2]):
        of_brand = rows[rows["marque"] == brand]["PGR_cumul"]
        assert (got[brand].n_vehicles, got[brand].mean_pgr_cumul) == (len(of_brand), pytest.approx(of_brand.mean()))
        assert got[brand].comparable_pgr_cumul == pytest.approx(usual + own, rel=1e-6)


def test_least_polluting_vehicles(spark, odd):
    cleaned = v.vehicles_clean(spark, odd)
    got = v.least_polluting(cleaned).collect()
    columns = ["energie", "cnit", "marque", "libelle_modele", "PGR_cumul", "essai_nox", "prix_vehicule"]
    rows = [r for r in cleaned.select(*columns, F.round("PGR_cumul", 3), F.round("essai_nox", 3), F.col("prix_vehicule")).collect()
            if None not in (r[0], *r[-3:])]
    fuels = {}
    for r in rows:
        fuels.setdefault(r[0], set()).add(tuple(r)[-3:])
    beaten = lambda own, others: any(o != own and all(a <= b for a, b in zip(o, own)) for o in others)
    expected = [tuple(r)[:7] for r in rows if not beaten(tuple(r)[-3:], fuels[r[0]])]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_decimal_comma_and_rounding(spark):
    df = spark.createDataFrame([("12,5",), (" 3 ",), ("ND",), ("",), (None,), ("1,2,3",)], "s string")
    got = [r[0] for r in df.select(parse_decimal_comma("s")).collect()]
    assert got == [12.5, 3.0, None, None, None, None]
    r = spark.createDataFrame([(0.125,), (0.375,), (1.015,)], "x double")
    assert [x[0] for x in r.select(round_half_even("x")).collect()] == [0.12, 0.38, 1.01]


def test_low_null_threshold_is_inclusive():
    counts = {"": 20, "a": 1, "b": 2}
    assert v.low_null_columns(counts) == ["a"]


def test_catalog_merge_is_order_independent(spark, data_root):
    typed = v.vehicles_typed_read(spark, f"{data_root}/odd")
    once = v.merge_catalog(None, typed)
    a, b = typed.randomSplit([0.5, 0.5], seed=7)
    twice = v.merge_catalog(v.merge_catalog(None, b), a.unionByName(b))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    latest = typed.groupBy("cnit").agg(F.max("date_de_mise_a_jour").alias("latest"))
    assert once.join(latest, "cnit").where("not date_de_mise_a_jour <=> latest").isEmpty()
    assert once.select("cnit").distinct().count() == latest.count()


def test_header_map_flags(spark, data_root):
    rows = v.vehicle_header_map(spark, f"{data_root}/odd").collect()
    raw = v.read_specs(spark, f"{data_root}/odd").columns
    assert [r.raw_name for r in sorted(rows, key=lambda r: r.position)] == raw
    for r in rows:
        assert r.clean_name == v.clean_header(r.raw_name)
        assert r.kept == (r.clean_name in v.KEPT_COLUMNS)
        assert r.collides == (sum(1 for x in rows if x.clean_name == r.clean_name) > 1)
    # a made-up header with accents, a space and a dash
    assert v.clean_header("Marqué à-b") == "Marque_a_b"


def test_catalog_load_after_an_interrupted_one(spark, data_root, tmp_path):
    tables, root = f"{data_root}/odd", tmp_path / "catalog"
    before = v.vehicle_catalog_upsert(spark, tables, str(root)).count()
    (root / "v000001").mkdir()  # what an interrupted load leaves: a version folder without its success mark
    assert v.vehicle_catalog_upsert(spark, tables, str(root)).count() == before
    assert (root / "v000002" / "_SUCCESS").exists()
