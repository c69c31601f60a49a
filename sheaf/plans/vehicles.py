"""Vehicle emissions: typing, cleaning, scoring and ranking of type-approval records.

The input is the French-locale emission file as text columns (decimal commas,
two date forms).  ``typed`` parses it; ``clean_stages`` applies the cleaning in
its fixed order (column choice, text normalisation, electric and gas vehicles
removed, HC/NOx imputation from their sum, a null policy chosen from the data,
warming score).  Reports then count, average and rank vehicles by fuel and
brand.

The null policy is the one barrier: the NULL counts of the imputed table (one
small aggregate row) decide which columns must be present.  Everything else is
narrow or a grouped aggregation.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.functions.numbers import parse_decimal_comma, parse_decimal_comma_long
from sheaf.operators import stats
from sheaf.operators.frame import ascii_fold, ascii_fold_headers, normalize_headers, union_aligned
from sheaf.operators.ranking import unbeaten
from sheaf.session import fresh_output_dir, materialize
from sheaf.sources.csv import read_delimited
from sheaf.sources.tables import read_table, spread_small

TEXT_COLUMNS = ["cnit", "marque", "libelle_modele", "description_commerciale", "groupe",
                "energie", "gamme", "type_de_boite", "bonus_malus"]
LONG_COLUMNS = ["nombre_rapports", "bareme_bonus_malus", "masse_om_min", "prix_vehicule"]
DATE_COLUMNS = ["date_de_mise_a_jour"]
# Column order of the file.
FILE_COLUMNS = [
    "cnit", "marque", "libelle_modele", "description_commerciale", "groupe", "energie", "gamme",
    "type_de_boite", "nombre_rapports", "puissance_maximale", "puissance_nominale_electrique",
    "rapport_poids_puissance", "conso_basse_vitesse_min", "conso_basse_vitesse_max",
    "conso_vitesse_mixte_min", "conso_vitesse_mixte_max", "conso_elec_min", "autonomie_elec_min",
    "co2_basse_vitesse_min", "essai_co2_type_1", "essai_hc", "essai_nox", "essai_hcnox",
    "essai_particules", "bonus_malus", "bareme_bonus_malus", "masse_om_min", "prix_vehicule",
    "date_de_mise_a_jour",
]
# Names of the same columns in the published text file, once cleaned.
PUBLISHED_COLUMNS = [
    "CNIT", "Marque", "Libelle_modele", "Description_Commerciale", "Groupe", "Energie", "Gamme",
    "Type_de_boite", "Nombre_rapports", "Puissance_maximale", "Puissance_nominale_electrique",
    "Rapport_poids_puissance", "Conso_basse_vitesse_Min", "Conso_basse_vitesse_Max",
    "Conso_vitesse_mixte_Min", "Conso_vitesse_mixte_Max", "Conso_elec_Min", "Autonomie_elec_Min",
    "CO2_basse_vitesse_Min", "Essai_CO2_type_1", "Essai_HC", "Essai_Nox", "Essai_HCNox",
    "Essai_particules", "Bonus_Malus", "Bareme_Bonus_Malus", "Masse_OM_Min", "Prix_vehicule",
    "Date_de_mise_a_jour",
]
# Columns the cleaning keeps (stage 2).
KEPT_COLUMNS = ["cnit", "marque", "libelle_modele", "energie", "conso_vitesse_mixte_min",
                "conso_vitesse_mixte_max", "essai_co2_type_1", "essai_hc", "essai_nox",
                "essai_hcnox", "essai_particules", "prix_vehicule", "date_de_mise_a_jour"]
ELECTRIC = "ELECTRIC"
NATURAL_GAS = "GAZ_NAT.VEH"
# Whole-cell recode applied last: non-plug-in gas hybrids are reported with diesel plug-ins.
RECODE = {"GAZ+ELEC_HNR": "ELEC+GAZOLE_HR"}
# Warming-potential weights per gas (CO2 equivalents); NOx is left out.
WARMING_WEIGHTS = {"essai_co2_type_1": 1.0, "essai_hc": 25.0}
LOW_NULL_SHARE = 0.05
# The four fuel segments the brand reports compare.
SEGMENTS = ["ELEC+ESSENC_HR", "ESS+ELEC_HNR", "ESSENCE", "ELEC+GAZOLE_HR"]

_SPARK_TYPE_NAMES = {"StringType": "string", "DoubleType": "double", "LongType": "bigint",
                     "DateType": "date", "IntegerType": "int", "BooleanType": "boolean"}


def read_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_specs")


def parse_update_date(c: Column) -> Column:
    """``YYYY-MM-DD`` or ``DD/MM/YYYY`` to a date; anything else (or an impossible date) is NULL."""
    pattern = r"(?U)^\s*(?:([0-9]{4}-[0-9]{2}-[0-9]{2})|([0-9]{2}/[0-9]{2}/[0-9]{4}))\s*$"
    iso, french = F.regexp_extract(c, pattern, 1), F.regexp_extract(c, pattern, 2)
    return (F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
            .when(french != "", F.try_to_date(french, "dd/MM/yyyy")))


def typed(raw: DataFrame, spread: bool | None = None) -> DataFrame:
    """Typed columns in file order: text kept exactly, decimal-comma numbers, dates.

    Pass ``spread`` when ``raw`` is not a plain scan (see :func:`spread_small`).
    """
    cols = []
    for name in FILE_COLUMNS:
        if name in TEXT_COLUMNS:
            cols.append(F.col(name))
        elif name in LONG_COLUMNS:
            cols.append(parse_decimal_comma_long(F.col(name)).alias(name))
        elif name in DATE_COLUMNS:
            cols.append(parse_update_date(F.col(name)).alias(name))
        else:
            cols.append(parse_decimal_comma(F.col(name)).alias(name))
    return spread_small(raw, spread).select(*cols)


def load_vehicle_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The published vehicle files at ``path``, typed, under clean names.

    The files are ``;`` separated text with decimal commas and accented French
    headers.  Every file is read by its own header, so the order of its columns
    doesn't matter; columns that a file lacks are NULL, others are ignored.
    """
    frames = [ascii_fold_headers(normalize_headers(f, " -")) for f in read_delimited(spark, path)]
    if not frames:
        frames = [spark.createDataFrame([], ", ".join(f"{c} string" for c in PUBLISHED_COLUMNS))]
    known = [f.select(*[c for c in f.columns if c in PUBLISHED_COLUMNS]) for f in frames]
    absent = [c for c in PUBLISHED_COLUMNS if not any(c in f.columns for f in known)]
    raw = union_aligned(known).withColumns({c: F.lit(None).cast("string") for c in absent})
    return typed(raw.select(*PUBLISHED_COLUMNS).toDF(*FILE_COLUMNS), spread=False).toDF(*PUBLISHED_COLUMNS)


def _text_fields(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_counts(df: DataFrame, columns: list[str] | None = None) -> dict[str, int]:
    """NULL cells per column and the row count, from one aggregate row (key ``""``)."""
    columns = columns or df.columns
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    out = {c: int(row[c]) for c in columns}
    out[""] = int(row["__n"])
    return out


def low_null_columns(counts: dict[str, int], share: float = LOW_NULL_SHARE) -> list[str]:
    """Columns whose NULL count is at most ``share`` of the rows (exactly the share counts as low).

    The comparison is exact: the share is taken as the decimal it is written as.
    """
    n = counts[""]
    limit = Fraction(str(share)) * n
    return [c for c, k in counts.items() if c and k <= limit]


def clean_stages(typed_df: DataFrame, until: int = 10, carried: tuple[str, ...] = ()) -> dict[int, DataFrame]:
    """The cleaning stages in order; ``result[k]`` is the table after stage k (4 to ``until``).

    Stage 7 needs the NULL counts of the whole imputed table before it can
    filter, so the imputed table (stage 6) is written there once as a table
    in the shared checkpoint folder: the counts and every
    later stage then read it instead of parsing the file again, and the
    parsing is not repeated inside the filters Spark would push below it.
    Stages before 7 stay lazy.  ``carried`` names further columns that go along
    as they are, without any part in the cleaning.
    """
    s2 = typed_df.select(*KEPT_COLUMNS, *carried)
    s3 = s2.select(*[F.translate(F.col(c), " -", "__").alias(c) if c in _text_fields(s2) and c not in carried
                     else F.col(c) for c in s2.columns])
    s4 = s3.where(F.col("conso_vitesse_mixte_min").isNotNull() | (F.col("energie") == ELECTRIC))
    s5 = s4.where(~F.col("energie").eqNullSafe(ELECTRIC))
    hc = F.coalesce(F.col("essai_hc"), F.col("essai_hcnox") - F.col("essai_nox"))
    s6 = s5.withColumn("essai_hc", hc).withColumn(
        "essai_nox", F.coalesce(F.col("essai_nox"), F.col("essai_hcnox") - F.col("essai_hc")))
    if until < 7:
        return {4: s4, 5: s5, 6: s6}
    s6 = materialize(s6, "vehicles_imputed")
    required = low_null_columns(null_counts(s6, [c for c in s6.columns if c not in carried]))
    s7 = s6.na.drop(how="any", subset=required) if required else s6
    s8 = s7.drop("essai_hcnox", "essai_particules")
    score = None
    parts = {}
    for col, weight in WARMING_WEIGHTS.items():
        label = "PGR_CO2" if col == "essai_co2_type_1" else "PGR_HC"
        parts[label] = F.col(col) * F.lit(weight)
    s8 = s8.withColumns(parts)
    for label in parts:
        score = F.col(label) if score is None else score + F.col(label)
    s8 = s8.withColumn("PGR_cumul", score)
    s9 = s8.where(~F.col("energie").eqNullSafe(NATURAL_GAS))
    recoded = []
    for c in s9.columns:
        if c in _text_fields(s9) and c not in carried:
            expr = F.col(c)
            for old, new in RECODE.items():
                expr = F.when(expr == old, F.lit(new)).otherwise(expr)
            recoded.append(expr.alias(c))
        else:
            recoded.append(F.col(c))
    s10 = s9.select(*recoded)
    return {4: s4, 5: s5, 6: s6, 7: s7, 8: s8, 9: s9, 10: s10}


def clean(typed_df: DataFrame) -> DataFrame:
    return clean_stages(typed_df)[10]


def _per_column(df: DataFrame, aggs: dict[str, list[Column]], columns: list[str]) -> DataFrame:
    """One aggregate pass, then one output row per column (``column`` plus named figures)."""
    exprs = []
    for c in columns:
        for name, expr in aggs.items():
            exprs.append(expr(c).alias(f"{c}@@{name}"))
    row = df.agg(*exprs)
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 *[F.col(f"`{c}@@{name}`").alias(name) for name in aggs]) for c in columns
    ])).alias("_r")).select("_r.*")
    return stacked


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.LongType, T.IntegerType, T.FloatType))]


def segments(cleaned: DataFrame) -> DataFrame:
    """Vehicles of the four fuel segments with a brand, ``segment`` added."""
    return (cleaned.where(F.col("energie").isin(*SEGMENTS) & F.col("marque").isNotNull())
            .withColumn("segment", F.col("energie")))


# ---------------------------------------------------------------- jobs

def vehicles_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(read_specs(spark, tables_dir))


def vehicles_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(vehicles_typed_read(spark, tables_dir))


def vehicle_null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = vehicles_typed_read(spark, tables_dir)
    per = _per_column(t, {"n_null": lambda c: F.count_if(F.col(c).isNull()),
                          "n_rows": lambda c: F.count(F.lit(1))}, t.columns)
    per = per.select("column", F.col("n_null").cast("long").alias("n_null"),
                     (F.lit(100.0) * F.col("n_null") / F.col("n_rows")).alias("pct"))
    w = Window.orderBy(F.col("pct").asc(), F.col("column").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("long"))


def classify_columns_by_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = clean_stages(vehicles_typed_read(spark, tables_dir))
    before = _per_column(st[6], {"n_null_before": lambda c: F.count_if(F.col(c).isNull()),
                                 "n": lambda c: F.count(F.lit(1))}, st[6].columns)
    after = _per_column(st[7], {"n_null_after": lambda c: F.count_if(F.col(c).isNull())},
                        st[6].columns)
    j = before.join(after, "column")
    threshold = F.lit(LOW_NULL_SHARE) * F.col("n")
    return j.select(
        "column", F.col("n_null_before").cast("long").alias("n_null_before"),
        threshold.alias("threshold"),
        F.when(F.col("n_null_before") <= threshold, "low").otherwise("high").alias("class_before"),
        F.col("n_null_after").cast("long").alias("n_null_after"),
        F.when(F.col("n_null_after") <= threshold, "low").otherwise("high").alias("class_after"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = vehicles_typed_read(spark, tables_dir)
    per = _per_column(t, {"n_non_null": lambda c: F.count(F.col(c)),
                          "n_rows": lambda c: F.count(F.lit(1))}, t.columns)
    meta = [(f.name, i, _SPARK_TYPE_NAMES.get(type(f.dataType).__name__, f.dataType.simpleString()))
            for i, f in enumerate(t.schema.fields)]
    pos = F.create_map(*[x for name, i, _ in meta for x in (F.lit(name), F.lit(i))])
    typ = F.create_map(*[x for name, _, ty in meta for x in (F.lit(name), F.lit(ty))])
    return per.select("column", pos[F.col("column")].cast("int").alias("position"),
                      typ[F.col("column")].alias("type"),
                      F.col("n_non_null").cast("long").alias("n_non_null"),
                      F.col("n_rows").cast("long").alias("n_rows"))


def sparse_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s7 = clean_stages(vehicles_typed_read(spark, tables_dir))[7]
    cols = _numeric_columns(s7)
    per = _per_column(s7, {"nulls": lambda c: F.count_if(F.col(c).isNull()),
                           "zeros": lambda c: F.count_if(F.col(c) == 0),
                           "present": lambda c: F.count(F.col(c)),
                           "n": lambda c: F.count(F.lit(1))}, cols)
    return per.select(
        "column",
        (F.lit(100.0) * F.col("nulls") / F.col("n")).alias("pct_null"),
        (F.lit(100.0) * F.col("zeros") / F.col("n")).alias("pct_zero"),
        F.when(F.col("present") > 0, F.lit(100.0) * F.col("zeros") / F.col("present"))
        .alias("pct_zero_of_present"))


def _ranked_counts(df: DataFrame, key: str) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("n_vehicles"))
    w = Window.orderBy(F.col("n_vehicles").desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))


def brand_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked_counts(vehicles_clean(spark, tables_dir), "marque")


def fuel_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranked_counts(clean_stages(vehicles_typed_read(spark, tables_dir))[8], "energie")


def pollutant_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = vehicles_clean(spark, tables_dir)
    per = _per_column(c, {"min_value": lambda x: F.min(F.col(x)).cast("double"),
                          "max_value": lambda x: F.max(F.col(x)).cast("double"),
                          "n_non_null": lambda x: F.count(F.col(x))}, _numeric_columns(c))
    return per.select("column", "min_value", "max_value",
                      F.col("n_non_null").cast("long").alias("n_non_null"))


def electric_column_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s4 = clean_stages(vehicles_typed_read(spark, tables_dir), until=4)[4]
    ev = s4.where(F.col("energie") == ELECTRIC)
    per = _per_column(ev, {"n_non_null": lambda c: F.count(F.col(c)),
                           "n_rows": lambda c: F.count(F.lit(1))}, s4.columns)
    return per.select("column", F.col("n_non_null").cast("long").alias("n_non_null"),
                      F.col("n_rows").cast("long").alias("n_rows"))


def unimputed_nox_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s6 = clean_stages(vehicles_typed_read(spark, tables_dir))[6]
    return s6.where(F.col("essai_nox").isNull())


def fuel_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = vehicles_clean(spark, tables_dir)
    return c.where(F.col("energie").isNotNull()).groupBy("energie").agg(
        F.avg("PGR_cumul").alias("mean_pgr_cumul"), F.avg("essai_nox").alias("mean_nox"),
        F.count(F.lit(1)).cast("long").alias("n_vehicles"))


def fuel_brand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = segments(vehicles_clean(spark, tables_dir))
    counts = seg.groupBy("segment", "marque").agg(F.count(F.lit(1)).cast("long").alias("n_vehicles"))
    w = Window.partitionBy("segment").orderBy(F.col("n_vehicles").desc(), F.col("marque").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))


def segment_brand_score_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = segments(vehicles_clean(spark, tables_dir))
    means = seg.groupBy("segment", "marque").agg(F.avg("PGR_cumul").alias("mean_pgr_cumul"))
    w = Window.partitionBy("segment").orderBy(F.col("mean_pgr_cumul").asc_nulls_last(),
                                              F.col("marque").asc())
    return means.withColumn("rank", F.row_number().over(w).cast("long"))


def segment_mean_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg = segments(vehicles_clean(spark, tables_dir))
    return stats.normal_mean_ci(seg, ["segment", "marque"], "PGR_cumul")


def segment_score_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median warming score per fuel segment and brand (linear interpolation), with the count."""
    seg = segments(vehicles_clean(spark, tables_dir))
    found = stats.group_quantiles_ranged(seg, ["segment", "marque"], "PGR_cumul", probs=(0.5,), names=("median",))
    groups = seg.select("segment", "marque").distinct()  # those without a score have no median
    return groups.join(found, ["segment", "marque"], "left").select("segment", "marque", F.coalesce("n", F.lit(0)).alias("n"), "median")


def segment_mean_bootstrap_ci(spark: SparkSession, tables_dir: str, resamples: int = 1000,
                              seed: int = 0) -> DataFrame:
    seg = segments(vehicles_clean(spark, tables_dir))
    return stats.bootstrap_mean_ci(seg, ["segment", "marque"], "PGR_cumul",
                                   resamples=resamples, seed=seed)


def segment_top_brands(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    seg = segments(vehicles_clean(spark, tables_dir))
    agg = seg.groupBy("segment", "marque").agg(
        F.count(F.lit(1)).cast("long").alias("n_vehicles"),
        F.avg("PGR_cumul").alias("mean_pgr_cumul"))
    w = Window.partitionBy("segment").orderBy(F.col("n_vehicles").desc(), F.col("marque").asc())
    return agg.withColumn("is_top", F.row_number().over(w) <= k)


def least_polluting(cleaned: DataFrame) -> DataFrame:
    """Vehicles that none of the same fuel beats on warming score, NOx and price together.

    Score and NOx are compared after rounding to 3 decimals.  Vehicles equal
    on all three stay side by side; those with a missing figure are left out.
    """
    compared = {"_score": F.round("PGR_cumul", 3), "_nox": F.round("essai_nox", 3), "_price": F.col("prix_vehicule")}
    chosen = unbeaten(materialize(cleaned.withColumns(compared), "vehicles_compared"), "energie", list(compared))
    return chosen.select("energie", "cnit", "marque", "libelle_modele", "PGR_cumul", "essai_nox", "prix_vehicule")


def least_polluting_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_polluting(vehicles_clean(spark, tables_dir))


#: Levels of the price report and the columns that each groups by.
PRICE_REPORT_LEVELS = {"gamme_energie": ["gamme", "energie"], "gamme": ["gamme"], "energie": ["energie"], "all": []}


def type_price_report(cleaned: DataFrame) -> DataFrame:
    """Number, price quartiles and mean emissions of vehicles per range and fuel, with subtotals.

    ``cleaned`` holds the cleaned vehicles with their ``gamme``.  A level's
    name tells a subtotal from a group whose range or fuel is NULL.  Vehicles
    are first summed per range, fuel and price, so that the subtotals and the
    quartiles handle counts instead of vehicles.
    """
    sums = [F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{name}_{c}") for c in ("PGR_cumul", "essai_nox")
                                            for name, f in (("sum", F.sum), ("n", F.count))]]
    priced = cleaned.groupBy("gamme", "energie", "prix_vehicule").agg(*sums)
    levels = priced.select("*", F.explode(F.array(*[F.lit(name) for name in PRICE_REPORT_LEVELS])).alias("level"))
    grouped_by = lambda c: F.col("level").isin(*[name for name, columns in PRICE_REPORT_LEVELS.items() if c in columns])
    levels = levels.withColumns({c: F.when(grouped_by(c), F.col(c)) for c in ("gamme", "energie")})
    mean = lambda c: (F.sum(f"sum_{c}") / F.nullif(F.sum(f"n_{c}"), F.lit(0)))
    report = levels.groupBy("level", "gamme", "energie").agg(
        F.sum("n").alias("n_vehicles"), F.percentile("prix_vehicule", [0.25, 0.5, 0.75], F.col("n")).alias("q"),
        mean("PGR_cumul").alias("mean_pgr_cumul"), mean("essai_nox").alias("mean_nox"))
    # One row per group is left, and every level adds up to all vehicles.
    share = F.col("n_vehicles") / F.sum("n_vehicles").over(Window.partitionBy("level"))
    return report.select(
        "level", "gamme", "energie", "n_vehicles", share.alias("share"),
        *[F.get("q", F.lit(i)).alias(name) for i, name in enumerate(("price_q1", "price_median", "price_q3"))], "mean_pgr_cumul", "mean_nox")


def vehicle_type_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed_df = vehicles_typed_read(spark, tables_dir)
    return type_price_report(clean_stages(typed_df, carried=("gamme",))[10])


def comparable_scores(cleaned: DataFrame) -> DataFrame:
    """Brands' warming scores as if all sold the same vehicles.

    The score is predicted from fuel, brand, mass (tonnes) and power (100 kW)
    by ridge regression with a free constant.  A brand's comparable score is
    the mean prediction over all vehicles as if each had this brand; brands
    with few vehicles stay close to the others.  Spark sums the products of the
    features per brand and fuel; the driver solves for one number per brand and
    fuel.
    """
    x = {"m": F.col("masse_om_min") / 1000, "p": F.col("puissance_maximale") / 100, "y": F.col("PGR_cumul")}
    rows = cleaned.select("marque", "energie", *[c.alias(n) for n, c in x.items()]).na.drop()
    pairs = ["m", "p", "y", "mm", "mp", "pp", "my", "py"]
    sums = rows.groupBy("marque", "energie").agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(F.col(pair[0]) * (F.col(pair[1]) if len(pair) > 1 else 1)).alias(pair) for pair in pairs]).orderBy("marque", "energie").toPandas()
    brands, brand = np.unique(sums["marque"].to_numpy(str), return_inverse=True)
    fuels, fuel = np.unique(sums["energie"].to_numpy(str), return_inverse=True)
    # Columns: constant, fuels, brands, mass, power.
    size = 1 + len(fuels) + len(brands) + 2
    ones = np.zeros((len(sums), size))
    every = np.arange(len(sums))
    ones[every, 0] = ones[every, 1 + fuel] = ones[every, 1 + len(fuels) + brand] = 1
    get = lambda name: sums[name].to_numpy(float)
    gram = ones.T @ (ones * get("n")[:, None])
    for at, own in ((-2, "m"), (-1, "p")):
        gram[at, :] += get(own) @ ones
        gram[:, at] += ones.T @ get(own)
    gram[-2, -2], gram[-1, -1], gram[-2, -1], gram[-1, -2] = (get(c).sum() for c in ("mm", "pp", "mp", "mp"))
    target = ones.T @ get("y")
    target[-2:] = get("my").sum(), get("py").sum()
    schema = "marque string, n_vehicles bigint, mean_pgr_cumul double, comparable_pgr_cumul double"
    if not len(sums):
        return cleaned.sparkSession.createDataFrame([], schema)
    found = np.linalg.solve(gram + np.diag([0.0] + [1.0] * (size - 1)), target)
    n = np.bincount(brand, get("n"))
    others = found.copy()
    others[1 + len(fuels) : -2] = 0
    usual = gram[0] @ others / n.sum()
    scores = zip(brands.tolist(), n.astype(int).tolist(), (np.bincount(brand, get("y")) / n).tolist(), (usual + found[1 + len(fuels) : -2]).tolist())
    return cleaned.sparkSession.createDataFrame(list(scores), schema)


def brand_score_comparable(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed_df = vehicles_typed_read(spark, tables_dir)
    return comparable_scores(clean_stages(typed_df, carried=("masse_om_min", "puissance_maximale"))[10])


def vehicle_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_specs(spark, tables_dir)
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(F.sum("_n").cast("long").alias("n_rows"),
                      F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows"),
                      F.count_distinct("cnit").cast("long").alias("n_cnit"))


# ---------------------------------------------------------------- catalog

def latest_records(typed_df: DataFrame) -> DataFrame:
    """For each cnit, the distinct rows carrying its latest update date.

    NULL dates rank below every date.  A per-cnit maximum (combined map-side)
    is joined back, so a cnit with very many rows never lands in one window.
    """
    latest = typed_df.groupBy("cnit").agg(F.max("date_de_mise_a_jour").alias("_latest"))
    j = typed_df.join(latest, "cnit")
    keep = F.col("date_de_mise_a_jour").eqNullSafe(F.col("_latest"))
    return j.where(keep).select(*typed_df.columns).distinct()


def merge_catalog(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new records into a catalog: later update dates replace earlier ones.

    The merge is a union followed by :func:`latest_records`, so loading the
    same rows twice, in any order or split, gives the same catalog.
    """
    both = incoming if current is None else current.unionByName(incoming)
    return latest_records(both)


def vehicle_catalog_upsert(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Merge the typed file into the catalog table at ``catalog_dir`` and return the new catalog.

    Each load writes a new version folder; the newest complete version is the
    catalog, so an interrupted load leaves the previous one intact.
    """
    root = catalog_dir or fresh_output_dir(spark, "vehicle_catalog")
    incoming = vehicles_typed_read(spark, tables_dir)
    current = _read_latest_version(spark, root)
    merged = merge_catalog(current, incoming)
    target = f"{root}/v{_next_version(spark, root):06d}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _versions(spark: SparkSession, root: str, finished: bool = True) -> list[int]:
    """Numbers of the version folders, without those of interrupted loads unless ``finished`` is false."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        ok = not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        if name.startswith("v") and name[1:].isdigit() and ok:
            out.append(int(name[1:]))
    return sorted(out)


def _next_version(spark: SparkSession, root: str) -> int:
    v = _versions(spark, root, finished=False)
    return (v[-1] + 1) if v else 0


def _read_latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    v = _versions(spark, root)
    return spark.read.parquet(f"{root}/v{v[-1]:06d}") if v else None


# ---------------------------------------------------------------- header map

def clean_header(name: str) -> str:
    """A header as the cleaning names it: spaces and ``-`` become ``_``, accents removed."""
    return ascii_fold(name.replace(" ", "_").replace("-", "_"))


def vehicle_header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw header, cleaned ASCII name, collision flag and whether the cleaning keeps it.

    Built from the file's schema (one row per column); the column count bounds it.
    """
    raw = read_specs(spark, tables_dir)
    rows = [(i, name, clean_header(name)) for i, name in enumerate(raw.columns)]
    df = spark.createDataFrame(rows, "position int, raw_name string, clean_name string")
    w = Window.partitionBy("clean_name")
    return df.select(
        "position", "raw_name", "clean_name",
        (F.count(F.lit(1)).over(w) > 1).alias("collides"),
        F.col("clean_name").isin(*KEPT_COLUMNS).alias("kept"),
        (F.col("raw_name") != F.col("clean_name")).alias("renamed"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the ``vehicle_specs`` table stating what the jobs
# return; the select lists are generated from the column lists above.

_WS = r"[\s\p{Z}\x{85}]"


def _sql_trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_double(col: str) -> str:
    t = _sql_trim(col)
    return (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(,[0-9]+)?') "
            f"THEN CAST(replace({t}, ',', '.') AS DOUBLE) END")


def _sql_long(col: str) -> str:
    d = _sql_double(col)
    return f"CASE WHEN ({d}) = floor({d}) THEN CAST({d} AS BIGINT) END"


def _sql_date(col: str) -> str:
    t = _sql_trim(col)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def _typed_select() -> str:
    out = []
    for c in FILE_COLUMNS:
        if c in TEXT_COLUMNS:
            out.append(c)
        elif c in LONG_COLUMNS:
            out.append(f"{_sql_long(c)} AS {c}")
        elif c in DATE_COLUMNS:
            out.append(f"{_sql_date(c)} AS {c}")
        else:
            out.append(f"{_sql_double(c)} AS {c}")
    return ",\n  ".join(out)


_KEPT_TEXT = ["cnit", "marque", "libelle_modele", "energie"]
_S6_COLUMNS = KEPT_COLUMNS
_CLEAN_TEXT = _KEPT_TEXT


def _stage_ctes() -> str:
    s3 = ", ".join(f"replace(replace({c}, ' ', '_'), '-', '_') AS {c}" if c in _KEPT_TEXT else c
                   for c in KEPT_COLUMNS)
    counts = ", ".join(f"count(*) - count({c}) AS nn_{c}" for c in _S6_COLUMNS)
    keep = " AND ".join(f"({c} IS NOT NULL OR nn_{c} * 20 > n)" for c in _S6_COLUMNS)
    s8_cols = [c for c in KEPT_COLUMNS if c not in ("essai_hcnox", "essai_particules")]
    s10 = ", ".join(f"CASE WHEN {c} = 'GAZ+ELEC_HNR' THEN 'ELEC+GAZOLE_HR' ELSE {c} END AS {c}"
                    if c in _CLEAN_TEXT else c for c in s8_cols + ["PGR_CO2", "PGR_HC", "PGR_cumul"])
    return f"""typed AS (SELECT
  {_typed_select()}
  FROM vehicle_specs),
s3 AS (SELECT {s3} FROM typed),
s4 AS (SELECT * FROM s3 WHERE conso_vitesse_mixte_min IS NOT NULL OR energie = 'ELECTRIC'),
s5 AS (SELECT * FROM s4 WHERE energie IS DISTINCT FROM 'ELECTRIC'),
s6a AS (SELECT * REPLACE (coalesce(essai_hc, essai_hcnox - essai_nox) AS essai_hc) FROM s5),
s6 AS (SELECT * REPLACE (coalesce(essai_nox, essai_hcnox - essai_hc) AS essai_nox) FROM s6a),
cnt AS (SELECT count(*) AS n, {counts} FROM s6),
s7 AS (SELECT s6.* FROM s6, cnt WHERE {keep}),
s8 AS (SELECT {", ".join(s8_cols)}, essai_co2_type_1 * 1.0 AS PGR_CO2, essai_hc * 25.0 AS PGR_HC,
              essai_co2_type_1 * 1.0 + essai_hc * 25.0 AS PGR_cumul FROM s7),
s9 AS (SELECT * FROM s8 WHERE energie IS DISTINCT FROM 'GAZ_NAT.VEH'),
clean AS (SELECT {s10} FROM s9),
seg AS (SELECT *, energie AS segment FROM clean
        WHERE energie IN ({", ".join("'" + x + "'" for x in SEGMENTS)}) AND marque IS NOT NULL)"""


def _unpivot(source: str, columns: list[str], figures: dict[str, str]) -> str:
    parts = []
    for c in columns:
        vals = ", ".join(f"{expr.format(c=c)} AS {name}" for name, expr in figures.items())
        parts.append(f"SELECT '{c}' AS \"column\", {vals} FROM {source}")
    return "\nUNION ALL\n".join(parts)


_CLEAN_NUMERIC = ["conso_vitesse_mixte_min", "conso_vitesse_mixte_max", "essai_co2_type_1", "essai_hc",
                  "essai_nox", "prix_vehicule", "PGR_CO2", "PGR_HC", "PGR_cumul"]
_S7_NUMERIC = ["conso_vitesse_mixte_min", "conso_vitesse_mixte_max", "essai_co2_type_1", "essai_hc",
               "essai_nox", "essai_hcnox", "essai_particules", "prix_vehicule"]

VEHICLES_TYPED_READ_SQL = f"SELECT\n  {_typed_select()}\nFROM vehicle_specs"

VEHICLES_CLEAN_SQL = f"WITH {_stage_ctes()}\nSELECT * FROM clean"

BRAND_VALUE_COUNTS_SQL = f"""WITH {_stage_ctes()}
SELECT marque, n_vehicles, row_number() OVER (ORDER BY n_vehicles DESC, marque) AS rank
FROM (SELECT marque, count(*) AS n_vehicles FROM clean WHERE marque IS NOT NULL GROUP BY marque)"""

FUEL_VALUE_COUNTS_SQL = f"""WITH {_stage_ctes()}
SELECT energie, n_vehicles, row_number() OVER (ORDER BY n_vehicles DESC, energie) AS rank
FROM (SELECT energie, count(*) AS n_vehicles FROM s8 WHERE energie IS NOT NULL GROUP BY energie)"""

FUEL_MEANS_SQL = f"""WITH {_stage_ctes()}
SELECT energie, avg(PGR_cumul) AS mean_pgr_cumul, avg(essai_nox) AS mean_nox, count(*) AS n_vehicles
FROM clean WHERE energie IS NOT NULL GROUP BY energie"""

FUEL_BRAND_COUNTS_SQL = f"""WITH {_stage_ctes()}
SELECT segment, marque, n_vehicles,
       row_number() OVER (PARTITION BY segment ORDER BY n_vehicles DESC, marque) AS rank
FROM (SELECT segment, marque, count(*) AS n_vehicles FROM seg GROUP BY segment, marque)"""

SEGMENT_BRAND_SCORE_RANKING_SQL = f"""WITH {_stage_ctes()}
SELECT segment, marque, mean_pgr_cumul,
       row_number() OVER (PARTITION BY segment ORDER BY mean_pgr_cumul ASC NULLS LAST, marque) AS rank
FROM (SELECT segment, marque, avg(PGR_cumul) AS mean_pgr_cumul FROM seg GROUP BY segment, marque)"""

SEGMENT_MEAN_CI_SQL = f"""WITH {_stage_ctes()}
SELECT segment, marque, n, mean,
       CASE WHEN n >= 2 THEN mean - 1.96 * s / sqrt(n) END AS lo,
       CASE WHEN n >= 2 THEN mean + 1.96 * s / sqrt(n) END AS hi
FROM (SELECT segment, marque, count(PGR_cumul) AS n, avg(PGR_cumul) AS mean, stddev_samp(PGR_cumul) AS s
      FROM seg GROUP BY segment, marque)"""

SEGMENT_TOP_BRANDS_SQL = f"""WITH {_stage_ctes()}
SELECT segment, marque, n_vehicles, mean_pgr_cumul,
       row_number() OVER (PARTITION BY segment ORDER BY n_vehicles DESC, marque) <= 3 AS is_top
FROM (SELECT segment, marque, count(*) AS n_vehicles, avg(PGR_cumul) AS mean_pgr_cumul
      FROM seg GROUP BY segment, marque)"""

POLLUTANT_MIN_MAX_SQL = f"""WITH {_stage_ctes()}
""" + _unpivot("clean", _CLEAN_NUMERIC, {"min_value": "CAST(min({c}) AS DOUBLE)",
                                          "max_value": "CAST(max({c}) AS DOUBLE)",
                                          "n_non_null": "count({c})"})

UNIMPUTED_NOX_ROWS_SQL = f"WITH {_stage_ctes()}\nSELECT * FROM s6 WHERE essai_nox IS NULL"

ELECTRIC_COLUMN_COUNTS_SQL = f"""WITH {_stage_ctes()}
""" + _unpivot("(SELECT * FROM s4 WHERE energie = 'ELECTRIC')", KEPT_COLUMNS,
               {"n_non_null": "count({c})", "n_rows": "count(*)"})

VEHICLE_DUPLICATES_SQL = f"""
SELECT CAST(sum(k) AS BIGINT) AS n_rows, CAST(sum(k - 1) AS BIGINT) AS duplicate_rows,
       count(DISTINCT cnit) AS n_cnit
FROM (SELECT cnit, count(*) AS k FROM vehicle_specs GROUP BY {", ".join(FILE_COLUMNS)})"""

VEHICLE_NULL_PERCENTAGES_SQL = f"""WITH typed AS (SELECT
  {_typed_select()}
  FROM vehicle_specs),
per AS (""" + _unpivot("typed", FILE_COLUMNS, {"n_null": "count(*) - count({c})", "n": "count(*)"}) + """)
SELECT "column", n_null, 100.0 * n_null / n AS pct,
       row_number() OVER (ORDER BY 100.0 * n_null / n, "column") AS rank
FROM per"""

CLASSIFY_COLUMNS_BY_NULLS_SQL = f"""WITH {_stage_ctes()},
b AS (""" + _unpivot("s6", KEPT_COLUMNS, {"n_null_before": "count(*) - count({c})", "n": "count(*)"}) + """),
a AS (""" + _unpivot("s7", KEPT_COLUMNS, {"n_null_after": "count(*) - count({c})"}) + """)
SELECT b."column", b.n_null_before, 0.05 * b.n AS threshold,
       CASE WHEN b.n_null_before <= 0.05 * b.n THEN 'low' ELSE 'high' END AS class_before,
       a.n_null_after,
       CASE WHEN a.n_null_after <= 0.05 * b.n THEN 'low' ELSE 'high' END AS class_after
FROM b JOIN a USING ("column")"""

SPARSE_COLUMN_REPORT_SQL = f"""WITH {_stage_ctes()},
per AS (""" + _unpivot("s7", _S7_NUMERIC, {"nulls": "count(*) - count({c})",
                                            "zeros": "count(*) FILTER (WHERE {c} = 0)",
                                            "present": "count({c})", "n": "count(*)"}) + """)
SELECT "column", 100.0 * nulls / n AS pct_null, 100.0 * zeros / n AS pct_zero,
       CASE WHEN present > 0 THEN 100.0 * zeros / present END AS pct_zero_of_present
FROM per"""

VEHICLE_CATALOG_UPSERT_SQL = f"""WITH typed AS (SELECT
  {_typed_select()}
  FROM vehicle_specs),
latest AS (SELECT cnit, max(date_de_mise_a_jour) AS d FROM typed GROUP BY cnit)
SELECT DISTINCT typed.* FROM typed JOIN latest USING (cnit)
WHERE typed.date_de_mise_a_jour IS NOT DISTINCT FROM latest.d"""

_DUCK_TYPE_NAMES = {c: ("string" if c in TEXT_COLUMNS else "bigint" if c in LONG_COLUMNS
                        else "date" if c in DATE_COLUMNS else "double") for c in FILE_COLUMNS}

TABLE_PROFILE_SQL = f"""WITH typed AS (SELECT
  {_typed_select()}
  FROM vehicle_specs)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({i} AS INTEGER) AS position, '{_DUCK_TYPE_NAMES[c]}' AS type, "
    f"count({c}) AS n_non_null, count(*) AS n_rows FROM typed" for i, c in enumerate(FILE_COLUMNS))

SEGMENT_SCORE_MEDIAN_SQL = f"""WITH {_stage_ctes()}
SELECT segment, marque, count(PGR_cumul) AS n, quantile_cont(PGR_cumul, 0.5) AS median
FROM seg GROUP BY segment, marque"""
