"""Landed fact exports made fit for use: compared with their source sheets, and repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.text import ustrip
from sheaf.plans.exports import read_exports
from sheaf.plans.reimbursement import LEVEL_CODE_LENGTH, YEARS, class_facts, read_sheet_rows
from sheaf.session import fresh_output_dir, materialize

#: A fund's export of one class level; a ``_bis`` file is a later version of it.
EXPORT_FILE = r"^(.*)/REMB_ATC([2-5])_2021_2024(_bis)?\.csv$"
FIGURES = ["base", "boxes", "amount"]
FACT = ["fund", "level", "code", "label", "rate", "month"]
#: Sums that differ by no more than this are equal.
TOLERANCE = 0.005


def exported_lines(exports: DataFrame) -> DataFrame:
    """Lines of files named like class exports, with ``fund``, ``level`` and whether the file is a later version."""
    part = lambda i: F.regexp_extract("export_file", EXPORT_FILE, i)
    return exports.where(F.col("export_file").rlike(EXPORT_FILE)).withColumns(
        {"fund": part(1), "level": F.concat(F.lit("atc"), part(2)), "is_later": part(3) != ""})


def source_differences(facts: DataFrame, exports: DataFrame) -> DataFrame:
    """Where an export and the facts of its fund's sheets disagree, per file, code, rate and month.

    ``missing`` figures are in the sheets only, ``extra`` ones in the file
    only; ``changed`` ones differ by more than ``TOLERANCE`` or lack a value on
    one side.  Facts of a fund and level without any file are ``missing`` from
    a NULL file.  Both sides are summed first and then put together by one
    grouping, so repeated lines never multiply.
    """
    lines = exported_lines(exports)
    files = lines.select("fund", "level", "export_file").distinct()
    key = ["fund", "level", "export_file", "code", "rate", "month"]
    source = facts.groupBy("fund", "level", "code", "rate", "month").agg(*[F.sum(f).alias(f) for f in FIGURES])
    source = source.join(files, ["fund", "level"], "left")
    side = lambda df, name: df.select(*key, *FIGURES, F.lit(name).alias("side"))
    both = side(lines, "file").unionByName(side(source, "sheet"))
    sums = both.groupBy(*key).agg(
        F.max(F.col("side") == "file").alias("in_file"), F.max(F.col("side") == "sheet").alias("in_sheet"),
        *[F.sum(F.when(F.col("side") == s, F.col(f))).alias(f"{s}_{f}") for f in FIGURES for s in ("file", "sheet")])
    differs = F.lit(False)
    for f in FIGURES:
        a, b = F.col(f"file_{f}"), F.col(f"sheet_{f}")
        differs = differs | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False))
    status = F.when(~F.col("in_file"), "missing").when(~F.col("in_sheet"), "extra").when(differs, "changed")
    return sums.withColumn("status", status).where("status is not null").select(
        *key, "status", *[f"{s}_{f}" for f in FIGURES for s in ("file", "sheet")])


def _percentage(rate: Column) -> Column:
    """``65%`` as 0.65; NULL for anything else."""
    number = F.regexp_extract(rate, r"(?U)^\s*([0-9]+(?:[.,][0-9]+)?)\s*%\s*$", 1)
    return F.when(number != "", F.translate(number, ",", ".").try_cast("double") / 100)


def repaired_facts(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One clean row per fact, and the lines that cannot be repaired with the reason.

    A later version of a file replaces it whole.  Codes and labels lose white
    space at both ends.  Lines whose code has the wrong length for their level
    go (``code_length``).  A missing label takes the one that the other lines
    give its code, if they agree.  Lines of the same fact become one; if two
    figures contradict each other, all its lines go (``contradiction``).  A
    missing amount becomes base times rate.
    """
    lines = exported_lines(exports)
    newest = lines.groupBy("fund", "level").agg(F.max("is_later").alias("is_later"))
    lines = lines.join(newest, ["fund", "level", "is_later"], "left_semi").withColumns({"code": ustrip("code"), "label": ustrip("label")})
    length = F.element_at(F.create_map(*[F.lit(x) for pair in LEVEL_CODE_LENGTH.items() for x in pair]), F.col("level"))
    lines = materialize(lines.withColumn("fits", F.coalesce(F.length("code") == length, F.lit(False))), "export_lines")
    sound = lines.where("fits")
    known = sound.groupBy("fund", "level", "code").agg(F.min("label").alias("only"), F.max("label").alias("last")).where("only = last")
    named = sound.join(known.drop("last"), ["fund", "level", "code"], "left").withColumn("label", F.coalesce("label", "only")).drop("only")

    merged = named.groupBy(*FACT).agg(*[f(c).alias(f"{name}_{c}") for c in FIGURES for name, f in (("min", F.min), ("max", F.max))])
    agrees = F.lit(True)
    for c in FIGURES:
        agrees = agrees & F.col(f"min_{c}").eqNullSafe(F.col(f"max_{c}"))
    amount = F.coalesce("min_amount", F.col("min_base") * _percentage(F.col("rate")))
    clean = merged.where(agrees).select(
        *FACT, F.col("min_base").alias("base"), amount.alias("amount"), F.col("min_boxes").alias("boxes"),
        (F.col("min_amount").isNull() & amount.isNotNull()).alias("amount_filled"))

    refused = merged.where(~agrees).select(*[F.col(c).alias(f"_{c}") for c in FACT])
    same = F.lit(True)
    for c in FACT:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    columns = ["export_file", "line_no", *FACT, *FIGURES]
    set_aside = lines.where("not fits").select(*columns, F.lit("code_length").alias("reason")).unionByName(
        named.join(refused, same, "left_semi").select(*columns, F.lit("contradiction").alias("reason")))
    return clean, set_aside


# ---------------------------------------------------------------- jobs

def export_source_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the landed exports that are missing, extra or changed against the report sheets."""
    return source_differences(class_facts(read_sheet_rows(spark, tables_dir), years=YEARS), read_exports(spark, tables_dir))


def export_facts_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the repaired facts and the lines set aside; return the facts as read back."""
    target = output_dir or fresh_output_dir(spark, "export_facts_repair")
    clean, set_aside = repaired_facts(read_exports(spark, tables_dir))
    clean.write.mode("errorifexists").parquet(f"{target}/facts")
    set_aside.write.mode("errorifexists").parquet(f"{target}/set_aside")
    return spark.read.parquet(f"{target}/facts")
