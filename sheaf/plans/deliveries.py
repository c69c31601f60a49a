"""Delivered workbook files: what can be read, what cannot, and the facts of what can."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.plans.reimbursement import (
    CLASS_LEVELS,
    FACT_KEYS,
    HEADER_ROW,
    WORKBOOK_PATTERN,
    class_facts,
    with_sheet_attributes,
    write_level_csv,
)
from sheaf.session import fresh_output_dir
from sheaf.sources.tables import needs_spread, read_table, spread_small
from sheaf.sources.xlsx import scan_workbooks


def newest_files(files: DataFrame) -> DataFrame:
    """Of the files delivered under one path, the one with the largest ``file_id``."""
    newest = files.groupBy("path").agg(F.max("file_id").alias("file_id"))
    return files.join(newest, ["path", "file_id"], "left_semi")


def load_delivery(files: DataFrame, target: str, levels: list[str] = CLASS_LEVELS) -> DataFrame:
    """Build the monthly class facts of a delivery from every sheet that can be read.

    ``files`` needs ``file_id``, ``path`` (``{fund}/{year}_{head|tail}.xlsx``)
    and ``content``.  Each newest file is decoded once, into ``{target}/sheets``.
    A fund, year and level is loaded if the sheets of both halves are readable;
    a broken sheet or file affects nothing else.  Below ``target`` this writes
    ``facts`` (Parquet), ``csv/{level}`` and ``errors`` (files and sheets set
    aside, with the reason).

    Returns one row per fund, year and level with its status, number of facts
    and totals.
    """
    spark = files.sparkSession
    spread_small(newest_files(files), needs_spread(files)).transform(scan_workbooks).write.mode("errorifexists").parquet(f"{target}/sheets")
    scanned = spark.read.parquet(f"{target}/sheets")
    scanned.where(F.col("reason").isNotNull()).select("path", "sheet", "reason", F.col("error").alias("message")) \
        .write.mode("errorifexists").parquet(f"{target}/errors")
    sheets = scanned.where(F.col("reason").isNull()).withColumnRenamed("path", "workbook")

    years = [row[0] for row in with_sheet_attributes(sheets.select("workbook", "sheet")).select("year").distinct().collect()
             if row[0] is not None]
    rows = sheets.where(F.col("row_num").isNotNull()).select("workbook", "sheet", "row_num", "cells")
    class_facts(rows, levels, years, spread=False, by_year=True).write.mode("errorifexists").parquet(f"{target}/facts")
    facts = spark.read.parquet(f"{target}/facts")
    # Sheets of two years may name the same month; the exports have one line for it.
    exported = facts.groupBy(*FACT_KEYS).agg(*[F.sum(m).alias(m) for m in ("base", "boxes", "amount")])
    write_level_csv(exported, f"{target}/csv", levels)

    named = F.regexp_extract("path", WORKBOOK_PATTERN, 2)
    expected = files.select("path").distinct().where(named != "").select(
        F.substring_index("path", "/", 1).alias("fund"), named.cast("int").alias("year")).distinct().withColumn(
        "level", F.explode(F.array(*map(F.lit, levels))))
    readable = with_sheet_attributes(sheets.select("workbook", "sheet").distinct())
    halves = readable.groupBy("fund", "year", F.col("kind").alias("level")).agg(F.count_distinct("half").alias("halves"))
    totals = facts.groupBy("fund", "year", "level").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in ("base", "boxes", "amount")])
    report = expected.join(halves, ["fund", "year", "level"], "left").join(totals, ["fund", "year", "level"], "left")
    loaded = F.coalesce(F.col("halves") == 2, F.lit(False))
    return report.select("fund", "year", "level", F.when(loaded, "loaded").otherwise("skipped").alias("status"),
                         F.coalesce("n", F.lit(0)).alias("n_facts"), "base", "boxes", "amount")


def workbook_delivery_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the delivered workbooks; report what was loaded and what was skipped."""
    target = output_dir or fresh_output_dir(spark, "workbook_delivery_load")
    return load_delivery(read_table(spark, tables_dir, "workbook_files"), target)


def excel_sheet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every readable sheet of the delivered workbooks, without the banner rows."""
    files = read_table(spark, tables_dir, "workbook_files")
    rows = scan_workbooks(spread_small(files, needs_spread(files)), keep=("file_id",))
    return rows.where(F.col("row_num") >= HEADER_ROW).select("file_id", F.col("path").alias("workbook"), "sheet", "row_num", "cells")


def workbook_scan_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered workbooks (``sheet`` is NULL) and sheets that cannot be decoded, each with the reason."""
    files = read_table(spark, tables_dir, "workbook_files")
    return scan_workbooks(files, keep=("file_id",), errors_only=True).select(
        "file_id", "path", "sheet", "reason", F.col("error").alias("message"))
