"""Streaming upkeep of the race results and the class monthly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.plans import race, reimbursement
from sheaf.session import fresh_output_dir
from sheaf.sources.tables import needs_spread
from sheaf.streaming.upkeep import read_target, run_available

# Result rows are grouped into this many address buckets; a run recomputes
# only the buckets of the addresses it brings.
RACE_BUCKETS = 64
# Sheets are grouped into this many buckets by fund, year and level; a run
# recomputes only the buckets of the sheets it brings.
SHEET_BUCKETS = 64
# Parts that the rows of a large sheet are dealt to on landing.
SHEET_PARTS = 4
# Files of a micro-batch for each core, unless a number of files is given.
FILES_PER_CORE = 4


def url_bucket(buckets: int = RACE_BUCKETS):
    return F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")


def parquet_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at ``source`` (a folder, or a single file) as a stream.

    A file stream watches a folder; a single file is read as its folder
    filtered to that file name.  A micro-batch takes ``files_per_batch`` files,
    or as many as keep all cores busy.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = spark.read.parquet(source).schema
    files = files_per_batch or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def race_pages_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Fetched pages as a stream of the Parquet files found at ``source``."""
    return parquet_stream(spark, source, files_per_batch)


FETCH = ["url", "fetched_at", "page_id"]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """The finishers of every successful fetch; a page without any keeps one row, which has no ``temps``."""
    fetched = pages.where("http_status = 200")
    runners = race.finisher_rows(fetched, needs_spread(pages)).drop("row_idx", "url")
    return fetched.select(*FETCH, "_bucket").join(runners, "page_id", "left").repartition("_bucket")


def latest_results(parsed: DataFrame) -> DataFrame:
    """The finishers of each address's latest fetch."""
    latest = parsed.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest")).select("url", "_latest.*")
    return parsed.join(latest, FETCH, "left_semi").where("temps is not null").select(*race.RESULT_COLUMNS, "_bucket")


def maintain_race_results(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``{root}/target`` equal to the clean race results of all pages seen so far.

    Every page is parsed once, in the batch that brings it; what lands are its
    finishers.  For every address only those of its latest successful fetch
    remain: a later fetch replaces the rows of an earlier one and an earlier
    fetch arriving late changes nothing.
    """
    stream = race_pages_stream(spark, source, files_per_batch).withColumn("_bucket", url_bucket())
    run_available(stream, f"{root}/landing", f"{root}/target", f"{root}/checkpoint", ["_bucket"],
                  latest_results, prepare=parsed_pages)
    return read_target(spark, f"{root}/target", race.RESULT_COLUMNS)


def race_results_incremental(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the fetched-page table into the maintained race results and return them."""
    root = root or fresh_output_dir(spark, "race_results_incremental")
    return maintain_race_results(spark, f"{tables_dir.rstrip('/')}/race_pages.parquet", root)


def sheet_rows_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Decoded sheet rows as a stream of the Parquet files found at ``source``."""
    return parquet_stream(spark, source, files_per_batch)


def sheet_bucket(fund: str, year: str, level: str, buckets: int = SHEET_BUCKETS):
    return F.pmod(F.xxhash64(fund, year, level), F.lit(buckets)).cast("int")


def _class_sheets(rows: DataFrame) -> DataFrame:
    """The rows of class sheets, with their bucket."""
    r = reimbursement.with_sheet_attributes(rows)
    return (r.where(F.col("kind").isin(*reimbursement.CLASS_LEVELS) & F.col("year").isin(*reimbursement.YEARS))
            .select(*rows.columns, sheet_bucket("fund", "year", "kind").alias("_bucket")))


def _few_files(rows: DataFrame) -> DataFrame:
    """Rows of a bucket in few tasks, and so in few files, however many sheets every input file has."""
    return rows.repartition("_bucket", F.pmod("row_num", F.lit(SHEET_PARTS)))


def _facts_compute(rows: DataFrame) -> DataFrame:
    # a row sent again later replaces its earlier copy
    latest = rows.groupBy("workbook", "sheet", "row_num").agg(F.max("_batch").alias("_batch"))
    current = rows.join(latest, ["workbook", "sheet", "row_num", "_batch"], "left_semi")
    # landed rows are spread over one folder per bucket and batch, so no extra spreading
    facts = reimbursement.class_facts(current.select("workbook", "sheet", "row_num", "cells"), spread=False,
                                      by_year=True)
    return facts.withColumn("_bucket", sheet_bucket("fund", "year", "level")).drop("year")


def maintain_class_facts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep ``{root}/target`` equal to the class monthly facts of all sheet rows seen so far.

    A fund, year and level is recomputed from all its landed rows whenever a
    run brings rows for it, so it contributes once both halves are present
    and later rows replace its earlier facts.  Landed rows and facts lie in a
    fixed number of buckets, so the number of files does not grow with that of
    the funds.  Years are those of the sheets; facts that two years' sheets
    give for one month are added up on reading.
    """
    stream = _class_sheets(sheet_rows_stream(spark, source, files_per_batch))
    run_available(stream, f"{root}/landing", f"{root}/target", f"{root}/checkpoint", ["_bucket"],
                  _facts_compute, prepare=_few_files)
    target = read_target(spark, f"{root}/target", reimbursement.FACT_COLUMNS)
    return target.groupBy(*reimbursement.FACT_KEYS).agg(*[F.sum(m).alias(m) for m in ("base", "boxes", "amount")])


def class_facts_incremental(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the sheet-row table into the maintained class facts and return them."""
    root = root or fresh_output_dir(spark, "class_facts_incremental")
    return maintain_class_facts(spark, f"{tables_dir.rstrip('/')}/sheet_rows.parquet", root)
