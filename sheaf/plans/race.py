"""Race results: from fetched result pages to typed finishers and their statistics.

Input is a table of fetched pages ``(page_id, url, fetched_at, http_status,
html)``; one address is one race category and may be fetched several times.
The jobs keep the latest successful fetch per address, decode the page's table
rows on the executors, find the results header by name, type the finisher
rows (rank, name with club, time, bib, minutes, pace group) and describe the
finish times per race.

Pages are picked before parsing (the Python step is opaque to Catalyst), and
all statistics are grouped aggregations over the typed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.functions.durations import HMS_PATTERN, hms_to_minutes, threshold_label
from sheaf.operators import stats
from sheaf.operators.frame import cast_long_strict
from sheaf.operators.ranking import rank_in_group
from sheaf.session import fresh_output_dir, materialize
from sheaf.sources.html import extract_rows
from sheaf.sources.tables import needs_spread, read_table

# Header names that identify the results row of a page.
RESULTS_HEADER = ["Class.", "Temps", "Nom", "Club", "Dossard"]
# Pace groups: under this many minutes is fast.
FAST_LIMIT_MINUTES = 60
FAST_LABEL, SLOW_LABEL = "Rapide", "Lent"
# Rows before the header in the page layout the positional parse assumes.
BANNER_ROWS = 5

RESULT_COLUMNS = ["page_id", "url", "classement", "nom_prenom", "temps", "dossard",
                  "temps_min", "groupe"]


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "race_pages")


# ---------------------------------------------------------------- page selection

def latest_successful_fetch(pages: DataFrame) -> DataFrame:
    """Per address with a successful fetch: the latest one and the number of fetches.

    Ties on ``fetched_at`` go to the larger ``page_id``.  A single aggregation
    with a struct maximum, so a much-fetched address is combined map-side.
    """
    ok = F.col("http_status") == 200
    agg = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_latest"),
    )
    return agg.where(F.col("_latest").isNotNull()).select(
        "url", F.col("_latest.page_id").alias("page_id"),
        F.col("_latest.fetched_at").alias("fetched_at"),
        F.col("n_fetches").cast("long").alias("n_fetches"))


def pages_in_use(pages: DataFrame) -> DataFrame:
    """The page rows of the latest successful fetch of every address."""
    latest = latest_successful_fetch(pages).select("page_id")
    return pages.join(latest, "page_id", "left_semi")


# ---------------------------------------------------------------- typing

def _field(name: str) -> Column:
    """Cell under header ``name`` (1-based position lookup in the page's header)."""
    pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def _to_long(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("long"))


def finisher_rows(pages: DataFrame, spread: bool | None = None, cells: dict[str, str] | None = None) -> DataFrame:
    """Typed finishers of the given pages, with their document position ``row_idx``.

    The header is the first row holding every name of ``RESULTS_HEADER``;
    fields are read by name from later rows with as many cells as the header.
    Finishers are rows whose time is ``h:m:s`` in digits.  ``cells`` maps further
    header names to columns that hold their cells.
    """
    rows = extract_rows(pages.select("page_id", "url", "html"), drop_empty=False, keep=["url"],
                        spread=spread)
    is_header = F.lit(True)
    for name in RESULTS_HEADER:
        is_header = is_header & F.array_contains("cells", name)
    # the rows of one page come from one document, so a per-page window is bounded
    first_header = F.min(F.when(is_header, F.struct("row_idx", "cells"))).over(Window.partitionBy("page_id"))
    rows = rows.withColumn("_h", first_header).select(
        "page_id", "url", "row_idx", "cells",
        F.col("_h.row_idx").alias("_hidx"), F.col("_h.cells").alias("_header"))
    body = rows.where(
        (F.col("row_idx") > F.col("_hidx")) & (F.size("cells") == F.size("_header")))
    temps = _field("Temps")
    typed = body.select(
        "page_id", "url", "row_idx",
        _to_long(_field("Class.")).alias("classement"),
        F.concat(F.coalesce(_field("Nom"), F.lit("")), F.lit(" "),
                 F.coalesce(_field("Club"), F.lit(""))).alias("nom_prenom"),
        temps.alias("temps"),
        _to_long(_field("Dossard")).alias("dossard"),
        *[_field(header).alias(name) for header, name in (cells or {}).items()],
    ).where(F.col("temps").rlike(HMS_PATTERN))
    return typed.withColumn("temps_min", hms_to_minutes("temps")).withColumn(
        "groupe", threshold_label("temps_min", FAST_LIMIT_MINUTES, FAST_LABEL, SLOW_LABEL))


def results(pages: DataFrame) -> DataFrame:
    """Finishers of the latest successful fetch of every address."""
    return finisher_rows(pages_in_use(pages), needs_spread(pages)).select(*RESULT_COLUMNS)


def positional_results(pages: DataFrame, skip: int = BANNER_ROWS, keep_rows: int | None = None) -> DataFrame:
    """The layout-bound parse: rows after the banner, header promotion and a bib repair.

    Empty cells are dropped, so when the club cell is empty every later cell
    shifts one place left and the bib lands under ``Categ.``.  The first row
    after ``skip`` banner rows becomes the header; all rows after it are kept,
    or those of the first ``keep_rows`` (header included) if given.  The bib is
    taken from ``Dossard`` when numeric, else from ``Categ.``.  Rows whose time is not ``h:m:s`` keep NULL minutes.
    """
    used = pages_in_use(pages).select("page_id", "url", "html")
    rows = extract_rows(used, drop_empty=True, keep=["url"], spread=needs_spread(pages)).where(F.col("row_idx") >= skip)
    if keep_rows is not None:
        rows = rows.where(F.col("row_idx") < skip + keep_rows)
    header = F.max(F.when(F.col("row_idx") == skip, F.col("cells"))).over(Window.partitionBy("page_id"))
    body = rows.withColumn("_header", header).where(
        (F.col("row_idx") > skip) & F.col("_header").isNotNull())
    temps = _field("Temps")
    minutes = hms_to_minutes(temps)
    return body.select(
        "page_id", "url",
        (F.col("row_idx") - F.lit(skip)).alias("position"),
        _to_long(_field("Class.")).alias("classement"),
        F.concat(F.coalesce(_field("Nom"), F.lit("")), F.lit(" "),
                 F.coalesce(_field("Club"), F.lit(""))).alias("nom_prenom"),
        temps.alias("temps"),
        F.coalesce(_to_long(_field("Dossard")), _to_long(_field("Categ."))).alias("dossard"),
        minutes.alias("temps_min"),
    ).withColumn("groupe", threshold_label("temps_min", FAST_LIMIT_MINUTES, FAST_LABEL, SLOW_LABEL))


def quarantined(pages: DataFrame) -> DataFrame:
    """Pages the results job does not use, with the first reason that applies."""
    latest = latest_successful_fetch(pages).select("page_id", F.lit(True).alias("_latest"))
    in_use = pages.join(latest.select("page_id"), "page_id", "left_semi").select("page_id", "html")
    rows = extract_rows(in_use, drop_empty=False, spread=needs_spread(pages))
    is_header = F.lit(True)
    for name in RESULTS_HEADER:
        is_header = is_header & F.array_contains("cells", name)
    with_header = rows.where(is_header).select("page_id").distinct() \
        .withColumn("_has_header", F.lit(True))
    tagged = (pages.select("page_id", "url", "http_status")
              .join(latest, "page_id", "left").join(with_header, "page_id", "left"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("_latest").isNull(), F.lit("superseded"))
              .when(F.col("_has_header").isNull(), F.lit("no_results_header")))
    return tagged.select("page_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- jobs

def html_rows_extract(spark: SparkSession, tables_dir: str, row_tag: str = "tr",
                      cell_tag: str = "span", drop_empty: bool = True) -> DataFrame:
    """Every row element of every fetched page with its cell texts."""
    return extract_rows(read_pages(spark, tables_dir).select("page_id", "html"),
                        row_tag=row_tag, cell_tag=cell_tag, drop_empty=drop_empty)


def pad_rows(rows: DataFrame) -> DataFrame:
    """Pad each page's rows with NULLs to the page's longest row."""
    width = F.max(F.size("cells")).over(Window.partitionBy("page_id")).cast("int")
    return rows.withColumn("width", width).select(
        "page_id", "row_idx", "width",
        F.concat(F.col("cells"), F.array_repeat(F.lit(None).cast("string"),
                                                F.col("width") - F.size("cells"))).alias("padded"))


def ragged_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pad_rows(html_rows_extract(spark, tables_dir))


def race_page_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_successful_fetch(read_pages(spark, tables_dir))


def race_page_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the set-aside pages with their reason and return them as read back."""
    target = output_dir or fresh_output_dir(spark, "race_page_quarantine")
    quarantined(read_pages(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def results_header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows found at the fixed header position of successful pages."""
    ok = read_pages(spark, tables_dir).where(F.col("http_status") == 200).select("page_id", "html")
    rows = extract_rows(ok).where(F.col("row_idx") == BANNER_ROWS)
    return rows.groupBy(F.col("cells").alias("header")).agg(
        F.count(F.lit(1)).cast("long").alias("n_pages"), F.min("page_id").alias("first_page_id"))


def race_results_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results(read_pages(spark, tables_dir))


def race_results_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positional_results(read_pages(spark, tables_dir))


def race_time_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe(race_results_clean(spark, tables_dir), ["page_id"], ["dossard", "temps_min"])


def race_time_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_quantiles(race_results_clean(spark, tables_dir), ["page_id"], "temps_min")


def race_time_quartiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    return stats.group_quantiles_approx(race_results_clean(spark, tables_dir), ["page_id"],
                                        "temps_min", accuracy=accuracy)


def pace_group_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    res = race_results_clean(spark, tables_dir)
    agg = res.groupBy("page_id", "groupe").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile("temps_min", 0.5).alias("median"),
        F.avg("temps_min").alias("mean"))
    return agg


def pace_group_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.group_quantiles(race_results_clean(spark, tables_dir), ["page_id", "groupe"], "temps_min")


def results_checkpointed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed results written once as a table in the shared checkpoint folder.

    Statistics that read the results in several branches (per-race figures
    joined back to value counts) then read this small table instead of
    decoding every page once per branch.
    """
    return materialize(race_results_clean(spark, tables_dir).select("page_id", "groupe", "temps_min"),
                       "race_results")


def finish_time_histogram(spark: SparkSession, tables_dir: str, width: float = 4.0) -> DataFrame:
    return stats.fixed_width_histogram(results_checkpointed(spark, tables_dir), ["page_id"],
                                       "temps_min", width)


def pace_group_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.shared_bin_histogram(results_checkpointed(spark, tables_dir), ["page_id"],
                                      "groupe", "temps_min")


def finish_time_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Density per race over all finishers (group ``ALL``) and per pace group."""
    res = results_checkpointed(spark, tables_dir)
    subsets = res.select("page_id", "temps_min",
                         F.explode(F.array(F.lit("ALL"), F.col("groupe"))).alias("groupe"))
    return stats.gaussian_kde(subsets, ["page_id", "groupe"], "temps_min", points)


def category_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank from page order next to the printed rank of every finisher."""
    pages = read_pages(spark, tables_dir)
    fin = finisher_rows(pages_in_use(pages), needs_spread(pages))
    w = Window.partitionBy("page_id").orderBy("row_idx")
    ranked = fin.select("page_id", F.row_number().over(w).cast("long").alias("rank"),
                        "dossard", "classement")
    return ranked.withColumn("matches", F.coalesce(F.col("classement") == F.col("rank"), F.lit(False)))


def event_of(url: str) -> Column:
    """The text after the first ``EventID=`` of an address, up to the next ``&``; empty without one."""
    return F.regexp_extract(url, r"(?s)^.*?EventID=([^&]*)", 1)


def finish_seconds(temps: str) -> Column:
    """``h:m:s`` as seconds."""
    parts = F.split(temps, ":")
    return sum(cast_long_strict(F.get(parts, F.lit(i)), temps) * k for i, k in enumerate((3600, 60, 1)))


def overall_ranking(results_df: DataFrame) -> DataFrame:
    """All finishers of an event in one ranking by full finish time, whatever their category.

    The event is the text after the first ``EventID=`` of the address, up to
    the next ``&``; pages without one are left out.  Equal times share the
    lowest rank.  ``gap_s`` is the time behind the event's fastest finisher.
    """
    runs = results_df.select(event_of("url").alias("event_id"), "page_id", "nom_prenom", "dossard", finish_seconds("temps").alias("finish_s")).where("event_id <> ''")
    runs = materialize(runs, "event_finishers")
    fastest = runs.groupBy("event_id").agg(F.min("finish_s").alias("fastest"))
    return rank_in_group(runs, ["event_id"], "finish_s", "overall_rank").join(fastest, "event_id").select(
        "event_id", "page_id", "nom_prenom", "dossard", "finish_s", "overall_rank", (F.col("finish_s") - F.col("fastest")).alias("gap_s"))


def event_overall_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overall_ranking(race_results_clean(spark, tables_dir))


def pace_split(results_df: DataFrame) -> DataFrame:
    """Two groups per race, split where the finish minutes divide best.

    Finishers with at most ``split_min`` minutes are fast.  The split leaves
    the smallest total of squared deviations from the groups' own means; the
    lowest of equally good ones wins.  Finishers are counted per minute first,
    then running counts and sums give the deviations of every possible split.
    ``explained`` is the share of the race's squared deviations that the split
    removes, ``relabelled`` the number of finishers whose ``groupe`` differs.
    Races with a single finish minute have no split.
    """
    counts = results_df.groupBy("page_id", "url", "temps_min").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("groupe") == FAST_LABEL).alias("labelled_fast"))
    race = Window.partitionBy("page_id", "url")
    upto = race.orderBy("temps_min").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Minutes over the race's fastest keep the sums small, and whole numbers keep them exact.
    counts = counts.withColumn("low", F.min("temps_min").over(race)).withColumn("over", F.col("temps_min") - F.col("low"))
    total = lambda expr, window: F.sum(expr).over(window)
    t = counts.select(
        "page_id", "url", "low", F.col("temps_min").alias("split_min"),
        total(F.col("n"), upto).alias("n_fast"), total(F.col("n"), race).alias("n_all"),
        total(F.col("n") * F.col("over"), upto).alias("sum_fast"), total(F.col("n") * F.col("over"), race).alias("sum_all"),
        total(F.col("n") * F.col("over") * F.col("over"), race).alias("squares"),
        total(F.col("labelled_fast"), upto).alias("fast_below"), total(F.col("labelled_fast"), race).alias("fast_all"))
    t = t.where("n_fast < n_all").withColumn("n_slow", F.col("n_all") - F.col("n_fast"))
    # What a split removes, times the number of finishers: a fraction of whole numbers, so that equal splits compare equal.
    apart = (F.col("n_all") * F.col("sum_fast") - F.col("n_fast") * F.col("sum_all")).cast("decimal(19,0)")
    removed = apart * apart / (F.col("n_fast") * F.col("n_slow")).cast("decimal(19,0)")
    best = t.withColumn("removed", removed).groupBy("page_id", "url").agg(
        F.max_by(F.struct("*"), F.struct("removed", -F.col("split_min"))).alias("b")).select("b.*")
    deviations = F.col("squares") - F.col("sum_all") * F.col("sum_all") / F.col("n_all")
    return best.select(
        "page_id", "url", "split_min", "n_fast", "n_slow", (F.col("low") + F.col("sum_fast") / F.col("n_fast")).alias("mean_fast"),
        (F.col("low") + (F.col("sum_all") - F.col("sum_fast")) / F.col("n_slow")).alias("mean_slow"),
        F.least(F.col("removed").cast("double") / F.col("n_all") / deviations, F.lit(1.0)).alias("explained"),
        # Slow ones labelled fast, and fast ones labelled slow.
        (F.col("fast_all") - F.col("fast_below") + F.col("n_fast") - F.col("fast_below")).alias("relabelled"))


def pace_split_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pace_split(race_results_clean(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the ``race_pages`` table; page decoding has no SQL form.

RACE_PAGE_LATEST_SQL = """
SELECT url, CAST(latest.page_id AS BIGINT) AS page_id, latest.fetched_at AS fetched_at, n_fetches
FROM (SELECT url, count(*) AS n_fetches,
             max(CASE WHEN http_status = 200 THEN {'fetched_at': fetched_at, 'page_id': page_id} END) AS latest
      FROM race_pages GROUP BY url)
WHERE latest IS NOT NULL
"""
