"""Access to the stored input tables (one Parquet data set per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``.

    Column pruning and filters applied later reach the Parquet scan, so callers
    select and filter instead of reading whole rows.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def needs_spread(scan: DataFrame) -> bool:
    """True when a plain table scan yields fewer splits than the session's parallelism.

    Ask this of a scan (or a filtered scan): on a plan with joins or
    aggregations, listing partitions would run its shuffle stages.
    """
    return scan.rdd.getNumPartitions() < scan.sparkSession.sparkContext.defaultParallelism


def spread_small(df: DataFrame, spread: bool | None = None) -> DataFrame:
    """Round-robin repartition to the default parallelism for inputs that scan as few splits.

    Used right before CPU-heavy narrow steps (page and text parsing, unpivots),
    after filters and projections, so those still reach the scan.  A small
    table stored as one row group scans as a single split; large tables
    already scan as many splits and are left untouched (no extra shuffle).
    ``spread`` is the decision made on the source scan (see
    :func:`needs_spread`); when omitted, ``df`` itself is asked, which should
    then be a plain scan.
    """
    if spread is None:
        spread = needs_spread(df)
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if spread else df
