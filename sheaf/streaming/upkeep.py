"""Incremental upkeep of a result table from a stream of input rows.

The work has two parts:

1. Each micro-batch of the input stream is prepared (parsed, for example) and
   appended to a *landing* table partitioned by group and batch id (dynamic
   partition overwrite, so a batch replayed after a restart replaces its own
   partitions instead of adding rows twice).
2. When no input is left, the groups with landed rows that the *target* table
   has not seen are recomputed from all their landed rows and written with
   dynamic partition overwrite, replacing exactly those groups.  A filter on
   the partition columns names these groups, so all other folders are skipped.

A batch so costs what it brings, however much has landed before, and a group
that many batches touch is recomputed once.

Each recomputed group always receives at least one row: a placeholder with the
latest batch that the group has seen.  A group whose result became empty is
thus replaced too, and a run that was stopped between the two parts is
completed by the next one.  The progress of the stream lives in its checkpoint
folder; stopping at any point and restarting replays at most the unfinished
batch, which is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"
PLACEHOLDER_COL = "_placeholder"
SEEN_COL = "_seen"

#: Groups recomputed by one job; a run that touches more takes several.
GROUPS_AT_ONCE = 2000


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def group_name(group_cols: list[str]) -> Column:
    """The partition values of a group as one text, NULL told apart from any value."""
    return F.concat_ws("/", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in group_cols])


def landed_rows(spark: SparkSession, landing_dir: str, group_cols: list[str], groups: list[str]) -> DataFrame:
    """The landed rows of the named groups.  Spark lists only their folders."""
    return spark.read.parquet(landing_dir).where(group_name(group_cols).isin(groups))


def land_batch(batch: DataFrame, batch_id: int, landing_dir: str, group_cols: list[str],
               prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Append one prepared micro-batch to the landing table."""
    _dynamic(prepare(batch).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
             .write.partitionBy(*group_cols, BATCH_COL)).parquet(landing_dir)


def groups_due(spark: SparkSession, landing_dir: str, target_dir: str, group_cols: list[str]) -> list[str]:
    """Names of the groups with landed rows that the target has not seen."""
    name = group_name(group_cols).alias("name")
    due = spark.read.parquet(landing_dir).groupBy(name).agg(F.max(BATCH_COL).alias("landed"))
    if exists(spark, target_dir):
        target = spark.read.option("mergeSchema", "true").parquet(target_dir)
        if SEEN_COL in target.columns:
            seen = target.where(PLACEHOLDER_COL).groupBy(name).agg(F.max(SEEN_COL).alias("seen"))
            due = due.join(seen, "name", "left").where(F.col("seen").isNull() | (F.col("landed") > F.col("seen")))
    # One name for each group's folder, which the driver lists in any case.
    return [row.name for row in due.select("name").collect()]


def refresh_target(spark: SparkSession, landing_dir: str, target_dir: str, group_cols: list[str],
                   compute: Callable[[DataFrame], DataFrame]) -> None:
    """Recompute the groups with landed rows that the target has not seen."""
    if not exists(spark, landing_dir):
        return
    groups = groups_due(spark, landing_dir, target_dir, group_cols)
    for at in range(0, len(groups), GROUPS_AT_ONCE):
        rows = landed_rows(spark, landing_dir, group_cols, groups[at : at + GROUPS_AT_ONCE])
        result = compute(rows)
        placeholders = rows.groupBy(*group_cols).agg(F.max(BATCH_COL).alias(SEEN_COL))
        out = (result.withColumn(PLACEHOLDER_COL, F.lit(False))
               .unionByName(placeholders.withColumn(PLACEHOLDER_COL, F.lit(True)), allowMissingColumns=True))
        # The rows of a group go to few tasks, and so to few files.
        _dynamic(out.hint("rebalance", *group_cols).write.partitionBy(*group_cols)).parquet(target_dir)


def read_target(spark: SparkSession, target_dir: str, columns: list[str]) -> DataFrame:
    """The maintained table without placeholders or grouping helpers."""
    return spark.read.parquet(target_dir).where(~F.col(PLACEHOLDER_COL)).select(*columns)


def run_available(stream: DataFrame, landing_dir: str, target_dir: str, checkpoint_dir: str,
                  group_cols: list[str], compute: Callable[[DataFrame], DataFrame],
                  timeout_s: float | None = None,
                  prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
    """Process everything available now, then stop; returns True when the query finished.

    The target is brought up to date once the query has finished; after a
    timeout the next run does it.
    """
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: land_batch(df, bid, landing_dir, group_cols, prepare))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    finished = query.awaitTermination(timeout_s) if timeout_s else (query.awaitTermination() or True)
    if finished:
        refresh_target(stream.sparkSession, landing_dir, target_dir, group_cols, compute)
    return finished
