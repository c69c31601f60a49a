"""Ranks within groups of any size, and rows that no other row beats."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import materialize


def running_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(keys, value, n, before)``: how often each value occurs in its group, and how many rows have a lower one.

    Distinct values are dealt to tasks in order, so a large group spreads over
    many; each task counts from where the ones before it stop.  Rows with a
    NULL key or value are left out.
    """
    counts = df.where(" and ".join(f"`{c}` is not null" for c in [*keys, value])).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    # Written once: a range partition computed again could end elsewhere.
    placed = materialize(counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()), "ranked_values")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*keys, "_part").agg(F.sum("n").alias("_sum"))
               .select(*keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(offsets, [*keys, "_part"])
            .select(*keys, value, "n", (F.col("_offset") + F.col("_within")).alias("before")))


def rank_in_group(df: DataFrame, keys: list[str], value: str, name: str = "rank") -> DataFrame:
    """Add the rank of ``value`` within its group: equal values share the lowest rank, those after them are skipped.

    Rows with a NULL key or value are left out.  See :func:`running_counts`
    for how a large group is ranked.
    """
    ranks = running_counts(df, keys, value).select(*keys, value, (F.col("before") + 1).alias(name))
    return df.join(ranks, [*keys, value])


def _unbeaten(points: np.ndarray) -> np.ndarray:
    """Which distinct points (rows of three numbers) no other point equals or undercuts in all of them."""
    order = np.lexsort(points.T[::-1])
    kept = np.zeros(len(points), bool)
    steps: list[tuple[float, float]] = []  # second and third number of earlier points: one rises, the other falls
    for i in order:
        _, second, third = points[i].tolist()
        at = bisect_right(steps, (second, float("inf")))
        if at and steps[at - 1][1] <= third:
            continue
        kept[i] = True
        start = bisect_left(steps, (second, float("-inf")))
        end = start
        while end < len(steps) and steps[end][1] >= third:
            end += 1
        steps[start:end] = [(second, third)]
    return kept


def _unbeaten_rows(table: pa.Table, group: str, columns: list[str]) -> pa.Table:
    """The rows of an Arrow table that no other row of their group beats."""
    code = table[group].combine_chunks().dictionary_encode().indices.to_numpy()
    points = np.stack([table[c].to_numpy().astype(float) for c in columns], axis=1)
    kept = np.zeros(len(points), bool)
    for own in np.unique(code):
        rows = np.flatnonzero(code == own)
        kept[rows] = _unbeaten(points[rows])
    return table.filter(pa.array(kept))


def unbeaten(df: DataFrame, group: str, columns: list[str], parts: int = 64) -> DataFrame:
    """The rows that no other row of their group beats on three number columns, lower being better.

    A row beats another if it is nowhere higher and somewhere lower, so equal
    rows all stay.  Rows with a NULL in ``group`` or ``columns`` are left out.

    Every task first drops what is beaten within its own rows.  What is left
    is merged in rounds, from ``parts`` pieces of each group to one; each round
    sees only the unbeaten rows of the one before, never a whole group.
    """
    if len(columns) != 3:
        raise ValueError("three columns are compared")
    points = df.select(group, *columns).na.drop().distinct()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _unbeaten_rows(pa.Table.from_batches([batch]), group, columns).to_batches()

    left = points.mapInArrow(first, points.schema)
    while parts >= 1:
        piece = F.pmod(F.xxhash64(*columns), F.lit(parts)).alias("_piece")
        left = left.groupBy(group, piece).applyInArrow(lambda rows: _unbeaten_rows(rows, group, columns), points.schema)
        parts //= 8
    return df.join(left, [group, *columns], "left_semi")
