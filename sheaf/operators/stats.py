"""Grouped statistics: quantiles, summaries, histograms, densities and intervals.

Every operator takes a DataFrame, the grouping columns and a value column and
returns one small table.  They are written for groups of any size: values are
first counted per distinct value (a partial, map-side aggregation), per-group
figures come from a second aggregation, and these are joined back on the group
keys.  No operator gathers a whole group into one task; adaptive execution
broadcasts the per-group table when it turns out small and splits skewed join
partitions otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.operators.ranking import running_counts
from sheaf.session import materialize

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")
#: Groups whose resamples a bootstrap task adds up at once.
GROUPS_HELD = 1000
#: Values that it weighs at once.
VALUES_AT_ONCE = 128


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(keys, value, w)``: how often each non-NULL value occurs in each group."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("w")))


def group_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs=QUARTILES, names=QUARTILE_NAMES) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Spark's ``percentile`` keeps a count per distinct value and merges partial
    results, so its memory follows the number of distinct values of a group.
    """
    agg = df.groupBy(*keys).agg(F.percentile(F.col(value), list(probs)).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def group_quantiles_ranged(df: DataFrame, keys: list[str], value: str,
                           probs=QUARTILES, names=QUARTILE_NAMES) -> DataFrame:
    """The same quantiles for groups with very many distinct values, with the number ``n`` of values.

    Values are counted in order over many tasks; then only the one or two
    values that hold each quantile's place are looked up.  No task holds all
    values of a group.  Rows with a NULL key are left out.
    """
    # Written once, as both the group sizes and the places need it.
    counts = materialize(running_counts(df, keys, value), "running_counts")
    asked = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in zip(names, probs)])
    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("_all")).select(*keys, "_all", F.inline(asked))
    place = F.col("p") * (F.col("_all") - 1)
    low, high = F.floor(place), F.ceil(place)
    holds = lambda i: (F.col("before") <= i) & (i < F.col("before") + F.col("n"))
    near = counts.join(sizes, keys).where(holds(low) | holds(high))
    found = near.groupBy(*keys, "_all", "name", "p").agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    between = F.col("_low") + (place - low) * (F.col("_high") - F.col("_low"))
    return found.groupBy(*keys, F.col("_all").alias("n")).agg(
        *[F.max(F.when(F.col("name") == name, between)).alias(name) for name in names])


def group_quantiles_approx(df: DataFrame, keys: list[str], value: str,
                           probs=QUARTILES, names=QUARTILE_NAMES,
                           accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch: rank error at most ``1/accuracy`` of n.

    Memory per group is bounded by the accuracy, not by the data, so this form
    suits continuous values and very large groups.
    """
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def describe(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per group and column."""
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("_s")).select(*keys, "_s.column", "_s.v")
    agg = stacked.groupBy(*keys, "column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", list(QUARTILES)).alias("_q"),
        F.max("v").alias("max"),
    )
    return agg.select(*keys, "column", F.col("count").cast("long").alias("count"), "mean",
                      "std", "min", *[F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILE_NAMES)],
                      "max")


def fixed_width_histogram(df: DataFrame, keys: list[str], value: str, width: float) -> DataFrame:
    """Counts in bins of ``width`` starting at each group's minimum, empty bins included.

    ``bins = max(1, ceil(range / width))``; a value falls in
    ``min(floor((x - min) / width), bins - 1)``, so the last bin is closed.
    """
    if width <= 0:
        raise ValueError("width must be positive")
    vc = value_counts(df, keys, value)
    stats = vc.groupBy(*keys).agg(F.min(value).cast("double").alias("_vmin"),
                                  F.max(value).cast("double").alias("_vmax"))
    stats = stats.withColumn(
        "_bins", F.greatest(F.lit(1), F.ceil((F.col("_vmax") - F.col("_vmin")) / F.lit(float(width)))).cast("int"))
    binned = vc.join(stats, keys).select(
        *keys, "w",
        F.least(F.floor((F.col(value) - F.col("_vmin")) / F.lit(float(width))).cast("int"),
                F.col("_bins") - 1).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.sum("w").alias("_n"))
    grid = stats.select(*keys, "_vmin", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    out = grid.join(counts, keys + ["bin"], "left")
    return out.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("_vmin") + F.col("bin") * F.lit(float(width))).alias("lo"),
        (F.col("_vmin") + (F.col("bin") + 1) * F.lit(float(width))).alias("hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
    )


def auto_bin_count(n: Column, value_range: Column, iqr: Column) -> Column:
    """Number of shared bins: the smaller of the Sturges and Freedman-Diaconis widths.

    Sturges width is ``range / (log2(n) + 1)``, Freedman-Diaconis width
    ``2 * IQR / n^(1/3)``; Sturges alone when the IQR is 0; one bin for a zero range.
    """
    sturges = value_range / (F.log2(n) + F.lit(1.0))
    fd = F.lit(2.0) * iqr / F.pow(n, F.lit(1.0 / 3.0))
    width = F.when(iqr == 0, sturges).otherwise(F.least(sturges, fd))
    return F.when(value_range == 0, F.lit(1)).otherwise(F.ceil(value_range / width)).cast("int")


def shared_bin_histogram(df: DataFrame, keys: list[str], group_col: str, value: str) -> DataFrame:
    """Counts per group within each ``keys`` set on bins shared by that set.

    Bin edges are equal steps of ``range / bins`` from the set's minimum, with
    the bin count from :func:`auto_bin_count` over all values of the set.
    """
    vals = df.where(F.col(value).isNotNull())
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(value).cast("double").alias("_vmin"),
        F.max(value).cast("double").alias("_vmax"),
        F.percentile(F.col(value), [0.25, 0.75]).alias("_q"),
    )
    stats = stats.select(*keys, "_vmin", (F.col("_vmax") - F.col("_vmin")).alias("_R"),
                         auto_bin_count(F.col("_n").cast("double"), F.col("_vmax") - F.col("_vmin"),
                                        F.col("_q")[1] - F.col("_q")[0]).alias("_bins"))
    vc = value_counts(vals, keys + [group_col], value)
    binned = vc.join(stats, keys).select(
        *keys, group_col, "w",
        F.when(F.col("_R") == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col(value) - F.col("_vmin")) * F.col("_bins") / F.col("_R")).cast("int"),
                    F.col("_bins") - 1)).alias("bin"))
    counts = binned.groupBy(*keys, group_col, "bin").agg(F.sum("w").alias("_c"))
    groups = vc.select(*keys, group_col).distinct()
    grid = groups.join(stats, keys).select(
        *keys, group_col, "_vmin", "_R", "_bins",
        F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    out = grid.join(counts, keys + [group_col, "bin"], "left")
    step = F.col("_R") / F.col("_bins")
    return out.select(
        *keys, group_col, F.col("bin").cast("int").alias("bin"),
        (F.col("_vmin") + F.col("bin") * step).alias("lo"),
        (F.col("_vmin") + (F.col("bin") + 1) * step).alias("hi"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("n"),
    )


def gaussian_kde(df: DataFrame, keys: list[str], value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced points over each group's range.

    Bandwidth follows Scott's rule, ``h = s * n^(-1/5)`` with ``s`` the sample
    standard deviation.  Values are counted per distinct value first; each
    distinct value then contributes to every grid point of its group.  Groups
    with fewer than two values or no spread give no rows.
    """
    vals = df.where(F.col(value).isNotNull())
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp(F.col(value).cast("double")).alias("_s"),
        F.min(value).cast("double").alias("_vmin"),
        F.max(value).cast("double").alias("_vmax"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    vc = value_counts(vals, keys, value)
    spread = vc.join(stats, keys).select(
        *keys, F.col(value).cast("double").alias("_x"), "w", "_n", "_h", "_vmin", "_vmax",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    g = F.col("_vmin") + F.col("point") * (F.col("_vmax") - F.col("_vmin")) / F.lit(float(points - 1))
    z = (g - F.col("_x")) / F.col("_h")
    contrib = spread.select(*keys, "point", g.alias("x"), "_n", "_h",
                            (F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("_k"))
    dens = contrib.groupBy(*keys, "point").agg(
        F.first("x").alias("x"), F.first("_n").alias("_n"), F.first("_h").alias("_h"),
        F.sum("_k").alias("_sum"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(*keys, F.col("point").cast("int").alias("point"), "x",
                       (F.col("_sum") / norm).alias("density"))


def normal_mean_ci(df: DataFrame, keys: list[str], value: str, z: float = 1.96) -> DataFrame:
    """Mean with ``mean -/+ z * s / sqrt(n)``; no interval below two values."""
    agg = df.groupBy(*keys).agg(
        F.count(value).cast("long").alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("_s"),
    )
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return agg.select(*keys, "n", "mean",
                      F.when(ok, F.col("mean") - half).alias("lo"),
                      F.when(ok, F.col("mean") + half).alias("hi"))


@cache
def _weights_by_level(n: int) -> np.ndarray:
    """Poisson weights with mean ``n`` for 65,536 equally likely levels, by inverting the distribution."""
    levels = (np.arange(1 << 16) + 0.5) / (1 << 16)
    if n > 1000:  # close to a normal distribution
        normal = NormalDist(n, math.sqrt(n))
        return np.array([round(normal.inv_cdf(u)) for u in levels], float)
    counts = np.arange(n + 12 * math.isqrt(n) + 12)
    likelihood = np.exp(counts * math.log(n) - n - np.array([math.lgamma(k + 1) for k in counts]))
    return np.searchsorted(np.cumsum(likelihood), levels).astype(float)


def _levels(seeds: np.ndarray, draws: int) -> np.ndarray:
    """``draws`` even 16-bit numbers for every seed: four from each number of a SplitMix64 sequence."""
    x = seeds[:, None] + np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))).view(np.uint16)[:, :draws]


def _resampled_sums(batches: Iterator[pa.RecordBatch], keys: list[str], draws: int) -> Iterator[pa.RecordBatch]:
    """Weights and weighted values of all resamples, summed per group over the values of a task."""
    sums: dict[tuple, np.ndarray] = {}

    def summed() -> pa.RecordBatch:
        columns = [pa.array(column) for column in zip(*sums)]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array([own[i].tobytes() for own in sums.values()]) for i in (0, 1))],
                                          [*keys, "weights", "values"])

    for batch in batches:
        groups = list(zip(*(batch[k].to_pylist() for k in keys)))
        name = lambda i: [(k is not None, k or "") for k in groups[i]]
        order = sorted(range(len(groups)), key=name)
        value, n, seed = (batch[c].to_numpy() for c in ("value", "n", "seed"))
        for _, same in groupby(order, key=name):
            rows = np.fromiter(same, int)
            own = sums.setdefault(groups[rows[0]], np.zeros((2, draws)))
            for at in range(0, len(rows), VALUES_AT_ONCE):
                some = rows[at : at + VALUES_AT_ONCE]
                weights = np.stack([_weights_by_level(int(k))[own_levels] for k, own_levels in zip(n[some], _levels(seed[some].view(np.uint64), draws))])
                own += np.stack([np.ones(len(some)), value[some]]) @ weights
        if len(sums) >= GROUPS_HELD:
            yield summed()
            sums = {}
    if sums:
        yield summed()


def bootstrap_mean_ci(df: DataFrame, keys: list[str], value: str, resamples: int = 1000, level: float = 0.95,
                      seed: int = 0, repeats: int = 4) -> DataFrame:
    """Mean with a percentile bootstrap interval, for groups (text keys) of two or more values.

    Every distinct value gets a Poisson weight with its count as the mean in
    each resample, which approximates drawing ``n`` values with replacement.
    The weights follow from a hash of the group, the value and ``seed``, so the
    partitioning of the data doesn't change them.  The bounds are percentiles
    of the means of ``resamples`` resamples, averaged over ``repeats`` such
    sets, as one set alone leaves them noisy.  Tasks add up their values before
    anything is shuffled.
    """
    vals = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    base = vals.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"), F.min("value").alias("_min"),
        F.max("value").alias("_max")).where("n >= 2")
    draws = resamples * repeats
    names = ", ".join(f"`{k}` string" for k in keys)
    # Few values, though costly, would end up in one task; a given number of partitions is kept.
    spread = vals.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sums = spread.withColumn("seed", F.xxhash64(F.lit(seed), *keys, "value")).mapInArrow(
        partial(_resampled_sums, keys=keys, draws=draws), f"{names}, weights binary, values binary")

    def bounds(parts: pa.Table) -> pa.Table:
        weights, values = (np.sum([np.frombuffer(x, float) for x in parts[c].to_pylist()], axis=0) for c in ("weights", "values"))
        means = np.where(weights > 0, values / np.maximum(weights, 1), np.nan).reshape(repeats, resamples)
        low, high = np.nanquantile(means, [(1 - level) / 2, (1 + level) / 2], axis=1).mean(1)
        return parts.select(keys).slice(0, 1).append_column("lo", pa.array([low])).append_column("hi", pa.array([high]))

    ci = sums.groupBy(*keys).applyInArrow(lambda parts: bounds(parts), f"{names}, lo double, hi double")
    # The interval holds the mean and lies within the group's range, whatever the rounding.
    lo = F.least(F.greatest("lo", "_min"), "mean")
    hi = F.greatest(F.least("hi", "_max"), "mean")
    return base.join(ci, keys).select(*keys, "n", "mean", lo.alias("lo"), hi.alias("hi"))
