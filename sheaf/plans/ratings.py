"""Ratings of runners across events of different length and climb.

The logarithm of a finish time is the sum of a value of the course and one of
the runner.  Both come from least squares, with the runners' values held close
to zero.  For given courses each runner's value follows directly, so only the
courses are solved for, by conjugate gradients: every step is one pass of Spark
over the runners, and the driver holds one number per event.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.plans.race import event_of, finish_seconds, finisher_rows, pages_in_use, read_pages
from sheaf.session import fresh_output_dir, materialize
from sheaf.sources.tables import needs_spread

#: The courses are exact to this part of the first error.
PRECISION = 1e-13


def plain_name(name: str | None) -> str:
    """Upper case, without accents and with single spaces."""
    decomposed = unicodedata.normalize("NFD", (name or "").upper())
    return " ".join("".join(c for c in decomposed if not unicodedata.combining(c)).split())


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = pa.array([plain_name(n) for n in batch["name"].to_pylist()], pa.string())
        yield pa.RecordBatch.from_pydict(dict(zip(batch.schema.names, batch.columns)) | {"name": names})


def _per_runner(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Events and numbers of results of all runners, where each runner begins, and the results of each plus one."""
    sizes = rows["events"].value_lengths().to_numpy().astype(np.int64)
    times = rows["times"].flatten().to_numpy().astype(float)
    first = np.cumsum(sizes) - sizes
    return rows["events"].flatten().to_numpy(), times, first, np.add.reduceat(times, first) + 1


def _summed(runners: DataFrame, size: int, value: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Per event, the results of its runners, each weighted with the runner's ``value``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for rows in batches:
            if rows.num_rows:
                event, times, first, _ = _per_runner(rows)
                total += np.bincount(event, times * np.repeat(value(rows), np.diff(first, append=len(event))), size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["event", "total"])

    out = np.zeros(size)
    for event, total in runners.mapInArrow(run, "event bigint, total double").groupBy("event").agg(F.sum("total")).collect():
        out[event] = total
    return out


def _level(course: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
    """The part of each runner's value that the courses account for."""
    def value(rows: pa.RecordBatch) -> np.ndarray:
        event, times, first, n = _per_runner(rows)
        return np.add.reduceat(times * course[event], first) / n
    return value


def rate_runners(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each runner's time ratio, and each event's course value (``event_id``, ``course``).

    ``results`` has ``event_id``, ``name``, ``sexe`` and ``finish_s``.  A runner
    is a name (accents, case and white space don't matter) and a ``sexe``.  A
    ratio of 0.9 is a tenth less time than the course's norm.  Results without a
    name or a time are left out.
    """
    spark = results.sparkSession
    timed = results.where("finish_s > 0 and event_id <> ''").mapInArrow(_named, results.schema).where("name <> ''")
    counts = materialize(timed.groupBy("name", "sexe", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("finish_s").cast("double"))).alias("logs")), "results_of_runners")
    per_event = counts.groupBy("event_id").agg(F.sum("n"), F.sum("logs")).orderBy("event_id").collect()
    names = [row[0] for row in per_event]
    events = spark.createDataFrame(list(zip(names, range(len(names)))), "event_id string, event int")
    runners = materialize(counts.join(events, "event_id").groupBy("name", "sexe").agg(
        F.collect_list("event").alias("events"), F.collect_list("n").alias("times"), F.sum("logs").alias("logs")), "runners")

    n, logs = (np.array([row[i] for row in per_event], float) for i in (1, 2))
    course = logs / np.maximum(n, 1)  # a first guess: the mean of the event
    if names:
        apply = lambda x: n * x - _summed(runners, len(names), _level(x))
        mean_level = lambda rows: rows["logs"].to_numpy() / _per_runner(rows)[3]
        error = logs - _summed(runners, len(names), mean_level) - apply(course)
        scaled = error / n
        direction, size = scaled, error @ scaled
        limit = PRECISION**2 * max(size, 1e-300)
        while size > max(limit, 1e-26 * n.sum()):
            change = apply(direction)
            step = size / (direction @ change)
            course, error = course + step * direction, error - step * change
            scaled = error / n
            size, before = error @ scaled, size
            direction = scaled + size / before * direction

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                _, _, _, results_and_one = _per_runner(rows)
                value = rows["logs"].to_numpy() / results_and_one - _level(course)(rows)
                yield pa.RecordBatch.from_arrays(
                    [rows["name"], rows["sexe"], pa.array((results_and_one - 1).astype(np.int64)),
                     rows["events"].value_lengths().cast(pa.int64()), pa.array(np.exp(value))],
                    ["name", "sexe", "n_results", "n_events", "time_ratio"])

    ratings = runners.mapInArrow(rated, "name string, sexe string, n_results bigint, n_events bigint, time_ratio double")
    return ratings, spark.createDataFrame(list(zip(names, course.tolist())), "event_id string, course double")


def runner_ratings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rate all runners; the courses' values are written out."""
    pages = read_pages(spark, tables_dir)
    finishers = finisher_rows(pages_in_use(pages), needs_spread(pages), cells={"Nom": "name", "Sexe": "sexe"})
    ratings, courses = rate_runners(finishers.select(event_of("url").alias("event_id"), "name", "sexe", finish_seconds("temps").alias("finish_s")))
    courses.write.mode("errorifexists").parquet(output_dir or fresh_output_dir(spark, "event_courses"))
    return ratings
