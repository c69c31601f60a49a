"""Removal of word passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash.  Spark brings
equal hashes together and finds the smallest document id that holds each; the
windows of all later documents are repeated.  Overlapping repeated windows
merge into maximal intervals, and their words go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.exchange import PACKED, bucket_count, pack, unpack
from sheaf.llm.words import WHITE_SPACE, chunks, intervals, joined, split_words, window_hashes, word_hashes
from sheaf.sources.tables import read_table

WINDOW_WORDS = 13

DEDUPED = ("doc_id bigint, n_words bigint, n_removed bigint, removed_from array<int>, removed_to array<int>, "
           "kept_text string")


def _hashed_windows(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows by hash bucket; those that an earlier document of the same chunk holds are settled here.

    A passage that a third of all documents share so leaves a task once for
    each chunk.  Settled windows travel without a hash.
    """
    for chunk in chunks(batches):
        ids = chunk["doc_id"].to_numpy()
        words = split_words(chunk["text"], ~WHITE_SPACE)
        hashes, at = window_hashes(word_hashes(words), words.first, width)
        if not len(at):
            continue
        text = words.text_of()[at]
        owner, place = ids[text], at - words.first[text]
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]]))
        least = np.empty_like(owner)
        least[order] = np.repeat(np.minimum.reduceat(owner[order], starts), np.diff(starts, append=len(at)))
        open_, settled = np.flatnonzero(owner == least), np.flatnonzero(owner != least)
        bucket = (hashes >> np.uint64(33)).astype(np.int64) % buckets
        yield pack(bucket[open_], owner[open_], place[open_], hashes[open_])
        if len(settled):
            yield pack(owner[settled] % buckets, owner[settled], place[settled])


def _repeated_windows(rows: pa.Table, buckets: int) -> pa.Table:
    """Windows whose hash has an owner with a smaller id, by bucket of their owner."""
    settled = rows.filter(pc.is_null(rows["hashes"]))
    owner, place, hashes = unpack(rows.filter(pc.is_valid(rows["hashes"])))
    order = np.lexsort((owner, hashes))
    hashes, owner, place = hashes[order], owner[order], place[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    later = np.flatnonzero(owner != np.repeat(owner[starts], np.diff(starts, append=len(owner))))
    later = later[np.lexsort((place[later], owner[later]))]
    found = pack(owner[later] % buckets, owner[later], place[later])
    return pa.concat_tables([settled, pa.Table.from_batches([found])])


def _without(docs: pa.Table, rows: pa.Table, width: int) -> pa.Table:
    """The documents of one bucket without the words that their repeated windows cover."""
    owner, place, _ = unpack(rows)
    order = np.argsort(owner, kind="stable")
    owner, place = owner[order], place[order].astype(np.int64)
    out = []
    for chunk in chunks(docs.to_batches()):
        ids = chunk["doc_id"].to_numpy(zero_copy_only=False)
        words = split_words(chunk["text"], ~WHITE_SPACE)
        change = np.zeros(len(words.start) + width + 1, np.int32)
        low, high = np.searchsorted(owner, ids), np.searchsorted(owner, ids, "right")
        for i in np.flatnonzero(high > low):
            at = place[low[i] : high[i]]
            at = at[at <= words.counts[i] - width] + words.first[i]
            np.add.at(change, at, 1)
            np.add.at(change, at + width, -1)
        gone = np.cumsum(change)[: len(words.start)] > 0
        text = words.text_of()
        removed = np.bincount(text[gone], minlength=len(ids)).astype(np.int64)
        out.append(pa.RecordBatch.from_arrays(
            [chunk["doc_id"], pa.array(words.counts), pa.array(removed), *intervals(words, gone),
             joined(words, ~gone).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "removed_from", "removed_to", "kept_text"]))
    return pa.Table.from_batches(out, None if out else _EMPTY)


_EMPTY = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                    ("removed_from", pa.list_(pa.int32())), ("removed_to", pa.list_(pa.int32())),
                    ("kept_text", pa.string())])


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of windows that start in a document with a smaller id.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  Words are runs of anything but ASCII white space.  Windows are
    judged on the input, so the first holder of a passage always keeps it,
    and a window repeated only within one document stays.  Returns one row
    per row of ``docs``: the number of words, the removed intervals (word
    positions, ends exclusive) and the kept words joined by one space.

    A null or empty text has no words.  Rows without an id keep their whole
    text and are never the first holder of a passage.  Rows that share an id
    count as one document: a window that is repeated in one of them is removed
    at that position from all.
    """
    spark = docs.sparkSession
    buckets = bucket_count(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    windows = docs.where("doc_id is not null").mapInArrow(
        partial(_hashed_windows, width=width, buckets=buckets), PACKED)
    repeated = windows.groupBy("bucket").applyInArrow(
        lambda rows: _repeated_windows(rows, buckets), PACKED)
    home = F.coalesce(F.pmod("doc_id", F.lit(buckets)), F.pmod(F.xxhash64("text"), F.lit(buckets))).cast("int")
    return (docs.withColumn("bucket", home).groupBy("bucket")
            .cogroup(repeated.groupBy("bucket"))
            .applyInArrow(lambda left, right: _without(left, right, width), DEDUPED))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without repeated 13-word passages: word counts and a digest of the kept words."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
                       "removed_from", "removed_to")
