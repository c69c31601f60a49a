"""Long passages that documents share, found with a sparse suffix array.

Only suffixes that begin at a minimiser are kept: in every stretch of words as
long as the shortest passage, the first window with the smallest hash.  Equal
passages so keep the same suffixes.  Spark sorts them over the whole corpus.
Suffixes with the same words around them share all their stretches.  Where the
words around differ, the stretches that a neighbour may share meet by hash,
whatever sorts between their holders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.exchange import PACKED, bucket_count, pack, unpack
from sheaf.llm.words import WHITE_SPACE, chunks, mixed, split_words, window_hashes, word_hashes
from sheaf.session import materialize
from sheaf.sources.tables import read_table

PASSAGE_WORDS = 50

#: Words whose hash decides which suffixes are kept.
SEED_WORDS = 13

#: Stretches of words that a task compares at once.
STRETCHES = 1 << 20

#: The stretches of a suffix begin ``least`` to ``most`` words before it.
SUFFIXES = "suffix binary, doc_id bigint, at bigint, least int, most int"
SPANS = "doc_id bigint, start bigint, end bigint, other_id bigint"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` consecutive values, by doubling."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def _minimisers(hashes: np.ndarray, first: np.ndarray, passage: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words at which the first smallest seed of some stretch of ``passage`` words begins, and how far before them such stretches begin."""
    if len(hashes) < passage:
        return (np.zeros(0, np.int64),) * 3
    seeds = np.full(len(hashes) - seed + 1, np.uint64(2**64 - 1))
    value, at = window_hashes(hashes, first, seed)
    seeds[at] = value
    width = passage - seed + 1
    least = _sliding(seeds, width, np.minimum)
    inside = np.zeros(len(least), bool)
    inside[window_hashes(hashes, first, passage)[1]] = True
    least = np.where(inside, least, 0)
    none = np.zeros(width - 1, np.uint64)
    least = np.concatenate([none, least, none])
    at = np.flatnonzero(_sliding(least, width, np.maximum) == seeds)
    again = np.concatenate([[False], seeds[at[1:]] == seeds[at[:-1]]])[: len(at)]
    back = np.arange(width)
    fits = least[at[:, None] - back + width - 1] == seeds[at][:, None]
    fits &= back < np.where(again, np.diff(at, prepend=0), width)[:, None]
    some = fits.any(axis=1)
    return at[some], fits[some].argmax(axis=1), width - 1 - fits[some, ::-1].argmax(axis=1)


def _suffixes(batches: Iterator[pa.RecordBatch], passage: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Kept suffixes: 16-bit hashes of the words that follow, then of those before, nearest first; 0 is outside the text."""
    around = np.concatenate([np.arange(passage), -np.arange(1, passage - seed + 1)])
    for chunk in chunks(batches):
        words = split_words(chunk["text"], ~WHITE_SPACE)
        hashes = word_hashes(words)
        found = _minimisers(hashes, words.first, passage, seed)
        text = words.text_of()
        short = np.maximum(hashes >> np.uint64(48), 1).astype(">u2")
        for part, least, most in zip(*(np.array_split(x, len(x) // 20_000 + 1) for x in found)):
            place = part[:, None] + around
            inside = (place >= words.first[text[part]][:, None]) & (place < words.first[text[part] + 1][:, None])
            context = np.where(inside, short[np.clip(place, 0, max(len(short) - 1, 0))], 0).astype(">u2") if len(part) else np.zeros((0, len(around)), ">u2")
            size = context.shape[1] * 2
            packed = pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer((np.arange(len(part) + 1) * size).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(context))])
            yield pa.RecordBatch.from_arrays(
                [packed, chunk["doc_id"].take(pa.array(text[part])), pa.array(part - words.first[text[part]]),
                 pa.array(least.astype(np.int32)), pa.array(most.astype(np.int32))], ["suffix", "doc_id", "at", "least", "most"])


def _partners(new: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Another document of each row's group, or its own if there is none; groups begin at ``new`` and are sorted by document."""
    head = np.flatnonzero(new)
    size = np.diff(head, append=len(new))
    first, last = np.repeat(doc_id[head], size), np.repeat(doc_id[head + size - 1], size)
    return np.where(doc_id == first, last, first)


def _begins(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _stretches(context: np.ndarray, row: np.ndarray, back: np.ndarray, passage: int) -> np.ndarray:
    """Hashes of the stretches that begin ``back`` words before the suffixes in ``row``."""
    base = mixed(np.array([1], np.uint64))[0] | np.uint64(1)
    before = context.shape[1] - passage
    in_order = mixed(np.concatenate([context[:, :passage - 1 : -1], context[:, :passage]], axis=1).astype(np.uint64))
    sums = np.zeros((len(context), context.shape[1] + 1), np.uint64)
    for j in range(context.shape[1]):
        sums[:, j + 1] = sums[:, j] * base + in_order[:, j]
    power = np.multiply.reduce(np.full(passage, base))
    return mixed(sums[row, before - back + passage] - sums[row, before - back] * power)


def _compared(rows: pa.RecordBatch, passage: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Spans of sorted suffixes that have the same words around them in another document, and stretches that others may share."""
    context = np.frombuffer(b"".join(rows["suffix"].to_pylist()), ">u2").reshape(rows.num_rows, -1)
    doc_id, at, least, most = (rows[n].to_numpy().astype(np.int64) for n in ("doc_id", "at", "least", "most"))
    new = np.concatenate([[True], (context[1:] != context[:-1]).any(axis=1)])
    other = _partners(new, doc_id)
    shared = other != doc_id
    spans = [x[shared] for x in (doc_id, at - most, at - least + passage, other)]

    # No suffix has more following words in common than a neighbour; those of the first and last group may be elsewhere.
    head = np.flatnonzero(new)
    differ = context[head[1:], :passage] != context[head[1:] - 1, :passage]
    common = np.concatenate([[passage], np.where(differ.any(axis=1), differ.argmax(axis=1), passage), [passage]])
    near = np.repeat(np.maximum(common[1:], common[:-1]), np.diff(head, append=len(new)))
    # One suffix stands for all that have the same words around them.
    least = np.maximum(least, passage - near)
    count = np.where(new | ~shared, np.maximum(most - least + 1, 0), 0)
    used = np.flatnonzero(count)
    row = np.repeat(np.arange(len(used)), count[used])
    back = np.arange(len(row)) - np.repeat(np.cumsum(count[used]) - count[used], count[used]) + least[used][row]
    return spans, [_stretches(context[used], row, back, passage), doc_id[used][row], at[used][row] - back]


def _met(hashes: np.ndarray, doc_id: np.ndarray, start: np.ndarray, passage: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Spans of stretches that another document has too, and the stretches that are left to meet others: one of each shared one."""
    order = np.lexsort((start, doc_id, hashes))
    hashes, doc_id, start = hashes[order], doc_id[order], start[order]
    new = _begins(hashes)
    other = _partners(new, doc_id)
    shared = other != doc_id
    left = new | ~shared
    return [x[shared] for x in (doc_id, start, start + passage, other)], [x[left] for x in (hashes, doc_id, start)]


def _neighbours(batches: Iterator[pa.RecordBatch], passage: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Shared spans of a sorted partition, and packed stretches to compare with those of other partitions."""
    names = ["doc_id", "start", "end", "other_id"]
    schema = pa.schema([(n, pa.int64()) for n in names] + [("bucket", pa.int32())] + [(n, pa.binary()) for n in ("owners", "runs", "places", "hashes")])

    def row_batch(columns: dict) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def meet() -> Iterator[pa.RecordBatch]:
        spans, (hashes, doc_id, start) = _met(*map(np.concatenate, zip(*held)), passage)
        yield row_batch(dict(zip(names, spans)))
        order = np.lexsort((start, doc_id))
        packed = pack((hashes[order] % np.uint64(buckets)).astype(np.int64), doc_id[order], start[order], hashes[order])
        yield row_batch({n: packed[n].to_pylist() for n in packed.schema.names})

    held: list[list[np.ndarray]] = []
    for batch in batches:
        for low in range(0, batch.num_rows, 10_000):
            spans, stretches = _compared(batch.slice(low, 10_000), passage)
            yield row_batch(dict(zip(names, spans)))
            held.append(stretches)
            if sum(len(x[0]) for x in held) > STRETCHES:
                yield from meet()
                held.clear()
    if held:
        yield from meet()


def _meet_all(rows: pa.Table, passage: int) -> pa.Table:
    doc_id, start, hashes = unpack(rows)
    spans, _ = _met(hashes, doc_id, start.astype(np.int64), passage)
    return pa.table(dict(zip(("doc_id", "start", "end", "other_id"), spans)))


def find_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Passages of at least ``passage`` words that a document shares with another one.

    ``docs`` needs ``doc_id`` (an integer) and ``text``.  Returns a row for
    each maximal stretch of a document that such passages cover: ``start`` and
    ``end`` in words (end exclusive) and ``other_ids``, documents that hold a
    part of it; of many copies only some are named.  Null, empty and shorter texts share nothing.  Rows without an id are left
    out, and rows with the same id count as one document.  Words are compared
    by hash: an end may be one word late about once in 65,000 passages.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    suffixes = texts.mapInArrow(partial(_suffixes, passage=passage, seed=seed), SUFFIXES)
    key, buckets = ["suffix", "doc_id", "at"], bucket_count(spark)
    compared = materialize(suffixes.repartitionByRange(*key).sortWithinPartitions(*key)
                           .mapInArrow(partial(_neighbours, passage=passage, buckets=buckets), f"{SPANS}, {PACKED}"), "passages")
    met = (compared.where("bucket is not null").select("bucket", "owners", "runs", "places", "hashes")
           .groupBy("bucket").applyInArrow(lambda rows: _meet_all(rows, passage), SPANS))
    matches = compared.where("bucket is null").select("doc_id", "start", "end", "other_id").union(met)

    # Overlapping passages of a document merge; its passages are few, and copies of them fall together first.
    spans = matches.groupBy("doc_id", "start", "end").agg(F.min("other_id").alias("other_id"))
    merged = F.aggregate(
        F.sort_array(F.collect_list(F.struct("start", "end", "other_id"))),
        F.lit(None).cast("array<struct<start:bigint,end:bigint,other_ids:array<bigint>>>"),
        lambda done, x: F.when(done.isNull(), F.array(_span(x["start"], x["end"], F.array(x["other_id"])))).when(
            x["start"] <= F.element_at(done, -1)["end"],
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(_span(
                F.element_at(done, -1)["start"], F.greatest(F.element_at(done, -1)["end"], x["end"]),
                F.array_union(F.element_at(done, -1)["other_ids"], F.array(x["other_id"]))))))
        .otherwise(F.concat(done, F.array(_span(x["start"], x["end"], F.array(x["other_id"]))))))
    return spans.groupBy("doc_id").agg(merged.alias("spans")).select("doc_id", F.inline("spans"))


def _span(start, end, other_ids):
    return F.struct(start.alias("start"), end.alias("end"), other_ids.alias("other_ids"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents share."""
    return find_repeated_passages(read_table(spark, tables_dir, "documents"))
