"""Finding benchmark passages in training documents.

Documents are indexed shard by shard with an FM-index over their words, and all
benchmark passages are searched in each shard at once.  A word that no
benchmark item has cannot lie in an occurrence, so the index holds only the
stretches between such words, and only those as long as the shortest passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from sheaf.llm.fm_index import FmIndex
from sheaf.llm.words import ALPHANUMERIC, LOWER, chunks, intervals, split_words, word_hashes
from sheaf.sources.tables import read_table

WINDOW_WORDS = 13

#: Share of a document's words from which on benchmark passages make it contaminated: one in twenty.
MIN_SHARE = 20

#: Benchmark characters searched at once.  Larger sets are split into several passes of the same stage.
BLOCK_CHARS = 16_000_000


@dataclass
class Passages:
    """Distinct windows of benchmark items, as rows of word numbers, and the items that have each."""

    vocabulary: np.ndarray  # sorted word hashes
    phrases: np.ndarray     # word numbers, filled up with -1 on the left
    bounds: np.ndarray      # items of phrase i: items[bounds[i]:bounds[i + 1]]
    items: np.ndarray       # item numbers
    names: list[str]

    @classmethod
    def of(cls, rows: list, width: int) -> Passages | None:
        """Passages of (item id, text) rows; an item of fewer words than ``width`` is one passage."""
        words = split_words(pa.array([r[1] for r in rows], pa.string()), ALPHANUMERIC, LOWER)
        if not len(words.start):
            return None
        vocabulary, number = np.unique(word_hashes(words), return_inverse=True)
        windows = [(number[max(a, b - width) : b] if b - a <= width else number[k : k + width], item)
                   for item, (a, b) in enumerate(zip(words.first, words.first[1:])) if b > a
                   for k in range(a, max(a, b - width) + 1)]
        table = np.full((len(windows), width), -1, np.int64)
        for i, (window, _) in enumerate(windows):
            table[i, width - len(window) :] = window
        phrases, which = np.unique(table, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), [item for _, item in windows]]), axis=1)
        return cls(vocabulary, phrases, np.searchsorted(pairs[0], np.arange(len(phrases) + 1)), pairs[1], [str(r[0] or "") for r in rows])


def _mark(chunk: pa.RecordBatch, passages: Passages) -> list[pa.Array]:
    """Word counts, merged hit intervals and item ids of one shard, added to what earlier passes found."""
    words = split_words(chunk["text"], ALPHANUMERIC, LOWER)
    total, width = len(words.start), passages.phrases.shape[1]
    size = (passages.phrases >= 0).sum(1)
    hashes = word_hashes(words)
    number = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    known = passages.vocabulary[number] == hashes
    change = np.zeros(total + width + 1, np.int64)
    for name, sign in (("hit_from", 1), ("hit_to", -1)):  # of earlier passes
        lists = chunk[name]
        np.add.at(change, np.repeat(words.first[:-1], lists.value_lengths()) + lists.flatten().to_numpy(), sign)

    text = words.text_of()
    same = np.concatenate([[False], (text[1:] == text[:-1]) & known[1:] & known[:-1]])[:total]
    stretch = np.cumsum(~same) - 1
    used = np.flatnonzero(known & (np.bincount(stretch)[stretch] >= size.min())) if total else np.zeros(0, np.int64)
    found = [set(x) for x in chunk["item_ids"].to_pylist()]
    if len(used):
        breaks = np.flatnonzero(np.diff(stretch[used])) + 1
        symbols = np.insert(number[used] + 1, breaks, 0)
        origin = np.insert(used, breaks, -1)
        which, at = FmIndex(symbols).find(np.where(passages.phrases >= 0, passages.phrases + 1, -1))
        at = origin[at]
        np.add.at(change, at, 1)
        np.add.at(change, at + size[which], -1)
        for i, phrase in np.unique(np.stack([text[at], which]), axis=1).T if len(at) else ():
            found[i].update(passages.names[x] for x in passages.items[passages.bounds[phrase] : passages.bounds[phrase + 1]])
    hit = np.cumsum(change)[:total] > 0
    return [pa.array(words.counts), *intervals(words, hit), pa.array([sorted(x) for x in found], pa.list_(pa.string()))]


def mark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the benchmark passages that each document holds.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    Words are runs of ASCII letters and digits and all non-ASCII characters,
    with A-Z lower-cased.  A passage is a window of ``width`` words of an item,
    or the whole item if it is shorter.  Adds (and replaces, if ``docs`` has
    them) ``n_words``, the merged intervals ``hit_from`` and ``hit_to`` in
    words, and ``item_ids``.  Null and empty texts have no words; an item
    without words matches nothing; an item without an id is named by an empty
    string.  Every row is searched on its own.
    """
    added = StructType().add("n_words", LongType()).add("hit_from", ArrayType(IntegerType())).add(
        "hit_to", ArrayType(IntegerType())).add("item_ids", ArrayType(StringType()))
    marked = docs.withColumns({"text": F.col("text").cast("string")} | {
        f.name: F.lit(0).cast(f.dataType) if f.name == "n_words" else F.array().cast(f.dataType) for f in added})
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    names = [f.name for f in added]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        passages = Passages.of(rows or [("", "")], width) or Passages(
            np.zeros(1, np.uint64), np.zeros((1, width), np.int64), np.zeros(2, np.int64), np.zeros(0, np.int64), [])

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                columns = dict(zip(chunk.schema.names, chunk.columns)) | dict(zip(names, _mark(chunk, passages)))
                yield pa.RecordBatch.from_pydict(columns)

        marked = marked.mapInArrow(search, marked.schema)
    return marked


def with_contamination(marked: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the words inside passages, and ``contaminated``: at least one word in twenty."""
    hit = F.aggregate(F.zip_with("hit_to", "hit_from", lambda a, b: a - b), F.lit(0), lambda s, x: s + x).cast("bigint")
    return marked.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (MIN_SHARE * F.col("n_hit") >= F.col("n_words")))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words, a digest of the items found, and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = with_contamination(mark_passages(docs, read_table(spark, tables_dir, "benchmark")))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"), "contaminated",
                         "hit_from", "hit_to")
