"""Groups of documents whose sets of word shingles are similar: an exact join on Jaccard similarity.

The join uses relations between sets to skip work:

* Equal sets count as one.
* A set that shares too few of its shingles with any other has no partner.
* The remaining sets have an inverted index on their rarest shared shingles.
  An entry is skipped where its position or size rules a match out.
* A set is first compared with one leader of its lists, then with a few members
  of each list's largest group.  A set that is similar to one of them takes
  over its group, so entries of one group need not be compared with each
  other.
* Entries that are then still in different groups are compared through a
  central set, which stands for the members of a large group.  A set first
  meets the member closest to it.  How much a set has in common with the
  central set then bounds what it can share with any other member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.components import connected_components
from sheaf.llm.exchange import PACKED, bucket_count, pack, unpack
from sheaf.llm.words import LOWER, WHITE_SPACE, Words, chunks, mixed, split_words, window_hashes, word_hashes
from sheaf.session import materialize
from sheaf.sources.tables import read_table

SHINGLE_WORDS = 5

#: Least similarity in percent.
SIMILARITY = 75

#: Members of a list's largest group that other sets meet before the full comparison; affects speed only.
MEMBERS_MET = 16

#: Members of a group that its central set is found from; affects speed only.
CENTRAL_MEMBERS = 64


def _shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts (text index and hash, in order), set sizes, and a key of each set."""
    hashes = word_hashes(words)
    shingles, at = window_hashes(hashes, words.first, width)
    text = words.text_of()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):  # a shorter text is one shingle
        whole = np.zeros(len(short), np.uint64)
        for j in range(width - 1):
            more = words.counts[short] > j
            whole[more] = mixed(whole[more] + hashes[words.first[short[more]] + j])
        shingles, text = np.concatenate([shingles, whole]), np.concatenate([text, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    shingles, text = shingles[new], text[new]
    size = np.bincount(text, minlength=len(words.counts))
    bounds = np.concatenate([[0], np.cumsum(size)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
    return text, shingles, size, mixed(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64)).view(np.int64)


def _set_keys(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        *_, size, key = _shingle_sets(split_words(chunk["text"], ~WHITE_SPACE, LOWER), width)
        yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(size), pa.array(key)], ["doc_id", "n_shingles", "set_key"])


def _shingles(batches: Iterator[pa.RecordBatch], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles by hash bucket, once for equal sets of a chunk."""
    for chunk in chunks(batches):
        text, shingles, _, key = _shingle_sets(split_words(chunk["text"], ~WHITE_SPACE, LOWER), width)
        once = np.zeros(len(key), bool)
        once[np.unique(key, return_index=True)[1]] = True
        text, shingles = text[once[text]], shingles[once[text]]
        if len(text):
            yield pack((shingles >> np.uint64(33)).astype(np.int64) % buckets, key[text], np.zeros(len(text)), shingles)


def _shared_shingles(rows: pa.Table, buckets: int) -> pa.Table:
    """Shingles of at least two sets, with the number of sets, by bucket of their set."""
    key, _, shingles = unpack(rows)
    order = np.lexsort((key, shingles))
    key, shingles = key[order], shingles[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (shingles[1:] != shingles[:-1])])
    key, shingles = key[new], shingles[new]
    start = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    count = np.diff(start, append=len(key))
    count = np.repeat(count, count)
    key, shingles, count = key[count > 1], shingles[count > 1], count[count > 1]
    order = np.argsort(key, kind="stable")
    return pa.Table.from_batches([pack(key[order] % buckets, key[order], count[order], shingles[order])])


CANDIDATES = "set_id bigint, size bigint, shingles binary"


def _candidates(sets: pa.Table, rows: pa.Table, similarity: int) -> pa.Table:
    """Sets that share enough shingles to have a partner: their shared shingles, rarest first."""
    key, count, shingles = unpack(rows)
    order = np.lexsort((shingles, count, key))
    key, shingles = key[order], shingles[order]
    out: dict[str, list] = {"set_id": [], "size": [], "shingles": []}
    own = sets["set_key"].to_numpy()
    for low, high, set_id, size in zip(np.searchsorted(key, own), np.searchsorted(key, own, "right"),
                                       sets["set_id"].to_pylist(), sets["size"].to_pylist()):
        if high > low and 100 * (high - low) >= similarity * size:
            for name, value in (("set_id", set_id), ("size", size), ("shingles", shingles[low:high].tobytes())):
                out[name].append(value)
    return pa.table(out, pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("shingles", pa.binary())]))


def _entries(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Index entries: two similar sets have one of these shingles of both in common.

    ``left`` is the number of shared shingles from the entry's position on.
    """
    for batch in batches:
        for set_id, size, packed in zip(*(batch[n].to_pylist() for n in ("set_id", "size", "shingles"))):
            shingles = np.frombuffer(packed, "<i8")
            count = len(shingles) + similarity * size // -100 + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[:count]), pa.array(np.full(count, set_id)), pa.array(np.full(count, size)),
                 pa.array(np.arange(len(shingles), len(shingles) - count, -1))], ["shingle", "set_id", "size", "left"])


def _may_match(a: str, b: str, similarity: int) -> Column:
    """Whether sizes and positions of two entries of one list leave room for a match."""
    needed = F.lit(similarity) * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    return F.lit(100 + similarity) * F.least(f"{a}.left", f"{b}.left") >= needed


def _similar(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b, x, y in zip(*(batch[n].to_pylist() for n in ("a_size", "b_size", "a_shingles", "b_shingles"))):
            both = len(np.intersect1d(np.frombuffer(x, "<i8"), np.frombuffer(y, "<i8"), assume_unique=True))
            keep.append(100 * both >= similarity * (a + b - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("size").alias(f"{x}_size"), F.col("shingles").alias(f"{x}_shingles"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        partial(_similar, similarity=similarity), "a bigint, b bigint"), "similar_sets")


def _open_entries(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Entries of lists that hold several groups, with their own group and the list's largest (``main``)."""
    groups = connected_components(links)
    grouped = entries.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "shingle", "set_id", "size", "left", F.coalesce("component", "set_id").alias("group"))
    by_group = grouped.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    main = by_group.groupBy("shingle").agg(
        F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    return materialize(grouped.join(main, "shingle").drop("groups"), "open_entries")


def _similar_sets(sets: DataFrame, similarity: int) -> DataFrame:
    """Groups (``node``, ``component``) of the candidate sets."""
    entries = materialize(sets.mapInArrow(partial(_entries, similarity=similarity),
                                          "shingle bigint, set_id bigint, size bigint, left bigint"), "index_entries")
    entry = F.struct("set_id", "size", "left")
    any_order = F.xxhash64("set_id")
    ids = (F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))

    # Each set meets one leader: that of most of its lists.
    leaders = entries.groupBy("shingle").agg(F.count("*").alias("n"), F.min_by(entry, any_order).alias("a")).where("n > 1")
    met = (entries.join(leaders, "shingle").select("a", entry.alias("b"))
           .where("a.set_id <> b.set_id").where(_may_match("a", "b", similarity)).groupBy(*ids).agg(F.count("*").alias("lists")))
    links = _links(met.groupBy("b").agg(F.min_by("a", F.struct(-F.col("lists"), F.xxhash64("a"))).alias("a")), sets, similarity)

    # Sets outside a list's largest group meet some members of it; most that belong there join it here.
    open_ = _open_entries(entries, links)
    members = open_.where("group = main").groupBy("shingle", F.pmod(any_order, F.lit(MEMBERS_MET))).agg(
        F.min_by(entry, any_order).alias("b"))
    some = (open_.where("group <> main").select("shingle", entry.alias("a")).join(members, "shingle")
            .where(_may_match("a", "b", similarity)).select(*ids))
    links = links.union(_links(some, sets, similarity))

    around = _central_entries(_open_entries(entries, links), sets, similarity)
    central = _links(_closest_member_pairs(around), sets, similarity)
    around = _joined_groups(around, central)
    return connected_components(links.union(central).union(_links(_outside_pairs(around, similarity), sets, similarity)))


def _central_set(members: pa.Table) -> pa.Table:
    """The shingles that most of the given members of a group hold."""
    held = np.concatenate([np.frombuffer(x, "<i8") for x in members["shingles"].to_pylist()])
    shingles, count = np.unique(held, return_counts=True)
    return pa.table([members["main"].slice(0, 1), pa.array([shingles[2 * count > len(members)].tobytes()])], ["main", "central"])


def _entries_around(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Index entries with the shingles of a central set last; ``common`` is the number of these that the set has."""
    for batch in batches:
        for row in batch.to_pylist():
            shingles, central = (np.frombuffer(row[n], "<i8") for n in ("shingles", "central"))
            inside = np.isin(shingles, central, assume_unique=True)
            order = np.argsort(inside, kind="stable")
            count = len(shingles) + similarity * row["size"] // -100 + 1
            same = lambda n: pa.array(np.full(count, row[n]))
            yield pa.RecordBatch.from_arrays(
                [same("main"), same("group"), pa.array(shingles[order][:count]), same("set_id"), same("size"),
                 pa.array(np.arange(len(shingles), len(shingles) - count, -1)), pa.array(inside[order][:count]),
                 pa.array(np.full(count, inside.sum()))],
                ["main", "group", "shingle", "set_id", "size", "left", "inside", "common"])


def _central_entries(open_: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Index entries of open lists, ordered by the central set of each list's largest group.

    Any central set gives right results, so a few members are enough to find one.
    """
    around = open_.select("main", "set_id", "group").distinct()
    sample = around.where("group = main").groupBy("main", F.pmod(F.xxhash64("set_id"), F.lit(CENTRAL_MEMBERS))).agg(
        F.min_by("set_id", F.xxhash64("set_id")).alias("set_id")).select("main", "set_id")
    central = sample.join(sets.select("set_id", "shingles"), "set_id").groupBy("main").applyInArrow(_central_set, "main bigint, central binary")
    return materialize(around.join(central, "main").join(sets, "set_id").mapInArrow(
        partial(_entries_around, similarity=similarity),
        "main bigint, `group` bigint, shingle bigint, set_id bigint, size bigint, left bigint, inside boolean, common bigint"), "central_entries")


def _closest_member_pairs(entries: DataFrame) -> DataFrame:
    """Each set outside a large group with the member that differs least from the group's central set.

    A set that is similar to many members is most often similar to this one.
    """
    apart = F.struct(F.col("size") - 2 * F.col("common"), "set_id")
    closest = entries.where("group = main").groupBy("main").agg(F.min_by("set_id", apart).alias("b"))
    return entries.where("group <> main").select("main", F.col("set_id").alias("a")).distinct().join(closest, "main").select("a", "b")


def _joined_groups(entries: DataFrame, links: DataFrame) -> DataFrame:
    """The entries, with groups that a link ties to a list's largest group as part of it."""
    group_of = entries.select("main", "set_id", "group").distinct()
    ends = links.select("a", "b").union(links.select("b", "a"))
    inside = group_of.where("group = main").select("main", F.col("set_id").alias("b"))
    joined = (group_of.where("group <> main").join(ends, F.col("set_id") == F.col("a")).join(inside, ["main", "b"])
              .select("main", "group", F.lit(True).alias("joined")).distinct())
    return materialize(entries.join(joined, ["main", "group"], "left").withColumn(
        "group", F.when(F.col("joined"), F.col("main")).otherwise(F.col("group"))).drop("joined"), "central_entries")


def _outside_pairs(entries: DataFrame, similarity: int) -> DataFrame:
    """Pairs of sets of different groups that may still be similar, from lists that most members of a large group fill.

    The shingles of the largest group's central set come last in every entry's
    order.  If the first shingle that two sets share lies outside it, they meet
    there, in a short list.  If not, they share central shingles only, so no
    more of them than either has; sets with too few are not compared at all.
    """
    def enough(common: Column, sizes: Column) -> Column:
        return F.lit(100 + similarity) * common >= F.lit(similarity) * sizes

    smallest = entries.where("inside").groupBy("main", "shingle").agg(F.min("size").alias("smallest"))
    outer = entries.where("group <> main")
    far = outer.where("not inside").unionByName(
        outer.where("inside").join(smallest, ["main", "shingle"])
        .where(enough(F.col("common"), F.col("size") + F.greatest("smallest", "common"))).drop("smallest"))
    same_list = (F.col("a.main") == F.col("b.main")) & (F.col("a.shingle") == F.col("b.shingle"))
    return (far.alias("a").join(entries.alias("b"), same_list).where("a.group <> b.group").where(_may_match("a", "b", similarity))
            .where(~F.col("a.inside") | enough(F.least("a.common", "b.common"), F.col("a.size") + F.col("b.size")))
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Each document's group of near duplicates.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``similarity`` percent; a group is
    everything that links reach.  Words are runs of anything but ASCII white
    space, with A-Z lower-cased.  A text with fewer words is one shingle; one
    without words is linked with nothing.  ``docs`` needs ``doc_id`` (an
    integer) and ``text``.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of the group, for every row.  A row
    without an id belongs to no group; rows with the same id are each judged
    by their own text.
    """
    buckets = bucket_count(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    keyed = materialize(docs.mapInArrow(partial(_set_keys, width=width), "doc_id bigint, n_shingles bigint, set_key bigint"), "set_keys")
    filled = keyed.where("doc_id is not null and n_shingles > 0")
    sets = filled.groupBy("set_key").agg(F.min("doc_id").alias("set_id"), F.max("n_shingles").alias("size"))
    shared = (docs.where("doc_id is not null").mapInArrow(partial(_shingles, width=width, buckets=buckets), PACKED)
              .groupBy("bucket").applyInArrow(lambda rows: _shared_shingles(rows, buckets), PACKED))
    home = sets.withColumn("bucket", F.pmod("set_key", F.lit(buckets)).cast("int"))
    candidates = home.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        lambda left, right: _candidates(left, right, similarity), CANDIDATES)
    groups = _similar_sets(materialize(candidates, "candidate_sets"), similarity)
    named = sets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "set_id").alias("group"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return keyed.join(named, "set_key", "left").select("doc_id", "n_shingles", F.when(
        F.col("doc_id").isNotNull(), F.coalesce(alone, F.col("group"))).alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
