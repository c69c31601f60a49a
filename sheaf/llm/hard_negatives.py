"""Hard negatives of anchor vectors: close vectors of another label, but not too close.

The vectors lie in blocks in the order of a Hilbert curve, so a block holds
near ones, and every block has a zone map: the least and greatest value of
each component.  Interval arithmetic on a zone map bounds all inner products of
an anchor with a block.  A block is read for the anchors whose windows of scores
meet these bounds, and for no others.  All results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.session import materialize

#: Vector components are multiplied by this and rounded down.
SCALE = 256

#: Rounded components end here (at embedding values of 65,536), so that scores fit 64 bits.
LIMIT = 1 << 24

BLOCK_ROWS = 4096
PACK_ANCHORS = 1024

#: Zone maps compared with a pack of anchors at once.
PAGE_ZONES = 1024

#: The curve runs through the components that vary most, with so many bits for each.
CURVE_COMPONENTS, CURVE_BITS = 8, 7

#: Scores held at once by a task.
HELD = 4 << 20

NO_LIMIT = np.iinfo(np.int64).max

MINED = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
         "negative_score bigint")
_BLOCK = "block bigint, ids binary, labels binary, anchors binary, vectors binary, least binary, greatest binary"
_WINDOWS = ["window_of", "low", "high", "positive_ids", "positive_scores"]
_PACK = "pack bigint, ids binary, labels binary, vectors binary, " + ", ".join(f"{name} binary" for name in _WINDOWS)
_FOUND = "pack bigint, place bigint, anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of cells (one per row) of a grid with ``2**bits`` cells a side.

    This is Skilling's transform: undo the rotations of all levels, take the
    Gray code, then interleave the bits.
    """
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            high = axis >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> level & 1
    return index


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def _component_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = int(np.max(batch["vector"].value_lengths().to_numpy(), initial=0))
        x = _matrix(batch["vector"], width).astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width)), pa.array(np.full(width, len(x))), pa.array(x.sum(0)), pa.array((x * x).sum(0)),
             pa.array(np.abs(x).max(0, initial=0))], ["component", "n", "total", "squares", "largest"])


def _on_curve(batches: Iterator[pa.RecordBatch], width: int, kind: str, chosen: np.ndarray, mean: np.ndarray,
              spread: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _matrix(batch["vector"], width)
        side = 1 << CURVE_BITS
        cells = np.clip(side / 2 + (x[:, chosen] - mean) / spread * side / 4, 0, side - 1)
        vectors = pa.array([row.tobytes() for row in x.astype(kind)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["label"], batch["anchor"], vectors, pa.array(hilbert_index(cells, CURVE_BITS))],
            ["vec_id", "label", "anchor", "vector", "curve"])


def _blocks(batches: Iterator[pa.RecordBatch], width: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive vectors with their zone maps."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            data = b"".join(rows["vector"].to_pylist())
            x = np.frombuffer(data, kind).reshape(len(rows), width)
            yield pa.RecordBatch.from_pylist([{
                "block": number, "ids": rows["vec_id"].to_numpy().tobytes(), "labels": rows["label"].to_numpy().tobytes(),
                "anchors": rows["anchor"].to_numpy(zero_copy_only=False).tobytes(), "vectors": data,
                "least": x.min(0).tobytes(), "greatest": x.max(0).tobytes()}], _schema(_BLOCK))
            number += 1


def _schema(columns: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _exact(x: np.ndarray, bound: int) -> np.ndarray:
    """The vectors in the fastest number type whose inner products, at most ``bound``, are exact."""
    return x.astype(np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64)


def _pack_row(number: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list[np.ndarray]) -> dict:
    """A pack of anchors and its windows: the anchor, score limits and positive of each."""
    return ({"pack": number, "ids": ids.tobytes(), "labels": labels.tobytes(), "vectors": vectors.tobytes()}
            | {name: values.astype(np.int64).tobytes() for name, values in zip(_WINDOWS, windows)})


def _anchor_packs(batches: Iterator[pa.RecordBatch], width: int, kind: str, bound: int, positives: int) -> Iterator[pa.RecordBatch]:
    """Anchors with the scores that their positives must reach, as the anchor's own block already has as many."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple[np.ndarray, ...]] = []

    def packed() -> pa.RecordBatch:
        ids, labels, vectors, reach = (np.concatenate(parts) for parts in zip(*held))
        every = np.arange(len(ids))
        return pa.RecordBatch.from_pylist([_pack_row(number, ids, labels, vectors, [
            every, reach, np.full(len(ids), NO_LIMIT), every * 0, every * 0])], _schema(_PACK))

    for batch in batches:
        for row in batch.to_pylist():
            ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32)
            x = np.frombuffer(row["vectors"], kind).reshape(-1, width)
            anchors = np.flatnonzero(np.frombuffer(row["anchors"], bool))
            if not len(anchors):
                continue
            reach = np.full(len(anchors), -NO_LIMIT)
            for at in range(0, len(anchors), HELD // BLOCK_ROWS):
                some = anchors[at : at + HELD // BLOCK_ROWS]
                scores = (_exact(x[some], bound) @ _exact(x, bound).T).astype(np.float64)
                scores[(labels[some][:, None] != labels) | (ids[some][:, None] == ids)] = -np.inf
                if len(ids) > positives:
                    best = np.partition(scores, len(ids) - positives, 1)[:, len(ids) - positives]
                    known = np.isfinite(best)
                    # Above 2**53 a float rounds; one step down keeps the limit below the true score.
                    reach[at : at + len(some)][known] = np.nextafter(best[known], -np.inf).astype(np.int64) if bound >= 1 << 53 else best[known].astype(np.int64)
            held.append((ids[anchors], labels[anchors], x[anchors], reach))
            if sum(len(own[0]) for own in held) >= PACK_ANCHORS:
                yield packed()
                held, number = [], number + 1
    if held:
        yield packed()


def _read(row: dict, width: int, kind: str) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors and windows of a pack."""
    return (np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int32),
            np.frombuffer(row["vectors"], kind).reshape(-1, width), *(np.frombuffer(row[name], np.int64) for name in _WINDOWS))


def _needed(rows: pa.Table, width: int, kind: str) -> pa.Table:
    """The blocks of a page of zone maps that a window of the pack may find something in."""
    out: dict[str, list] = {"pack": [], "block": [], "wanted": []}
    for row in rows.to_pylist():
        _, _, x, of, low, high, *_ = _read(row, width, kind)
        zones = row["zones"]
        least, greatest = (np.frombuffer(b"".join(z[side] for z in zones), kind).reshape(len(zones), width).astype(float)
                           for side in ("least", "greatest"))
        up, down = np.maximum(x, 0).astype(float), np.minimum(x, 0).astype(float)
        most, fewest = up @ greatest.T + down @ least.T, up @ least.T + down @ greatest.T
        slack = 1e-9 * (1 + np.abs(most).max(initial=0))  # for scores too large for exact floats
        wanted = (most[of] + slack >= low[:, None]) & (fewest[of] - slack <= high[:, None])
        for i in np.flatnonzero(wanted.any(0)):
            out["pack"].append(row["pack"])
            out["block"].append(zones[i]["block"])
            out["wanted"].append(np.packbits(wanted[:, i]).tobytes())
    return pa.table(out, pa.schema([("pack", pa.int64()), ("block", pa.int64()), ("wanted", pa.binary())]))


def _best_in_block(rows: pa.Table, width: int, kind: str, bound: int, same_label: bool, most: int) -> pa.Table:
    """For each window that wants the block, its best rows: highest score first, then smallest id."""
    parts = [[np.zeros(0, np.int64)] for _ in range(7)]
    for row in rows.to_pylist():
        ids, labels, x, of, low, high, positive_ids, positive_scores = _read(row, width, kind)
        wanted = np.flatnonzero(np.unpackbits(np.frombuffer(row["wanted"], np.uint8), count=len(of)))
        block_ids, block_labels = np.frombuffer(row["block_ids"], np.int64), np.frombuffer(row["block_labels"], np.int32)
        block = _exact(np.frombuffer(row["block_vectors"], kind).reshape(-1, width), bound).T
        step = max(1, HELD // len(block_ids))
        for at in range(0, len(wanted), step):
            some = wanted[at : at + step]
            anchors, which = np.unique(of[some], return_inverse=True)
            scores = (_exact(x[anchors], bound) @ block)[which]
            fits = (scores >= low[some][:, None]) & (scores <= high[some][:, None])
            fits &= (labels[of[some]][:, None] == block_labels) == same_label
            fits &= ids[of[some]][:, None] != block_ids
            if len(block_ids) > most:  # only the best of many need sorting
                scored = np.where(fits, scores, np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf)
                fits &= scored >= np.partition(scored, len(block_ids) - most, 1)[:, len(block_ids) - most, None]
            window, place = np.nonzero(fits)
            score = scores[window, place].astype(np.int64)
            order = np.lexsort((block_ids[place], -score, window))
            window, place, score = window[order], place[order], score[order]
            first = np.searchsorted(window, window)
            kept = np.arange(len(window)) - first < most
            window, place, score = some[window[kept]], place[kept], score[kept]
            for part, values in zip(parts, (np.full(len(window), row["pack"]), window, ids[of[window]], positive_ids[window],
                                            positive_scores[window], block_ids[place], score)):
                part.append(values)
    return pa.table([pa.array(np.concatenate(part)) for part in parts], _schema(_FOUND))


def _negative_windows(pack: pa.Table, found: pa.Table, width: int, kind: str, from_percent: int, to_percent: int) -> pa.Table:
    """The pack with a window of scores for each positive instead of those for finding positives."""
    if not len(pack) or not len(found):
        return pa.table({name: [] for name in _schema(_PACK).names}, _schema(_PACK))
    row = pack.to_pylist()[0]
    ids, labels, x, *_ = _read(row, width, kind)
    score = found["score"].to_numpy()
    return pa.Table.from_pylist([_pack_row(row["pack"], ids, labels, x, [
        found["place"].to_numpy(), -(-from_percent * score // 100), to_percent * score // 100, found["id"].to_numpy(), score])], _schema(_PACK))


def _search(packs: DataFrame, blocks: DataFrame, pages: DataFrame, n_pages: int, most: int, same_label: bool, width: int,
            kind: str, bound: int) -> DataFrame:
    """The best ``most`` vectors in every window of the packs, with their rank."""
    # Every pack meets every page of zone maps once; groups of one row bound the memory of a task.
    asked = packs.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))).join(pages, "page")
    needed = asked.groupBy("pack", "page").applyInArrow(lambda rows: _needed(rows, width, kind), "pack bigint, block bigint, wanted binary")
    read = needed.join(packs, "pack").join(blocks.select(
        "block", F.col("ids").alias("block_ids"), F.col("labels").alias("block_labels"), F.col("vectors").alias("block_vectors")), "block")
    best = read.groupBy("block", "pack").applyInArrow(
        lambda rows: _best_in_block(rows, width, kind, bound, same_label, most), _FOUND)
    order = Window.partitionBy("pack", "place").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, from_percent: int = 30,
                        to_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    ``vectors`` needs ``vec_id`` and ``label`` (integers) and ``embedding`` (an
    array of numbers); other columns are ignored.  ``anchors`` is a condition
    on these columns.  Components are multiplied by 256 and rounded down; a
    score is the inner product of two such vectors.  Higher scores come first,
    then smaller ids.  An anchor's positives are its best other rows of the same
    label.  The negatives of a positive are the best rows of other labels whose
    score is between ``from_percent`` and ``to_percent`` of the positive's.

    Rows with a null id, label or vector, and with a null or non-finite
    component, take no part.  Shorter vectors count as ending in zeros.
    Components beyond 65,536 count as that.  Rows that share an id are never
    each other's positives; each is a candidate of its own, and each that is an
    anchor has results of its own.
    """
    scaled = F.transform("embedding", lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LIMIT)), F.lit(LIMIT)).cast("bigint"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("int"), F.coalesce(anchors, F.lit(False)).alias("anchor"), scaled.alias("vector"))

    # One row for each component, never more than a vector is long.
    sums = usable.mapInArrow(_component_sums, "component bigint, n bigint, total double, squares double, largest double").groupBy("component").agg(
        F.sum("n"), F.sum("total"), F.sum("squares"), F.max("largest")).orderBy("component").collect()
    if not sums:
        return vectors.sparkSession.createDataFrame([], MINED)
    _, n, total, squares, largest = np.array([tuple(row) for row in sums], float).T
    width, mean = len(sums), total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0))
    chosen = np.sort(np.argsort(-spread, kind="stable")[:CURVE_COMPONENTS])
    kind = "<i2" if largest.max() < 1 << 15 else "<i4"
    bound = width * int(largest.max()) ** 2

    placed = usable.mapInArrow(partial(_on_curve, width=width, kind=kind, chosen=chosen, mean=mean[chosen], spread=np.maximum(spread[chosen], 1)),
                               "vec_id bigint, label int, anchor boolean, vector binary, curve bigint")
    blocks = materialize(placed.repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id").mapInArrow(
        partial(_blocks, width=width, kind=kind), _BLOCK), "vector_blocks")
    n_pages = -(-blocks.count() // PAGE_ZONES)
    pages = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(n_pages)).cast("int").alias("page")).agg(
        F.collect_list(F.struct("block", "least", "greatest")).alias("zones"))
    packs = materialize(blocks.select("ids", "labels", "anchors", "vectors").mapInArrow(
        partial(_anchor_packs, width=width, kind=kind, bound=bound, positives=positives), _PACK), "anchors")
    shape = {"width": width, "kind": kind, "bound": bound}
    found = _search(packs, blocks, pages, n_pages, positives, True, **shape)
    windows = materialize(packs.groupBy("pack").cogroup(found.select(F.col("pack").alias("of_pack"), "place", "id", "score").groupBy("of_pack")).applyInArrow(
        lambda pack, own: _negative_windows(pack, own, width, kind, from_percent, to_percent), _PACK), "negative_windows")
    mined = _search(windows, blocks, pages, n_pages, negatives, False, **shape)
    return mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
