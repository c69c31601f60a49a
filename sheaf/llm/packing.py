"""Packing documents into training sequences next to documents on the same subject.

The corpus is dealt into shards by each document's most telling term.  Every
shard gets a BM25 inverted index.  A sequence begins with a seed document; its
best unused neighbours follow until the window is full.  A document that does
not fit is cut, and its rest is the seed of the next sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.tokens import encoded_documents, token_array, token_type, vocabulary_size
from sheaf.llm.words import chunks, mixed
from sheaf.session import materialize
from sheaf.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1

#: Tokens indexed together; bounds the memory of a task.
SHARD_TOKENS = 1 << 20

#: Bytes of token ids whose terms are counted at once.
TOKEN_BYTES = 2 << 20

#: Terms of a seed that are looked up in the index, the most telling ones.
QUERY_TERMS = 16

K1, B = 1.2, 0.75

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "tokens binary")


def _terms(ids: np.ndarray, first: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, term) pairs in order, and how often each occurs."""
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs, count = np.unique(document * vocabulary + ids, return_counts=True)
    return pairs // vocabulary, pairs % vocabulary, count


def _bm25(document: np.ndarray, term: np.ndarray, count: np.ndarray, length: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Weight of each pair; ``rarity`` is the inverse document frequency in the whole corpus."""
    usual = K1 * (1 - B + B * length / max(length.mean(), 1))
    return rarity[term] * count * (K1 + 1) / (count + usual[document])


def _leading_terms(ids: np.ndarray, first: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The term with the largest weight of each document."""
    document, term, count = _terms(ids, first, len(rarity))
    weight = rarity[term] * np.log1p(count)
    order = np.lexsort((term, -weight, document))
    return term[order[np.searchsorted(document, np.arange(len(first) - 1))]]


def _numbers(totals: np.ndarray) -> pa.RecordBatch:
    term = np.flatnonzero(totals)
    return pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(totals[term].astype(np.int64))], ["term", "total"])


def _document_counts(batches: Iterator[pa.RecordBatch], kind: str, vocabulary: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(vocabulary)
    for batch in chunks(batches, "tokens", TOKEN_BYTES):
        totals += np.bincount(_terms(*token_array(batch["tokens"], kind), vocabulary)[1], minlength=vocabulary)
    yield _numbers(totals)


def _leading_tokens(batches: Iterator[pa.RecordBatch], kind: str, rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(rarity))
    for batch in chunks(batches, "tokens", TOKEN_BYTES):
        ids, first = token_array(batch["tokens"], kind)
        totals += np.bincount(_leading_terms(ids, first, rarity), np.diff(first), len(rarity))
    yield _numbers(totals)


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """Totals by term; never more rows than the vocabulary has."""
    out = np.zeros(size)
    for term, total in parts.groupBy("term").agg(F.sum("total")).collect():
        out[term] = total
    return out


def _with_shard(batches: Iterator[pa.RecordBatch], kind: str, rarity: np.ndarray, begin: np.ndarray,
                shard_tokens: int) -> Iterator[pa.RecordBatch]:
    """Adds each document's shard: terms lie on a line, each as long as its documents' tokens.

    A document of a frequent term takes a place in its stretch by a hash of
    its tokens, so that such a term spreads over many shards.
    """
    for batch in chunks(batches, "tokens", TOKEN_BYTES):
        ids, first = token_array(batch["tokens"], kind)
        term = _leading_terms(ids, first, rarity)
        size = np.diff(first)
        within = np.arange(len(ids)) - np.repeat(first[:-1], size) + 1
        spot = mixed(np.add.reduceat(ids.astype(np.uint64) * within.astype(np.uint64), first[:-1])
                     + mixed(batch["doc_id"].fill_null(0).to_numpy().astype(np.uint64)))
        place = begin[term] + (begin[term + 1] - begin[term]) * (spot / 2.0**64)
        yield batch.append_column("shard", pa.array((np.minimum(place, begin[-1] - 1) // shard_tokens).astype(np.int64)))


def _packed_order(ids: np.ndarray, first: np.ndarray, rarity: np.ndarray, window: int) -> np.ndarray:
    """The documents of a shard in the order in which they fill windows."""
    length = np.diff(first)
    document, term, count = _terms(ids, first, len(rarity))
    weight = _bm25(document, term, count, length, rarity)
    by_weight = np.lexsort((term, -weight, document))
    terms_of = np.searchsorted(document, np.arange(len(length) + 1))
    by_term = np.argsort(term, kind="stable")
    holders, values = document[by_term], weight[by_term]
    lists = np.searchsorted(term[by_term], np.arange(len(rarity) + 1))

    unused = np.ones(len(length), bool)
    order, filled, next_new = [], 0, 0
    while len(order) < len(length):
        if filled % window == 0 or not order:  # nothing runs over into this window
            while not unused[next_new]:
                next_new += 1
            order.append(next_new)
            unused[next_new] = False
            filled += length[next_new]
        seed = order[-1]
        free = -filled % window
        if not free:
            continue
        asked = term[by_weight[terms_of[seed] : min(terms_of[seed] + QUERY_TERMS, terms_of[seed + 1])]]
        spans = [slice(lists[t], lists[t + 1]) for t in asked]
        score = np.bincount(np.concatenate([holders[s] for s in spans]), np.concatenate([values[s] for s in spans]), len(length))
        score[~unused] = 0
        found = np.flatnonzero(score)
        for near in found[np.argsort(-score[found], kind="stable")]:
            order.append(near)
            unused[near] = False
            free -= length[near]
            filled += length[near]
            if free <= 0:
                break
        if free > 0:  # no neighbour is left: go on with any document
            while next_new < len(length) and not unused[next_new]:
                next_new += 1
            if next_new < len(length):
                order.append(next_new)
                unused[next_new] = False
                filled += length[next_new]
    return np.array(order)


def _sequence_starts(total: int, window: int) -> np.ndarray:
    """Full windows, then the rest in lengths that are powers of two and need no padding."""
    sizes = [window] * (total // window) + [1 << b for b in reversed(range(window.bit_length())) if total % window >> b & 1]
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _pack(shard: pa.Table, kind: str, rarity: np.ndarray, window: int) -> pa.Table:
    shard = shard.sort_by("doc_id").combine_chunks()
    ids, first = token_array(shard["tokens"].chunk(0), kind)
    order = _packed_order(ids, first, rarity, window)
    length = np.diff(first)[order]
    begins = np.cumsum(length) - length
    stream = ids[np.arange(len(ids)) + np.repeat(first[order] - begins, length)].astype("<u4")
    starts = _sequence_starts(len(ids), window)
    cuts = np.union1d(begins, starts[:-1])
    size = np.diff(cuts, append=len(ids))
    which = np.searchsorted(begins, cuts, "right") - 1
    sequence = np.searchsorted(starts, cuts, "right") - 1
    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [
        None, pa.py_buffer(np.append(cuts, len(ids)).astype(np.int64) * 4), pa.py_buffer(stream)])
    number = shard["shard"][0].as_py() * 2**32
    return pa.table([shard["doc_id"].take(pa.array(order[which])), pa.array(cuts - begins[which]), pa.array(size),
                     pa.array(length[which]), pa.array(sequence + number), pa.array(cuts - starts[sequence]), tokens.cast(pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """All documents cut into pieces of training sequences of ``window`` tokens (a power of two).

    ``docs`` needs ``doc_id`` (an integer) and ``text``.  A document is its
    token ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Every row is packed, also without an id or with a repeated one.  Returns
    one row per piece: where it begins in its document and in its sequence,
    and its ids as little-endian 32-bit numbers.  Sequences are full, except
    for the last few of a shard, whose lengths are powers of two.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    kind, vocabulary = token_type(definition), max(vocabulary_size(definition), end_id + 1)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    encoded = materialize(texts.mapInArrow(partial(encoded_documents, definition=definition, end_id=end_id),
                                           "doc_id bigint, tokens binary"), "document_tokens")
    numbers = "term int, total bigint"
    holders = _summed(encoded.mapInArrow(partial(_document_counts, kind=kind, vocabulary=vocabulary), numbers), vocabulary)
    rarity = np.log1p((holders.max(initial=0) - holders + 0.5) / (holders + 0.5))  # every document holds the end id
    mass = _summed(encoded.mapInArrow(partial(_leading_tokens, kind=kind, rarity=rarity), numbers), vocabulary)
    begin = np.concatenate([[0], np.cumsum(mass)])
    dealt = encoded.mapInArrow(partial(_with_shard, kind=kind, rarity=rarity, begin=begin, shard_tokens=shard_tokens),
                               "doc_id bigint, tokens binary, shard bigint")
    return dealt.groupBy("shard").applyInArrow(lambda shard: _pack(shard, kind, rarity, window), PIECES)


def packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the environment variable TOKENIZER_DIR is the default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
