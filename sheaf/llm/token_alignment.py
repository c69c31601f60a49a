"""Alignment of two tokenizers' tokens over the same texts, and how usual each link is.

Both tokenizers cut a text into byte ranges.  Every token points to the token
of the other tokenizer that reaches farthest right over it; doubling these
pointers leads all tokens of a group to its last one.  A group's tokens are
linked, and Spark counts in how many documents each pair of ids is linked.

No token of either tokenizer crosses from a word to the space after it.  Texts
are therefore handled as stretches that begin with a space, and each distinct
stretch of a chunk of documents is encoded and aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.squeeze import squeezed, unsqueezed
from sheaf.llm.words import chunks, utf8_parts
from sheaf.session import materialize
from sheaf.sources.tables import read_table

#: Text bytes aligned at once; frequent stretches of a larger chunk cost one alignment.
CHUNK_BYTES = 2 << 20

#: Links counted at once.
HELD_LINKS = 1 << 18

#: Bytes given to the first tokenizer in one call.
CALL_BYTES = 64 << 10

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups string")
_NUMBERS = ["stretches_of", "stretches", "groups_of", "a_of", "b_of", "a_ids", "b_ids"]
_CHUNK = ("chunk bigint, doc_id array<bigint>, " + ", ".join(f"{name} binary" for name in _NUMBERS)
          + ", pairs array<struct<a: int, b: int, docs: bigint>>")


@dataclass
class Vocabulary:
    """The bytes of every id: ``data[first[id] : first[id + 1]]``."""

    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, entries: list[bytes]) -> Vocabulary:
        sizes = np.array([len(e) for e in entries], np.int64)
        return cls(np.frombuffer(b"".join(entries), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.first[ids + 1] - self.first[ids]

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.sizes(ids)
        return self.data[_ranges(self.first[ids], size)]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start``, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


@cache
def _byte_level(definition: str):
    """A byte-level BPE tokenizer that reads the strings of special tokens as plain text, and its vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Byte-level entries write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return tokenizer, Vocabulary.of([bytes(byte.get(c, 0x3F) for c in e) for e in entries])


@cache
def _pieces(model: bytes):
    """A SentencePiece model with byte fallback, and its vocabulary."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    entries = [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
               else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(processor.get_piece_size())]
    return processor, Vocabulary.of(entries)


def _ends_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is surely no white space."""
    last, before = data[at - 1], data[np.maximum(at - 2, 0)]
    two_byte_letter = (last >= 0x80) & (before >= 0xC3) & (before <= 0xDF)
    return ((last > 0x20) & (last < 0x7F)) | two_byte_letter


def _stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct stretches of the texts with a space before each; the stretches of all texts, and how many each text has.

    Null and empty texts have none.
    """
    data, bounds = utf8_parts(texts)
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], 0x20)
    bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
    at = np.flatnonzero(data == 0x20)
    # A text's last space stays with the word before it: a stretch needs something after its own space.
    at = at[(at > 0) & ~np.isin(at + 1, bounds)]
    start = np.union1d(at[_ends_word(data, at)], bounds[:-1][np.diff(bounds) > 0])
    cuts = np.append(start, len(data)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(cuts), pa.py_buffer(data.tobytes())).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.diff(np.searchsorted(start, bounds))


def _first_ids(stretches: pa.Array, definition: str) -> np.ndarray:
    """Ids of the first tokenizer for all stretches, one after the other."""
    tokenizer, _ = _byte_level(definition)
    data, bounds = utf8_parts(stretches)
    # Stretches are encoded together; one that ends in white space would run into the next, so a call ends there.
    ends = bounds[1:]
    stop = ~_ends_word(data, ends)
    call = (ends - 1) // CALL_BYTES
    stop[:-1] |= call[1:] != call[:-1]
    stop[-1:] = True
    cuts = np.concatenate([[0], ends[stop]])
    raw = data.tobytes()
    found = [np.array(tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids, np.int64) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([np.zeros(0, np.int64), *found])


def _second_ids(stretches: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the second tokenizer for all stretches, and how many each has.  It puts the first space back itself."""
    processor, _ = _pieces(model)
    ids, counts = [np.zeros(0, np.int64)], []
    for at in range(0, len(stretches), 1 << 14):
        found = processor.encode(pc.utf8_slice_codeunits(stretches.slice(at, 1 << 14), 1).to_pylist(), num_threads=1)
        counts += map(len, found)
        ids.append(np.fromiter((i for own in found for i in own), np.int64))
    return np.concatenate(ids), np.array(counts, np.int64)


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, numbered from the left, by where the tokens of two gapless rows end.

    Both rows must end at the same place.  A group ends wherever two tokens do.
    """
    over_b = np.searchsorted(a_end, b_end)
    is_last = a_end[over_b] == b_end
    own = len(a_end) + np.arange(len(b_end))
    points_to = np.concatenate([len(a_end) + np.searchsorted(b_end, a_end), np.where(is_last, own, over_b)]).astype(np.int32)
    while True:
        beyond = points_to[points_to]
        if np.array_equal(beyond, points_to):
            break
        points_to = beyond
    group = (np.cumsum(is_last, dtype=np.int32) - 1)[points_to - len(a_end)]
    return group[: len(a_end)], group[len(a_end) :]


def _times(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group and how often they occur in it."""
    found, times = np.unique(group.astype(np.int64) << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


def _links(a_of: np.ndarray, b_of: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids (in one number) and number of links of all pairs that share a group."""
    groups = len(a_of)
    a_group, a, a_times = _times(np.repeat(np.arange(groups), a_of), a_ids)
    b_group, b, b_times = _times(np.repeat(np.arange(groups), b_of), b_ids)
    partners = np.bincount(b_group, minlength=groups)
    first = np.cumsum(partners) - partners
    left = np.repeat(np.arange(len(a)), partners[a_group])
    right = _ranges(first[a_group], partners[a_group])
    return a_group[left], a[left] << 32 | b[right], a_times[left] * b_times[right]


def _documents_with(pair: np.ndarray, pairs: int, links_in: np.ndarray, text: np.ndarray, stretches: np.ndarray,
                    distinct: int) -> np.ndarray:
    """In how many texts each pair is linked; the links of stretch ``i`` lie between two entries of ``links_in``."""
    held = np.unique(text * distinct + stretches)  # each stretch once for each text
    text, own = held // max(distinct, 1), held % max(distinct, 1)
    links = np.diff(links_in)[own]
    upto = np.cumsum(links)
    docs, at = np.zeros(pairs, np.int64), 0
    while at < len(held):  # some texts at a time
        end = int(np.searchsorted(upto, upto[at] + HELD_LINKS))
        end = int(np.searchsorted(text, text[min(end, len(held) - 1)], "left" if end < len(held) else "right"))
        end = max(end, int(np.searchsorted(text, text[at], "right")))
        some = slice(at, end)
        found = np.unique(np.repeat(text[some], links[some]) * pairs + pair[_ranges(links_in[own[some]], links[some])])
        docs += np.bincount(found % pairs, minlength=pairs)
        at = end
    return docs


def _aligned_chunks(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of documents: its distinct stretches with their groups, and its linked pairs of ids."""
    number = TaskContext.get().partitionId() << 32
    for chunk in chunks(batches, most=CHUNK_BYTES):
        distinct, stretches, counts = _stretches(chunk["text"])
        data, bounds = utf8_parts(distinct)
        size = np.diff(bounds)
        a_ids, (b_ids, b_counts) = _first_ids(distinct, definition), _second_ids(distinct, model)
        a_bytes, b_bytes = _byte_level(definition)[1], _pieces(model)[1]

        # Stretches that the second tokenizer's pieces do not spell, and all texts that hold one, have no tokens.
        b_stretch = np.repeat(np.arange(len(distinct)), b_counts)
        spelled = np.bincount(b_stretch, b_bytes.sizes(b_ids), len(distinct)) == size
        b_ids, b_stretch = b_ids[spelled[b_stretch]], b_stretch[spelled[b_stretch]]
        where = _ranges(bounds[:-1][spelled], size[spelled])
        wrong = where[b_bytes.joined(b_ids) != data[where]]
        spelled[np.searchsorted(bounds, wrong, "right") - 1] = False
        b_ids = b_ids[spelled[b_stretch]]
        a_end = np.cumsum(a_bytes.sizes(a_ids))
        a_ids = a_ids[spelled[np.searchsorted(bounds, a_end, "left") - 1]]
        text = np.repeat(np.arange(len(counts)), counts)
        whole = np.bincount(text, ~spelled[stretches], len(counts)) == 0
        stretches, text = stretches[whole[text]], text[whole[text]]

        a_end, b_end = np.cumsum(a_bytes.sizes(a_ids)), np.cumsum(b_bytes.sizes(b_ids))
        a_group, b_group = last_of_group(a_end, b_end)
        groups = int(b_group.max(initial=-1)) + 1
        a_of, b_of = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        ends = np.cumsum(np.where(spelled, size, 0))
        groups_of = np.diff(np.searchsorted(b_end[np.cumsum(b_of) - 1], ends, "right"), prepend=0)

        group, pair, _ = _links(a_of, b_of, a_ids, b_ids)
        links_in = np.searchsorted(group, np.concatenate([[0], np.cumsum(groups_of)]))
        pairs, pair = np.unique(pair, return_inverse=True)
        docs = _documents_with(pair.astype(np.int32), len(pairs), links_in, text, stretches, len(distinct))
        used = docs > 0

        numbers = [np.bincount(text, minlength=len(counts)), stretches, groups_of, a_of, b_of, a_ids, b_ids]
        rows = pa.StructArray.from_arrays([pa.array((pairs[used] >> 32).astype(np.int32)), pa.array((pairs[used] & 0xFFFFFFFF).astype(np.int32)),
                                           pa.array(docs[used].astype(np.int64))], ["a", "b", "docs"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
             *(pa.array([squeezed(x)]) for x in numbers), pa.ListArray.from_arrays([0, len(rows)], rows)],
            ["chunk", "doc_id", *_NUMBERS, "pairs"])
        number += 1


def _written(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The ids of each group, with commas between them."""
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return pc.binary_join(pa.LargeListArray.from_arrays(bounds, pa.array(ids).cast(pa.string())), ",")


def _described(chunk: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a chunk with the counts of their links; ``known`` has the corpus-wide count of every pair."""
    per_text, stretches, groups_of, a_of, b_of, a_ids, b_ids = (
        unsqueezed(chunk[name][0].as_py()) for name in _NUMBERS)
    group, pair, times = _links(a_of, b_of, a_ids, b_ids)
    pairs = known["a"].to_numpy().astype(np.int64) << 32 | known["b"].to_numpy()
    order = np.argsort(pairs)
    # Stretches that only texts without tokens hold have pairs that nobody counted; no text asks for them.
    place = order[np.minimum(np.searchsorted(pairs, pair, sorter=order), len(order) - 1)] if len(order) else np.zeros(len(pair), int)
    count = known["docs"].to_numpy()[place] if len(order) else np.zeros(len(pair), np.int64)
    best = known["best"].to_numpy()[place] if len(order) else np.zeros(len(pair), bool)

    def summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(totals[bounds])

    in_stretch = np.concatenate([[0], np.cumsum(groups_of)])
    links_in = np.searchsorted(group, in_stretch)
    texts = np.concatenate([[0], np.cumsum(per_text)])
    figures = [summed(a_of, in_stretch), summed(b_of, in_stretch), groups_of, summed(times, links_in),
               summed(times * best, links_in), summed(times * count, links_in)]
    written = pc.binary_join_element_wise(_written(a_ids, a_of), _written(b_ids, b_of), "|")
    of_stretch = pc.binary_join(pa.LargeListArray.from_arrays(in_stretch, written), ";").cast(pa.large_string())
    groups = pc.binary_join(pa.LargeListArray.from_arrays(texts, of_stretch.take(pa.array(stretches))), pa.scalar(";", pa.large_string()))
    return pa.table([chunk["doc_id"].combine_chunks().flatten(), *(pa.array(summed(f[stretches], texts)) for f in figures),
                     groups.cast(pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes, for every document.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  ``byte_level_file`` is the JSON file of a byte-level BPE
    tokenizer that gets the text with a space before it; ``pieces_file`` is a
    SentencePiece model that adds that space itself.  Neither may have an entry
    with a space after another character.

    Returns one row per row of ``docs``: the numbers of tokens, groups and
    links (pairs of tokens of one group), how many links have the count that
    is the highest of their first id, the sum of the links' counts, and the
    groups as text, such as ``12,7|30;5|8,9``.  The count of a pair of ids is
    the number of documents that link it.  Rows that share an id, or have
    none, each count as a document.  Null and empty texts, and texts that the
    pieces do not spell byte for byte, have no tokens: zeros and an empty text.
    """
    definition, model = Path(byte_level_file).read_text(encoding="utf-8"), Path(pieces_file).read_bytes()
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    aligned = materialize(texts.mapInArrow(partial(_aligned_chunks, definition=definition, model=model), _CHUNK), "aligned_chunks")
    pairs = aligned.select(F.col("chunk").alias("asked_by"), F.inline("pairs"))
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    known = counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))
    answers = pairs.drop("docs").join(known, ["a", "b"]).select("asked_by", "a", "b", "docs", "best")
    return aligned.drop("pairs").groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInArrow(_described, ALIGNED)


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links between the tokens of two vocabularies in every document, with a digest of their groups.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; the environment variable
    TOKENIZER_DIR is the default.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
