"""The languages of a document, as a mixture found by expectation-maximisation.

Each language has a distribution of byte n-grams, counted in Spark over all
labelled documents.  It gives every word of a text a likelihood.  A document is
a mixture of languages: expectation-maximisation finds the shares, and a
language stays in the mixture only if it raises the likelihood by more than it
costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.squeeze import squeezed, unsqueezed
from sheaf.llm.words import chunks, split_words, utf8_parts
from sheaf.session import materialize
from sheaf.sources.tables import read_table

#: Length of the n-grams in bytes; a word has a space on both sides.
GRAM_BYTES = 4

#: Added to the count of every n-gram.
SMOOTHING = 0.5

#: An added language must raise the log-likelihood by this for each unit of the logarithm of the text's words.
LANGUAGE_COST = 2.0

ROUNDS = 15
UNKNOWN = "und"

#: Text bytes handled at once; a larger chunk asks for fewer counts.
CHUNK_BYTES = 4 << 20

#: Likelihoods (words of documents times languages) held at once.
HELD = 2 << 20

_BYTES = np.arange(256)
_LETTERS = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

IDENTIFIED = "doc_id bigint, language string, share double, languages array<string>, shares array<double>"
_NUMBERS = ["words_of", "next_word", "times"]
_CHUNK = ("chunk bigint, doc_id array<bigint>, lettered array<boolean>, spelled binary, " + ", ".join(f"{name} binary" for name in _NUMBERS)
          + ", asked array<bigint>, learned array<struct<gram: bigint, lang: string, total: bigint>>")


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words of the texts, and the text and word of every occurrence."""
    words = split_words(pc.utf8_lower(texts.cast(pa.large_string())), _LETTERS)
    size = words.end - words.start
    bounds = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    data = words.data[np.arange(bounds[-1]) + np.repeat(words.start - bounds[:-1], size)]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(data.tobytes())])
    found = found.dictionary_encode()
    return found.dictionary, words.text_of(), found.indices.to_numpy()


def _grams(spelled: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of words with a space between them, as numbers, and how many each word has (one at least)."""
    data = np.frombuffer(b" " + spelled + b" " * GRAM_BYTES, np.uint8).astype(np.int64)
    start = np.flatnonzero(data[: len(spelled) + 2 if spelled else 1] == 0x20)  # the space before each word, and the last one
    size = np.diff(start) + 1
    counts = np.maximum(size + 1 - GRAM_BYTES, 1)
    at = np.arange(counts.sum()) + np.repeat(start[:-1] - (np.cumsum(counts) - counts), counts)
    end = np.repeat(start[:-1] + size, counts)
    grams = np.zeros(len(at), np.int64)
    for k in range(GRAM_BYTES):
        grams |= np.where(at + k < end, data[at + k], 0) << 8 * k
    return grams, counts


def _counted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of documents: its words with their n-grams, and the n-gram counts of labelled documents."""
    number = TaskContext.get().partitionId() << 32
    for chunk in chunks(batches, most=CHUNK_BYTES):
        distinct, text, word = _distinct_words(chunk["text"].fill_null(""))
        letters, bounds = utf8_parts(distinct)
        spelled = np.insert(letters, bounds[1:-1], 0x20).tobytes()
        grams, grams_of = _grams(spelled)
        asked, grams = np.unique(grams, return_inverse=True)
        first = np.concatenate([[0], np.cumsum(grams_of)])
        held, times = np.unique(text * len(distinct) + word, return_counts=True)
        text, word = held // max(len(distinct), 1), held % max(len(distinct), 1)

        label = chunk["label"].dictionary_encode()
        names, code = label.dictionary, label.indices.fill_null(-1).to_numpy()[text]
        taught, which = np.unique((code * len(distinct) + word)[code >= 0], return_inverse=True)
        weight = np.bincount(which, times[code >= 0], len(taught))
        language, own = taught // max(len(distinct), 1), taught % max(len(distinct), 1)
        n = grams_of[own]
        at = np.arange(n.sum()) + np.repeat(first[own] - (np.cumsum(n) - n), n)
        pairs, which = np.unique(np.repeat(language, n) * len(asked) + grams[at], return_inverse=True)
        totals = np.bincount(which, np.repeat(weight, n), len(pairs)).astype(np.int64)
        learned = pa.StructArray.from_arrays(
            [pa.array(asked[pairs % max(len(asked), 1)]), names.take(pa.array(pairs // max(len(asked), 1))), pa.array(totals)],
            ["gram", "lang", "total"])

        # The words of a text are in order, so the steps between them are small numbers.
        step = np.diff(word, prepend=0)
        begins = np.diff(text, prepend=-1) > 0
        numbers = [np.bincount(text, minlength=len(chunk)), np.where(begins, word, step), times]
        one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), one(chunk["doc_id"]), one(chunk["lettered"]), pa.array([spelled]), *(pa.array([squeezed(x)]) for x in numbers),
             one(pa.array(asked)), one(learned)],
            ["chunk", "doc_id", "lettered", "spelled", *_NUMBERS, "asked", "learned"])
        number += 1


def _shares(likelihood: np.ndarray, times: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text that make its words most likely, and their log-likelihood."""
    size = np.diff(first)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(shares, size, 0)
        joint *= (times / joint.sum(1))[:, None]
        shares = np.add.reduceat(joint, first[:-1])
        shares /= shares.sum(1, keepdims=True)
    joint = (likelihood * np.repeat(shares, size, 0)).sum(1)
    return shares, np.add.reduceat(times * np.log(joint), first[:-1])


def mixtures(likelihood: np.ndarray, times: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages (columns) in each text, zero for those that are not worth their cost.

    Row ``i`` of ``likelihood`` belongs to a word that occurs ``times[i]``
    times; the words of a text lie between two entries of ``first``.  Every
    text needs a word.  Of equally likely languages the first one wins.
    """
    texts, languages = len(first) - 1, likelihood.shape[1]
    alone = np.add.reduceat(times[:, None] * np.log(likelihood), first[:-1])
    best = alone.max(1)
    out = np.eye(languages)[alone.argmax(1)]
    cost = LANGUAGE_COST * np.log1p(np.add.reduceat(times, first[:-1]))
    order = np.argsort(-_shares(likelihood, times, first, np.ones((texts, languages)))[0], 1, kind="stable")
    open_ = np.arange(texts)
    for n in range(2, languages + 1):
        size = np.diff(first)[open_]
        bounds = np.concatenate([[0], np.cumsum(size)])
        rows = np.arange(bounds[-1]) + np.repeat(first[open_] - bounds[:-1], size)
        allowed = np.zeros((len(open_), languages))
        np.put_along_axis(allowed, order[open_, :n], 1, 1)
        shares, reached = _shares(likelihood[rows], times[rows], bounds, allowed)
        better = reached - (n - 1) * cost[open_] > best[open_]
        open_ = open_[better]
        if not len(open_):
            break
        best[open_] = reached[better] - (n - 1) * cost[open_]
        out[open_] = shares[better]
    return out


def _identified(chunk: pa.Table, known: pa.Table, languages: list[str], totals: np.ndarray, kinds: int) -> pa.Table:
    """The languages of a chunk's documents; ``known`` has the counts of its n-grams in every language."""
    words_of, steps, times = (unsqueezed(chunk[name][0].as_py()) for name in _NUMBERS)
    first = np.concatenate([[0], np.cumsum(words_of)])
    walked = np.concatenate([[0], np.cumsum(steps)])
    words = walked[1:] - np.repeat(walked[first[:-1]], words_of)
    grams, grams_of = _grams(chunk["spelled"][0].as_py())
    lettered = chunk["lettered"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    asked, grams = np.unique(grams, return_inverse=True)
    counts = np.zeros((len(asked), len(languages)))
    if len(known):
        counts[np.searchsorted(asked, known["gram"].to_numpy())] = (
            known["totals"].combine_chunks().flatten().to_numpy().reshape(-1, len(languages)))
    of_gram = np.log((counts + SMOOTHING) / (totals + SMOOTHING * kinds))
    of_word = (np.add.reduceat(of_gram[grams], np.cumsum(grams_of) - grams_of) if len(grams)
               else np.zeros((0, len(languages))))
    of_word = np.exp(np.maximum(of_word - of_word.max(1, keepdims=True), -50))

    found = np.zeros((len(words_of), len(languages)))
    judged = np.flatnonzero(lettered & (words_of > 0))
    at = 0
    while at < len(judged):
        size = np.cumsum(words_of[judged[at:]])
        some = judged[at : at + max(1, int(np.searchsorted(size, HELD // len(languages), "right")))]
        size = words_of[some]
        bounds = np.concatenate([[0], np.cumsum(size)])
        rows = np.arange(bounds[-1]) + np.repeat(first[some] - bounds[:-1], size)
        found[some] = mixtures(of_word[words[rows]], times[rows].astype(float), bounds)
        at += len(some)

    order = np.argsort(-found, 1, kind="stable")
    ranked = np.take_along_axis(found, order, 1)
    n = (ranked > 0).sum(1)
    names = pa.array([*languages, UNKNOWN])
    kept = ranked > 0
    bounds = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
    return pa.table([chunk["doc_id"].combine_chunks().flatten(), names.take(pa.array(np.where(n > 0, order[:, 0], len(languages)))),
                     pa.array(ranked[:, 0]), pa.ListArray.from_arrays(bounds, names.take(pa.array(order[kept]))),
                     pa.ListArray.from_arrays(bounds, pa.array(ranked[kept]))],
                    ["doc_id", "language", "share", "languages", "shares"])


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """The languages of every document with their shares, and the one with the largest share.

    ``docs`` needs ``doc_id`` (an integer), ``text`` and ``lang``; other
    columns are ignored.  ``learn_from`` is a condition on ``docs``: the
    n-grams of each language are counted in the rows that satisfy it and have a
    ``lang``.  The label of a document plays no part in its own judgement
    beyond that.

    Returns one row per row of ``docs``, repeated ids included.  A null text,
    and one without a letter, is ``und`` with a share of 0 and no languages; so
    are all texts if there is nothing to learn from.
    """
    lang = F.col("lang").cast("string")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.when(learn_from, lang).alias("label"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    counted = materialize(texts.mapInArrow(_counted_chunks, _CHUNK), "counted_chunks")
    learned = counted.select(F.inline("learned"))
    languages = learned.groupBy("lang").agg(F.sum("total"), F.countDistinct("gram")).orderBy("lang").collect()
    if not languages:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("share"),
                           F.array().cast("array<string>").alias("languages"), F.array().cast("array<double>").alias("shares"))
    names = [row[0] for row in languages]
    model = learned.groupBy("gram").agg(F.array(*[
        F.sum(F.when(F.col("lang") == name, F.col("total")).otherwise(0)) for name in names]).alias("totals"))
    asked = counted.select(F.col("chunk").alias("asked_by"), F.explode("asked").alias("gram"))
    known = asked.join(model, "gram").select("asked_by", "gram", "totals")
    judge = partial(_identified, languages=names, totals=np.array([row[1] for row in languages], float),
                    kinds=max(row[2] for row in languages))
    return (counted.drop("asked", "learned").groupBy("chunk").cogroup(known.groupBy("asked_by"))
            .applyInArrow(lambda chunk, own: judge(chunk, own), IDENTIFIED))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document.  A third of the documents, dealt by a hash of their ids, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"),
                        "languages", "shares")
