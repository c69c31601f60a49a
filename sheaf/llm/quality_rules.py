"""Quality rules: basic counts, and how far a document is from its language's usual text.

A document is described by two histograms: its characters by class, and its
words by the most common words of its language.  Both are compared with the
mean histograms of all documents of that language by Jensen-Shannon distance.
Long enough documents that lie too far from either reference are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.expressions import SPACES, let, split_words
from sheaf.session import materialize
from sheaf.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Documents with fewer words are too short for a histogram to mean anything.
MIN_WORDS_COMPARED = 80
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25

#: Frequent function words by language.  Other languages are compared by characters only.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "with"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "que", "une"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ein"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "un"],
}
SYMBOLS = "[#*$%&|<>]"


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in the text."""
    def covered(places: Column) -> Column:
        # Windows in order of their place: each adds the words up to the next one, at most three.
        return F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
                           lambda s, p: F.struct((s["words"] + p + 3 - F.greatest(s["upto"], p)).alias("words"),
                                                 (p + 3).alias("upto")))["words"]

    def places(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i)["window"] == x["window"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["place"]))

    def count(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(let(ranked, places)))

    hashes = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                                   lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return let(let(words, hashes), count)


def _character_classes(text: Column, white: Column) -> Column:
    """Shares of lower-case ASCII letters, other letters, capitals, digits and symbols; white space is left out."""
    without = lambda t, kind: F.regexp_replace(t, f"[{kind}]+", "")
    size = F.length
    return let(without(text, r"a-z\s\x0B"), lambda a: let(without(a, r"^\x00-\x7F"), lambda b: let(
        without(b, "A-Z"), lambda c: let(without(c, "0-9"), lambda d: F.array(
            size(text) - size(a) - white, size(a) - size(b), size(b) - size(c), size(c) - size(d), size(d))))))


def _common_words(words: Column, lang: Column) -> Column:
    """Number of each common word of the language, then of all other words; null for an unknown language."""
    spaced = F.concat(F.lit(" "), F.lower(F.array_join(words, "  ")), F.lit(" "))
    times = lambda text, word: ((F.length(text) - F.length(F.replace(text, F.concat(F.lit(" "), word, F.lit(" ")))))
                                / (F.length(word) + 2)).cast("int")
    lists = F.create_map(*[x for code, common in COMMON_WORDS.items()
                           for x in (F.lit(code), F.array(*map(F.lit, common)))])
    counts = let(spaced, lambda text: F.transform(F.element_at(lists, lang), lambda word: times(text, word)))
    total = lambda c: F.aggregate(c, F.lit(0), lambda s, x: s + x)
    return let(counts, lambda c: F.concat(c, F.array(F.size(words) - total(c))))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; null where the sum is zero."""
    return let(F.aggregate(counts, F.lit(0.0), lambda s, x: s + x),
               lambda total: F.when(total > 0, F.transform(counts, lambda x: x / total)))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance from 0 (equal) to 1 (nothing in common) of two arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the basic counts and both histograms of every document, from one pass over the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("text"))
    row = let(split_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        _repeated_words(words).cast("bigint").alias("n_repeat_words"),
        _common_words(words, F.col("lang")).alias("common_words")))
    counted = split.select(
        "doc_id", "lang", row.alias("m"), F.length("text").alias("chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        let(F.length("text") - F.length(F.translate("text", SPACES, "")),
            lambda white: _character_classes(F.col("text"), white)).alias("characters"))
    return counted.select(
        "doc_id", "lang", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
        _shares(F.col("characters")).alias("characters"), _shares(F.col("m.common_words")).alias("common_words"))


def _mean_shares(shares: str, size: int) -> Column:
    return F.array(*[F.avg(F.get(shares, F.lit(i))) for i in range(size)])


def judge(measured: DataFrame) -> DataFrame:
    """Adds the distances to the language references and the verdicts ``base_failed`` and ``kept``."""
    long_enough = F.col("n_words") >= MIN_WORDS_COMPARED
    references = measured.where(long_enough).groupBy("lang").agg(
        _mean_shares("characters", 5).alias("usual_characters"),
        _mean_shares("common_words", 11).alias("usual_words"))
    distance = lambda ours, usual: F.when(long_enough, jensen_shannon_distance(F.col(ours), F.col(usual)))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    near = (F.coalesce(F.col("character_distance") <= MAX_CHARACTER_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    same_language = measured["lang"].eqNullSafe(references["lang"])
    return (measured.join(references, same_language, "left").drop(references["lang"])
            .withColumn("character_distance", distance("characters", "usual_characters"))
            .withColumn("word_distance", distance("common_words", "usual_words"))
            .withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & near)
            .drop("characters", "common_words", "usual_characters", "usual_words"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored.  A document fails the base rules with fewer than 50 words, or if
    more than half of its words lie in three-word windows that the text
    repeats.  A null or empty text has no words and fails.  Documents without
    a language, or of one without a word list, are compared by characters
    with the other documents of the same (or no) language.  Every row is
    judged on its own, repeated ids included.
    """
    return judge(materialize(measure(docs), "document_measures"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
