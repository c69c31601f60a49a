"""Removal of lines that many documents share, such as notices, menus and signatures.

Only hashes, document ids and line numbers are shuffled; the result is a keep
bitmap per document, which is then applied where the text is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.llm.expressions import SPACES, lower_ascii
from sheaf.session import materialize
from sheaf.sources.tables import read_table

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3

#: Consecutive ids whose occurrences of one line are read together.  A line that
#: a third of all documents share is so split into many short runs.
RUN_IDS = 256


def _lines(text) -> F.Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hashes and places of all lines that are long enough."""
    lines = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
    stripped = lines.select("doc_id", "line_no", F.btrim("line", F.lit(SPACES)).alias("line"))
    key = lower_ascii(F.col("line"))
    return (stripped.where(F.length("line") >= min_chars)
            .select("doc_id", "line_no", key.alias("line"))
            .select(F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check"),
                    F.floor(F.col("doc_id") / RUN_IDS).alias("run"), "doc_id", "line_no"))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines to keep, for each document that loses a line.

    A line's key is the line without ASCII white space at both ends and with
    A-Z lower-cased.  Keys of at least ``min_chars`` characters in at least
    ``min_documents`` documents stay only in the document with the largest id.
    Returns ``doc_id`` and ``keep``, which maps a block of 64 lines to its
    bits; blocks without a bitmap are kept whole.
    """
    found = materialize(_occurrences(docs, min_chars), "line_hashes")
    key, run = ["line_hash", "line_check"], ["line_hash", "line_check", "run"]
    # Range partitions keep the runs of one key next to each other; within a run
    # the documents stream by in order, and a document counts where it first occurs.
    in_order = Window.partitionBy(*run).orderBy("doc_id", "line_no")
    runs = (found.repartitionByRange(*run)
            .withColumn("opens", F.coalesce(F.lag("doc_id").over(in_order) != F.col("doc_id"), F.lit(True)))
            .where("opens").groupBy(*run).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id")))
    shared = (runs.groupBy(*key).agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))
              .where(F.col("documents") >= min_documents).select(*key, "last_id"))
    losing = runs.select(*run).join(shared, key)
    dropped = found.join(losing, run).where("doc_id < last_id")
    bit = F.expr("shiftleft(1L, line_no % 64)")
    return (dropped.groupBy("doc_id", F.expr("line_no div 64").cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("bits")))).alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Adds ``n_lines``, ``n_dropped`` and ``kept_text`` to ``docs``; replaces columns of these names."""
    bits = bitmaps.select(F.col("doc_id").alias("_doc_id"), F.col("keep").alias("_keep"))
    joined = docs.join(bits, F.col("doc_id") == F.col("_doc_id"), "left")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = F.filter(_lines(F.col("text")), lambda line, i: F.coalesce(
        F.getbit(F.element_at("_keep", F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True)))
    return (joined.withColumn("_kept", F.when(F.col("_keep").isNotNull(), kept))
            .withColumn("n_lines", (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("bigint"))
            .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)).cast("bigint"))
            .withColumn("kept_text", F.coalesce(F.array_join("_kept", "\n"), text))
            .drop("_doc_id", "_keep", "_kept"))


def remove_shared_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``; see :func:`keep_bitmaps` for the rule.

    ``docs`` needs ``doc_id`` and ``text``.  A null or empty text is one empty
    line.  Rows without an id keep all lines and are not counted.  Rows that
    share an id count as one document and lose the same line numbers.
    """
    return apply_bitmaps(docs, keep_bitmaps(docs.select("doc_id", "text"), min_chars, min_documents))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that at least three documents share: line counts and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
