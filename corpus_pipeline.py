"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``docs`` and the documents that are left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.decontamination import mark_passages, with_contamination
from sheaf.llm.line_dedup import remove_shared_lines
from sheaf.llm.near_duplicates import near_duplicate_groups
from sheaf.llm.packing import pack_documents
from sheaf.llm.quality_rules import judge_documents
from sheaf.session import materialize
from sheaf.sources.tables import read_table


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one column ``_row``, where no operator's own columns can replace them."""
    return docs.select(F.struct(*[c for c in docs.columns if c not in used], F.lit(0).alias("_")).alias("_row"), *used)


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undoes :func:`_aside`."""
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"_row.`{c}`").alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts fail.  Every row is judged by its own text and
    language, whatever its id, which may be null or repeated.
    """
    key = F.xxhash64("doc_id", "text", "lang")
    kept = judge_documents(docs.select(key.alias("doc_id"), "text", "lang")).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept.distinct(), key == F.col("_kept"), "left_semi")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them share; ``n_chars`` follows the new text.

    Null and empty texts stay as they are, and so do rows without an id.  Rows
    that share an id lose the same lines.
    """
    changed = remove_shared_lines(_aside(docs, "doc_id", "text"))
    new = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("kept_text").cast("bigint"))
    return _back(changed.withColumn("text", new).withColumn("_n_chars", n_chars).select(
        F.col("_row").withField("n_chars", F.coalesce("_n_chars", "_row.n_chars")).alias("_row") if "n_chars" in docs.columns else "_row",
        "doc_id", "text"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Texts without words are no duplicates and stay.  A row without an id counts
    by a hash of its text.  Of equal rows one stays; different texts that share
    an id are judged apart.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"))
    first = materialize(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_first")).agg(
        F.count(F.lit(1)).alias("_rows")), "first_of_group")
    of_group = lambda rows: docs.join(first.where(rows).select("_first"), key == F.col("_first"), "left_semi")
    # Only where an id occurs twice do texts have to be compared.
    return of_group("_rows = 1").unionByName(of_group("_rows > 1").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages are less than a twentieth.

    Null and empty texts hold no passage and stay.  Every row is searched on its own.
    """
    marked = with_contamination(mark_passages(_aside(docs, "doc_id", "text"), read_table(spark, sf_dir, "benchmark")))
    return _back(marked.where(~F.col("contaminated")), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of sequences of 2048 tokens.

    A null or empty text is its end token alone.  Every row is packed, whatever its id.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
