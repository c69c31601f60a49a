"""Chat records of many layouts in one training format with a loss mask.

Each record is a JSON object.  The hash of its nested field paths, its
fingerprint, selects the declarative mapping that turns it into canonical
turns.  The turns are written between control strings; control strings inside
texts are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that common chat templates give a meaning; escaped wherever a text contains one.
CONTROL_STRINGS = (START, MIDDLE, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")

#: Names that layouts use for the usual roles; any other role keeps its name.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths without types, its Spark schema, and its turns in terms of that schema."""

    name: str
    paths: str
    schema: str
    turns: str


LAYOUTS = (
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>",
           "messages array<struct<role string, content string>>",
           "transform(r.messages, m -> struct(m.role as role, m.content as text))"),
    Layout("conversations", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
           "conversations array<struct<from string, value string>>",
           "transform(r.conversations, m -> struct(coalesce(element_at(names, m.from), m.from) as role, m.value as text))"),
    Layout("prompt", "OBJECT<prompt, response>", "prompt string, response string",
           "array(struct('user' as role, r.prompt as text), struct('assistant' as role, r.response as text))"),
    Layout("instruction", "OBJECT<instruction, output, system>", "system string, instruction string, output string",
           "array(struct('system' as role, r.system as text), struct('user' as role, r.instruction as text), "
           "struct('assistant' as role, r.output as text))"),
)


def _path_hash(paths: Column) -> Column:
    return F.xxhash64(paths)


def _outline(record: Column) -> Column:
    """A JSON record with empty values and one of equal neighbours in each array, as small as its structure."""
    for pattern, kept in ((r"(?s)\\[^u]", "?"),                                   # no escaped quotes from here on
                          (r'("[^"]*+"\s*+:\s*+)"[^"]*+"', '$1""'),
                          (r":\s*(?:null|true|false|-?[0-9][0-9.eE+-]*+)(?=\s*[,}\]])", ':""'),
                          (r"(\{[^{}\[\]]*+\})\s*,\s*(?=\1)", "")):
        record = F.regexp_replace(record, pattern, kept)
    return record


def fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field paths; neither values nor the order of fields matter."""
    paths = F.schema_of_variant(F.try_parse_json(_outline(record)))
    return _path_hash(F.regexp_replace(paths, r": (?!(?:OBJECT|ARRAY)<)[A-Z]+(?:\([0-9, ]*\))?", ""))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn of each record: ``conv_id``, ``turn`` (from 0), ``role``, ``text``, ``layout`` and ``problem``.

    ``records`` needs ``conv_id`` and ``record``, a JSON object.  A record that
    is null, malformed or of an unknown layout returns one row with a null turn
    and the reason in ``problem``.  Null roles and texts become empty.
    """
    known = records.select("conv_id", F.col("record").cast("string").alias("record")).withColumn("path_hash", fingerprint(F.col("record")))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    turns = layout = None
    for item in layouts:
        matches = F.col("path_hash") == _path_hash(F.lit(item.paths))
        mapped = F.element_at(F.transform(F.array(F.from_json("record", item.schema, {"maxStringLen": str(2**31 - 1)})), lambda r: r), 1)
        known = known.withColumn(f"_{item.name}", F.when(matches, mapped)).withColumn("names", names)
        value = F.expr(re.sub(r"\br\.", f"_{item.name}.", item.turns))
        turns = F.when(matches, value) if turns is None else turns.when(matches, value)
        layout = F.when(matches, item.name) if layout is None else layout.when(matches, item.name)
    flat = known.select("conv_id", layout.alias("layout"), F.posexplode_outer(turns).alias("turn", "message"))
    return flat.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("message.role", F.lit("")).alias("role"),
                       F.coalesce("message.text", F.lit("")).alias("text"), "layout",
                       F.when(F.col("turn").isNull(), F.when(F.col("layout").isNull(), "no known layout").otherwise("no readable turns")).alias("problem"))


def escape(text: Column) -> Column:
    """``text`` without any whole control string; undone by :func:`unescape`."""
    rest = "|".join(re.escape(x[1:]) for x in CONTROL_STRINGS)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={rest})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with its loss mask.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``formatted`` and ``loss_spans``: byte position and length of each
    assistant text in the UTF-8 form of ``formatted``.  Turns with the same
    number follow each other by role and text; null roles and texts count as
    empty; rows without a turn number are left out; rows without an id form
    one conversation.  If ``turns`` has ``problem``, so has the result: why a
    record of the conversation is missing.  ``formatted`` is null if all are.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    problem = F.col("problem") if "problem" in turns.columns else F.lit(None).cast("string")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), problem.alias("problem")).where("turn is not null or problem is not null")
    parts = rows.select("conv_id", "turn", "role", "text", "problem", F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE)).alias("head"),
                        escape(F.col("text")).alias("body"))
    parts = parts.withColumn("piece", F.when(F.col("turn").isNotNull(), F.concat("head", "body", F.lit(END + "\n"))))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum(F.octet_length("piece").cast("bigint")).over(before), F.lit(0)))
    span = F.when(F.col("role") == "assistant", F.struct(
        (F.col("start") + F.octet_length("head")).alias("start"), F.octet_length("body").cast("bigint").alias("length")))
    pieces = F.sort_array(F.collect_list(F.when(F.col("piece").isNotNull(), F.struct("start", "piece", span.alias("span")))))
    return placed.groupBy("conv_id").agg(pieces.alias("pieces"), F.max("problem").alias("problem")).select(
        "conv_id", F.when(F.size("pieces") > 0, F.array_join("pieces.piece", "")).alias("formatted"),
        F.filter("pieces.span", lambda x: x.isNotNull()).alias("loss_spans"), *(["problem"] if "problem" in turns.columns else []))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, re.escape(START), -1), lambda _, i: i > 0)  # nothing precedes the first turn
    after = lambda piece: F.element_at(F.split(piece, re.escape(MIDDLE), 2), 2)
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(after(piece), END, 1)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    data = formatted.cast("binary")
    parts = F.transform(spans, lambda s: unescape(F.substring(data, s["start"].cast("int") + 1, s["length"].cast("int")).cast("string")))
    return F.array_join(parts, "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats chat records and digests what can be read back from the result, one row per conversation."""
    chats = format_chats(canonical_turns(records))
    read = chats.select("conv_id", "formatted", "problem", read_turns(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "problem")
