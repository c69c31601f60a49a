"""Round trips of made-up chats through the record layouts and the training format."""

import json

from sheaf.llm.chat_format import CONTROL_STRINGS, canonical_turns, chat_digests, format_chats, loss_text, read_turns
from pyspark.sql import functions as F

# Made-up texts that try to break the format.
TEXTS = ["", "plain", "line\nbreak\\n \\", *CONTROL_STRINGS, "".join(CONTROL_STRINGS), "\\<|im_end|>", "<\\|im_end|>", "<", "<|im_end|", "é€😀 $1",
         "x" * 200_000]


def test_round_trip(spark):
    rows = [(i, t, role, text) for i, text in enumerate(TEXTS)
            for t, role in enumerate(["user", "assistant", text[:50], "assistant"])]
    chats = format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    out = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                       loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(out) == len(TEXTS)
    for r in out:
        text = TEXTS[r.conv_id]
        assert [tuple(t) for t in r.turns] == [("user", text), ("assistant", text), (text[:50], text), ("assistant", text)]
        assert r.loss == text * (3 if text == "assistant" else 2)


def test_layouts(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"response": "a", "prompt": "q"},
        {"system": None, "instruction": "q", "output": "a"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, "{broken"), (8, None), (9, '{"other": 1}'), (9, "[]")]
    got = canonical_turns(spark.createDataFrame(rows, "conv_id int, record string")).orderBy("conv_id", "turn").collect()
    turns = lambda i: [(r.role, r.text) for r in got if r.conv_id == i]
    assert turns(0) == turns(1) == turns(2) == [("user", "q"), ("assistant", "a")]
    assert turns(3) == [("system", ""), ("user", "q"), ("assistant", "a")]
    assert [(r.conv_id, r.turn, r.layout) for r in got if r.conv_id > 3] == [(7, None, None), (8, None, None)] + [(9, None, None)] * 2


def test_large_and_unknown_records(spark):
    """Made-up records: a conversation of 140 million characters, and one of a layout without a mapping."""
    turn = F.concat(F.lit('{"role": "user", "content": "\\"'), F.repeat(F.lit("x"), F.lit(20_000_000)), F.lit('"}'))
    large = F.concat(F.lit('{"messages": ['), F.array_join(F.array_repeat(turn, 7), ", "), F.lit("]}"))
    records = spark.range(1).select(F.col("id").alias("conv_id"), large.alias("record")).localCheckpoint()
    assert [tuple(r) for r in canonical_turns(records).select("turn", "layout", F.length("text")).collect()] == [
        (i, "messages", 20_000_001) for i in range(7)]
    records = spark.createDataFrame([(1, '{"other": 1}'), (2, '{"prompt": "q", "response": "a"}')], "conv_id int, record string")
    assert {r.conv_id: r.problem for r in chat_digests(records).collect()} == {1: "no known layout", 2: None}


def test_odd_rows(spark):
    schema = "conv_id int, turn int, role string, text string, head string, piece string"
    assert format_chats(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, 1, "b", "x", "h", "p"), (1, 1, "a", None, None, None), (1, None, "a", "lost", "", ""), (None, 0, None, "t", "", "")]
    got = {r.conv_id: r.turns for r in format_chats(spark.createDataFrame(rows, schema))
           .select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert {k: [tuple(t) for t in v] for k, v in got.items()} == {1: [("a", ""), ("b", "x")], None: [("", "t")]}
