"""Packed sequences put together again, and against plain tokenization."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sheaf.llm.packing import pack_documents

SCHEMA = "doc_id bigint, text string, tokens string, shard string"


def test_every_token_lies_in_one_piece(spark, tokenizer_file):
    rng = random.Random(6)
    # Made-up texts; some hold special tokens and odd white space.
    parts = ["word", "Ends.", "it's", "don'T", "42nd", "<|endoftext|>", "É", "é", "x" * 90, "…", "a b", " ", "ΑΣ", "😀"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice([" ", "\n", "  ", "\x0b", ""]) for _ in range(rng.choice([0, 1, 20, 400]))), None, "s")
            for i in range(200)]
    rows += [(None, "no id", "t", None), (500, None, None, None), (501, "", "", ""), (502, "long " * 30_000, "", ""), (1000, "twin", "", ""), (1000, "twin", "", "")]
    window = 64
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer_file, window=window, shard_tokens=20_000).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, *_ in rows)
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    got = []
    for i, own in documents.items():
        own.sort()
        if i == 1000:
            whole = tokenizer.encode("twin").ids + [1]
            assert sorted(x for _, ids, _ in own for x in ids) == sorted(whole * 2)
            got += [(str(i), whole)] * 2
            continue
        got.append((str(i), [x for _, ids, _ in own for x in ids]))
        assert {n for *_, n in own} == {len(got[-1][1])}
    assert sorted(got) == expected
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        total = sum(n for _, n in own)
        assert total <= window and total & (total - 1) == 0


def test_neighbours_share_words(spark, tokenizer_file):
    subjects = ["violin orchestra symphony", "glacier iceberg tundra", "enzyme protein ribosome", "galaxy nebula quasar"]
    rows = [(i, " ".join([subjects[i % 4]] * 5), None, None) for i in range(64)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer_file, window=64).collect()
    together = defaultdict(set)
    for p in pieces:
        together[p.sequence_id].add(p.doc_id % 4)
    full = [s for i, s in together.items() if sum(p.length for p in pieces if p.sequence_id == i) == 64]
    assert sum(len(s) == 1 for s in full) >= 0.7 * len(full)


def test_empty_table(spark, tokenizer_file):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0
