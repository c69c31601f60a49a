"""Aligned tokens against a plain comparison of the byte ranges of all tokens."""

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sheaf.llm.token_alignment import align_tokens

SCHEMA = "doc_id bigint, text string, chunk string, a string"


@pytest.fixture(scope="module")
def files(tokenizer_file):
    folder = os.path.dirname(tokenizer_file)
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(rows, files):
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=files[1])
    byte_of = {ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0]: c for c in range(128)}
    documents = []
    for i, text in rows:
        groups, a, b = [], [], []
        if text:
            whole = (" " + text).encode()
            a = [(k, len(first.id_to_token(k))) for k in first.encode(" " + text, add_special_tokens=False).ids]
            pieces = [(k, second.id_to_piece(k)) for k in second.encode(text)]
            b = [(k, 1 if second.is_byte(k) else len(p.replace("▁", " ").encode())) for k, p in pieces]
            spelled = b"".join(bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces)
            if spelled != whole:
                a = b = []
        ends = [{sum(n for _, n in side[: j + 1]) for j in range(len(side))} for side in (a, b)]
        shared = sorted(ends[0] & ends[1])
        for low, high in zip([0, *shared], shared):
            group = []
            for side in (a, b):
                at, own = 0, []
                for k, n in side:
                    at += n
                    if low < at <= high:
                        own.append(k)
                group.append(own)
            groups.append(group)
        documents.append((i, len(a), len(b), groups))
    assert byte_of["a"] == 97
    count = Counter(p for *_, groups in documents for p in {(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for i, n_a, n_b, groups in documents:
        links = [(x, y) for a, b in groups for x in a for y in b]
        out.append((i, n_a, n_b, len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)))
    return sorted(out, key=str)


def test_same_as_comparing_all_tokens(spark, files):
    rng = random.Random(3)
    # Made-up texts; some hold strings of special tokens, odd white space and signs that the pieces cannot spell.
    parts = ["word", "Ends.", "it's", "don'T", "2027", "<|endoftext|>", "</s>", "<0x41>", "École", "é", "x" * 40, "…", "ΑΣσ", "😀😀",
             "日本語のテキスト", "=====", " ", "été", "naïve,", "\x00", "　", "क्षि", "ab́"]
    gaps = [" ", "  ", "\n", " \n ", "\t", "", "     ", "  ", "\r\n", "\x0b"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.choice([1, 3, 40])))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, " "), (503, "   "), (504, "a▁b c"), (505, "\n"), (506, " lead"), (507, "= - " * 3000),
             (None, "no id"), (508, "twin text"), (508, "twin text"), (509, "tail  "), (510, "tail  "), (511, "�"), (512, "è   x")]
    frame = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, align_tokens(frame, *files).collect()), key=str) == brute_force(rows, files)


def test_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *files).count() == 0
    only_null = align_tokens(spark.createDataFrame([(1, None, None, None)], SCHEMA), *files).collect()
    assert list(map(tuple, only_null)) == [(1, 0, 0, 0, 0, 0, 0, "")]
