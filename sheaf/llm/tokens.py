"""Token ids of whole texts."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheaf.llm.words import chunks

#: Text bytes tokenized at once: most words of a larger piece are repeats, which cost one look-up.
TOKENIZED_BYTES = 12 << 20

#: Words whose ids a Python worker remembers; the frequent ones come first.  Others are encoded again.
KNOWN_WORDS = 200_000

LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"


@cache
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@cache
def _known_words(definition: str) -> dict[str, list[int]]:
    return {}


def vocabulary_size(definition: str) -> int:
    return _tokenizer(definition).get_vocab_size()


def token_type(definition: str) -> str:
    """The smallest integer type that holds every id."""
    return "<u2" if vocabulary_size(definition) <= 1 << 16 else "<u4"


def _word_ids(words: list[str], definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after the other, and the number of ids of each."""
    tokenizer = _tokenizer(definition)
    flat, size = array("I"), array("I")
    for at in range(0, len(words), 4096):  # an encoding takes far more memory than its ids
        for found in tokenizer.encode_batch(words[at : at + 4096], add_special_tokens=False):
            flat.extend(found.ids)
            size.append(len(found.ids))
    return np.array(flat, np.int64), np.array(size, np.int64)


def _plain_ids(words: list[str], definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The same for words of lower-case Latin letters, which need neither normalising nor splitting."""
    from tokenizers.pre_tokenizers import ByteLevel

    tokenize, as_bytes = _tokenizer(definition).model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False)
    known = _known_words(definition)
    flat, size = array("I"), array("I")
    for word in words:
        found = known.get(word)
        if found is None:
            found = [token.id for token in tokenize(word if word.isascii() else as_bytes.pre_tokenize_str(word)[0][0])]
            if len(known) < KNOWN_WORDS:
                known[word] = found
        flat.extend(found)
        size.append(len(found))
    return np.array(flat, np.int64), np.array(size, np.int64)


def encode(texts: pa.Array, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, ``end_id`` after each, and where each text begins.

    ``definition`` is the JSON text of a byte-level BPE tokenizer that lower-cases
    and never joins a letter with white space, a full stop or a comma.  Each distinct
    word then needs encoding once, whatever its capitals and last sign.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    seen = lists.flatten().dictionary_encode()
    indices, seen = seen.indices.to_numpy(), seen.dictionary
    stop = [pc.match_substring_regex(seen, rf"^[^.,]*[{LATIN}]\{sign}$") for sign in ".,"]
    word = pc.if_else(pc.or_(*stop), pc.utf8_slice_codeunits(seen, 0, -1), seen)
    word = pc.if_else(pc.match_substring_regex(word, f"^[{LATIN}]+$"), pc.utf8_lower(word), word).dictionary_encode()
    plain = pc.match_substring_regex(word.dictionary, "^[a-zß-öø-ÿ]+$")
    parts = [_plain_ids(word.dictionary.filter(plain).to_pylist(), definition),
             _word_ids([*word.dictionary.filter(pc.invert(plain)).to_pylist(), ".", ","], definition)]
    flat = np.concatenate([parts[0][0], parts[1][0], [end_id]]).astype(token_type(definition))
    size = np.concatenate([parts[0][1], parts[1][1], [1]]).astype(np.int32)
    begin = (np.cumsum(size) - size).astype(np.int32)

    # Each distinct word becomes one or two pieces: itself, and the sign at its end.
    plain = plain.to_numpy(zero_copy_only=False)
    piece = np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)[word.indices.to_numpy()].astype(np.int32)
    sign = np.select([x.to_numpy(zero_copy_only=False) for x in stop], [len(size) - 3, len(size) - 2], -1).astype(np.int32)
    pieces = np.stack([piece[indices], sign[indices]], axis=1).ravel()
    pieces = np.insert(pieces, 2 * np.cumsum(counts), len(size) - 1)
    per_text = np.add.reduceat(np.append(np.where(pieces >= 0, size[pieces], 0), 0), np.cumsum(2 * counts + 1) - 2 * counts - 1)
    pieces = pieces[pieces >= 0]
    length = size[pieces]
    shift = begin[pieces] - (np.cumsum(length, dtype=np.int32) - length)
    first = np.concatenate([[0], np.cumsum(per_text, dtype=np.int64)])
    return flat[np.arange(first[-1], dtype=np.int32) + np.repeat(shift, length)], first


def encoded_documents(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and the ids of each document as a binary column."""
    for chunk in chunks(batches, most=TOKENIZED_BYTES):
        ids, first = encode(chunk["text"], definition, end_id)
        width = ids.dtype.itemsize
        tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [
            None, pa.py_buffer((first * width).astype(np.int64)), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays([chunk["doc_id"], tokens.cast(pa.binary())], ["doc_id", "tokens"])


def token_array(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a binary column one after the other, and where each row begins."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return np.frombuffer(raw.tobytes(), kind), (bounds - bounds[0]) // width
