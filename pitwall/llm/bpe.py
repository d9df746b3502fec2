"""Byte-level BPE encoding that does each piece of text once.

Byte-level BPE splits a text into words before it merges bytes, and a word can
hold a space only as its first character.  So a single space between two
characters that aren't white space always starts a new word: the encodings on
both sides are independent there.  These are the *sure boundaries*.

``PieceEncoder`` remembers the ids of the pieces between sure boundaries.  A new piece
that is one word goes straight to the library's merge model, without the steps that
find words and track places.
``ChunkEncoder`` works on larger units: a rolling hash cuts texts into chunks at
places that depend on the content alone, so documents that share passages share
chunks, and each chunk is encoded once.  A chunk's cut may split a word.  Each
join is therefore encoded again from the last sure boundary before it to the
first one behind it, where the result agrees exactly with both neighbours.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer


MEMO_PIECES = 500_000
MEMO_CHUNK_BYTES = 48_000_000
GROUP_CHARS = 2_000_000
CHUNK_BITS = 9
MIN_CHUNK = 64
WINDOW = 8
MIX = np.uint64(0x9E3779B97F4A7C15)

SPACES_MEET = re.compile(r"\s\s")
SURE = re.compile(r"(?<=\S) (?=\S)")
LAST_SURE = re.compile(r".*(?<=\S) (?=\S)", re.S)


def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_bytes() -> list[str]:
    """The character for each byte: printable Latin-1 bytes stand for themselves, the others, in order, are U+0100 and on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def finds_words_by_letters(tokenizer: Tokenizer) -> bool:
    """A run of letters with the space before it is one word for this tokenizer, whatever follows."""
    settings = json.loads(tokenizer.to_str())
    steps = settings["pre_tokenizer"] or {}
    return (steps.get("type") == "ByteLevel" and steps.get("use_regex", True) and not steps["add_prefix_space"]
            and settings["normalizer"] is None and not any(t["content"].isalpha() for t in settings["added_tokens"]))


class PieceEncoder:
    """Encodes texts to little-endian ids, 2 bytes each if the vocabulary allows, else 4."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.by_letters = finds_words_by_letters(self.tokenizer)
        self.merge = self.tokenizer.model.tokenize
        self.id_bytes = [i.to_bytes(self.dtype.itemsize, "little") for i in range(size)]
        self.letters = dict(enumerate(plain_bytes()))
        self.marks: dict[str, bytes] = {"": b""}
        # Pieces in use move from the older half to the newer one; the rest goes with the older half.
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _mark(self, text: str) -> bytes:
        """Ids of a line break or of the stops after a word."""
        if text not in self.marks:
            self.marks[text] = self._encode([text])[0]
        return self.marks[text]

    def _learn(self, new: set[str]) -> None:
        memo, older, others = self.memo, self.older, []
        for piece in new:
            if piece in older:
                memo[piece] = older[piece]
                continue
            known = piece.rstrip(",.")
            stop, start, word = piece[len(known):], "", " " + known
            if piece[:1] in "\r\n":  # no space before it
                start, word = known[:1].strip("\r"), known[1:]
            if not (self.by_letters and word.strip(" ").isalpha()):
                others.append(piece)
                continue
            ids = memo.get(known) or older.get(known)
            if ids is None:
                text = word if word.isascii() else word.encode().decode("latin-1")
                ids = self._mark(start) + b"".join([self.id_bytes[t.id] for t in self.merge(text.translate(self.letters))])
            memo[piece] = ids + self._mark(stop)
        memo.update(zip(others, self._encode([p[1:] if p[:1] == "\r" else p if p[:1] == "\n" else " " + p for p in others])))

    def _pieces(self, text: str) -> list[str]:
        """The text cut before its sure boundaries; a piece is known by its text without the leading
        space, unless it starts with a line break or opens the text."""
        if SPACES_MEET.search(text):
            first, *rest = SURE.split(text)
        else:  # a single line break between other characters starts a new word as well
            first, *rest = text.replace("\n", " \n").split(" ")
        return ["\r" + first, *rest]

    def encode(self, texts: list[str]) -> list[bytes]:
        out, group, chars = [], [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars > GROUP_CHARS:
                out += self._encode_group(group)
                group, chars = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        split = [self._pieces(t) for t in texts]
        if len(self.memo) > MEMO_PIECES:
            self.memo, self.older = {}, self.memo
        new: set[str] = set()
        for pieces in split:
            new.update(pieces)
        new -= self.memo.keys()
        self._learn(new)
        return [b"".join(map(self.memo.__getitem__, pieces)) for pieces in split]


def chunk_ends(data: bytes) -> list[int]:
    """Ends of content-defined chunks: where a hash of the last 8 bytes falls in one of 512 parts.

    Chunks have at least 64 bytes, but for the last, and never split a UTF-8 character.
    """
    ends, last = [], 0
    if len(data) > WINDOW:
        windows = np.ndarray(len(data) - WINDOW, "<u8", data, strides=(1,))
        raw = np.frombuffer(data, np.uint8)
        hits = np.flatnonzero((windows * MIX) >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW
        for end in hits[(raw[hits] & 0xC0) != 0x80].tolist():
            if end - last >= MIN_CHUNK:
                ends.append(end)
                last = end
    if last < len(data):
        ends.append(len(data))
    return ends


class ChunkEncoder:
    """Encodes texts by chunks that are shared across documents."""

    def __init__(self, path: str):
        self.pieces = PieceEncoder(path)
        self.dtype = self.pieces.dtype
        self.memo: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.memo_bytes = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = []
        for text in texts:
            data, start, own = text.encode(), 0, []
            for end in chunk_ends(data):
                own.append(data[start:end])
                start = end
            chunks.append(own)
        self._learn({c for own in chunks for c in own if c not in self.memo})

        joins, plans = [], []
        for own in chunks:
            plan, open_text = [], ""
            for chunk in own:
                head, core, tail = self.memo[chunk]
                open_text += head
                if core is not None:
                    joins.append(open_text)
                    plan += [None, core]
                    open_text = tail
            joins.append(open_text)
            plans.append([*plan, None])
        repaired = iter(self.pieces.encode(joins))
        out = [b"".join([next(repaired) if part is None else part for part in plan]) for plan in plans]
        if self.memo_bytes > MEMO_CHUNK_BYTES:
            self.memo.clear()
            self.memo_bytes = 0
        return out

    def _learn(self, new: set[bytes]) -> None:
        """Encode each new chunk from its first to its last sure boundary; its ends stay text."""
        parts = []
        for chunk in new:
            text = chunk.decode()
            first = SURE.search(text)
            if first and (last := LAST_SURE.match(text).end() - 1) > first.start():
                parts.append((chunk, text[:first.start()], text[first.start():last], text[last:]))
            else:
                self.memo[chunk] = (text, None, "")
            self.memo_bytes += len(chunk)
        for (chunk, head, _, tail), ids in zip(parts, self.pieces.encode([p[2] for p in parts])):
            self.memo[chunk] = (head, ids, tail)


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token; added tokens are plain text."""
    byte_of = {character: byte for byte, character in enumerate(plain_bytes())}
    added = tokenizer.get_added_tokens_decoder()
    size = max(tokenizer.get_vocab().values()) + 1
    tokens = [tokenizer.id_to_token(i) or "" for i in range(size)]
    return [t.encode() if i in added else bytes(byte_of[c] for c in t) for i, t in enumerate(tokens)]


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> tuple[ChunkEncoder, list[bytes]]:
    encoder = ChunkEncoder(path)
    return encoder, token_bytes(encoder.pieces.tokenizer)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def in_groups(texts: list[str]) -> list[list[str]]:
    """Consecutive texts in groups of bounded length; a longer text is a group of its own."""
    groups, chars = [[]], 0
    for text in texts:
        if chars > GROUP_CHARS:
            groups.append([])
            chars = 0
        groups[-1].append(text)
        chars += len(text)
    return groups


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (little-endian binary, 4 bytes each), n_tokens and decoded text of every row.

    A null text counts as empty and has no ids.  Rows with a null or repeated
    id are encoded like any other.  Added tokens written out in a text get their
    own id, as in the tokenizers library.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("n_tokens", pa.int64()), ("decoded", pa.string())])

    def convert(batches):
        encoder, table = chunk_encoder(tokenizer_path)
        for batch in batches:
            at = 0
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for group in in_groups(texts):
                ids = [np.frombuffer(b, encoder.dtype) for b in encoder.encode(group)]
                decoded = [b"".join(map(table.__getitem__, i.tolist())).decode("utf-8", "replace") for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(group)), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array([len(i) for i in ids], pa.int64()), pa.array(decoded, pa.string())], schema=schema)
                at += len(group)

    return rows.mapInArrow(convert, "doc_id long, ids binary, n_tokens long, decoded string")
