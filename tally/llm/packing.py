"""Packing tokenized examples into sequences of fixed length.

Each example is a vector: tokens, one segment, loss-bearing tokens.  A sequence
takes next the waiting example whose vector has the largest dot product with
what the sequence has left, so that all limits fill up together.  Every task
packs its own rows, so nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.known_words import KnownWords

# Settings of tokenizers that lower the case and encode each run of letters.
LOWER_CASE = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
LETTER_RUNS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
LATIN = re.compile("[a-zA-ZÀ-ÖØ-öø-ÿ]+")
# White space to str.split but not to the tokenizer's \\s.
SPLIT_ONLY = "\x1c\x1d\x1e\x1f"
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
SCHEMA = ", ".join(f"{c} bigint" for c in COLUMNS)


class WordTokens:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    For tokenizers that never join text across white space: each word is
    encoded once and kept as long as there is room.  One instance serves all
    tasks of a worker process, one after another."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = KnownWords()
        self.numbers = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        parts = json.loads(definition)
        self.by_letters = parts["normalizer"] == LOWER_CASE and parts["pre_tokenizer"] == LETTER_RUNS
        letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in letters]
        self.byte_letters = {b: b for b in letters} | {b: 256 + i for i, b in enumerate(others)}

    @classmethod
    def shared(cls, definition: str) -> WordTokens:
        """The worker's instance for this definition."""
        if getattr(cls, "latest", None) is None or cls.latest.definition != definition:
            cls.latest = cls(definition)
        return cls.latest

    def learn(self, words: list[str]) -> None:
        """Encode words and keep them."""
        rest = words
        if self.by_letters:
            # A run of letters goes straight to the model, once for all its cases;
            # marks after it are encoded once.
            rest, plain, runs, marks = [], [], [], []
            for w in words:
                letters = w.rstrip(punctuation)
                if letters.isalpha() and (letters.isascii() or LATIN.fullmatch(letters)):
                    plain.append(w)
                    runs.append(letters.lower())
                    marks.append(w[len(letters) :])
                else:
                    rest.append(w)
            ids = {r: self.known.newer.get(r) or self.letter_run(r) for r in set(runs)}
            kinds = list(set(marks))
            after = dict(zip(kinds, self.encode(kinds)))
            self.known.add(plain, [ids[r] + after[m] if m else ids[r] for r, m in zip(runs, marks)])
        self.known.add(rest, self.encode(rest))

    def letter_run(self, letters: str) -> bytes:
        """The ids of lower-case letters, by the model alone."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.byte_letters)
        return b"".join([self.numbers[x.id] for x in self.tokenizer.model.tokenize(letters)])

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for at in range(0, len(texts), 4096):
            ids = self.tokenizer.encode_batch_fast(texts[at : at + 4096], add_special_tokens=False)
            out += [np.array(x.ids, dtype="<u4").tobytes() for x in ids]
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        odd = {i for i, t in enumerate(texts) if any(c in t for c in SPLIT_ONLY)}
        words = [[] if i in odd else t.split() for i, t in enumerate(texts)]
        self.learn(list(self.known.missing(set().union(*words))))
        known = self.known.newer
        return [self.encode([t])[0] if i in odd else b"".join(map(known.__getitem__, w)) for i, (t, w) in enumerate(zip(texts, words))]


class Piece(NamedTuple):
    """Consecutive tokens of a document; the last ``losing`` bear a loss."""

    doc: int
    start: int
    total: int
    ids: bytes
    losing: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        """The first ``size`` tokens and the rest."""
        later = max(len(self.ids) // 4 - size, 0)
        losing = min(self.losing, later)
        return (self._replace(ids=self.ids[: 4 * size], losing=self.losing - losing),
                self._replace(start=self.start + size, ids=self.ids[4 * size :], losing=losing))

    def vector(self) -> tuple[int, int, int]:
        """What it takes of a sequence's limits."""
        return len(self.ids) // 4, 1, self.losing


class Packer:
    """Fills sequences one after another from a bounded pool of examples."""

    def __init__(self, first_id: int, tokens: int, segments: int, losses: int, pool: int):
        self.limits = np.array([tokens, segments, losses], dtype=np.float64)
        self.next_id, self.pool = first_id, pool
        self.waiting: list[Piece] = []
        self.rows: list[tuple] = []

    def place(self, pieces: list[Piece]) -> None:
        """Make sequences of the given pieces: one if they fill it, else one
        for each power of two in their length, which needs no padding."""
        rest = sum(len(p.ids) // 4 for p in pieces)
        waiting = pieces[::-1]
        while rest:
            size = int(self.limits[0]) if rest == self.limits[0] else 1 << (rest.bit_length() - 1)
            offset = 0
            while offset < size:
                piece = waiting.pop()
                here, later = piece.cut(size - offset)
                if later.ids:
                    waiting.append(later)
                self.rows.append((here.doc, here.start, len(here.ids) // 4, zlib.crc32(here.ids), here.total, self.next_id, offset))
                offset += len(here.ids) // 4
            self.next_id += 1
            rest -= size

    def add(self, doc: int, ids: bytes, losing: int | None = None) -> None:
        """Take a document; parts that fill a sequence go at once.

        ``losing`` is the number of its last tokens that bear a loss (all, if None)."""
        total, room = len(ids) // 4, int(min(self.limits[0], self.limits[2]))
        losing = total if losing is None else losing
        rest = Piece(doc, 0, total, ids, losing)
        while rest.ids:
            piece, rest = rest.cut(room)
            if len(piece.ids) // 4 == self.limits[0]:
                self.place([piece])
            else:
                self.waiting.append(piece)
        if len(self.waiting) >= self.pool:
            self.fill(self.pool // 2)

    def fill(self, leave: int) -> None:
        """Build sequences until at most ``leave`` examples wait."""
        pieces = self.waiting
        need = np.array([p.vector() for p in pieces], dtype=np.float64).reshape(-1, 3)
        size, segments, losing = need.T
        free, waiting = np.ones(len(pieces), dtype=bool), len(pieces)
        while waiting > leave:
            left, chosen = self.limits.copy(), []
            while left.min() > 0 and waiting:
                fits = free & (size <= left[0]) & (segments <= left[1]) & (losing <= left[2])
                score = np.where(fits, need @ (left / self.limits**2), -1.0)
                at = int(score.argmax())
                if fits[at]:
                    chosen.append(pieces[at])
                    left -= need[at]
                    free[at] = False
                    waiting -= 1
                else:  # nothing fits whole: cut the largest
                    at = int(np.argmax(np.where(free, need[:, 0], -1.0)))
                    here, pieces[at] = pieces[at].cut(int(min(left[0], left[2])))
                    chosen.append(here)
                    need[at] = pieces[at].vector()
                    break
            self.place(chosen)
        self.waiting = [p for p, f in zip(pieces, free) if f]


def packed(batches: Iterator[pa.RecordBatch], definition, limits: tuple[int, int, int], end_id: int, pool: int) -> Iterator[pa.RecordBatch]:
    """Pack the rows of one task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode = WordTokens.shared(definition.value)
    end = np.array([end_id], dtype="<u4").tobytes()
    packer = Packer(TaskContext.get().partitionId() << 40, *limits, pool)

    def rows() -> pa.RecordBatch:
        columns = list(zip(*packer.rows)) or [[] for _ in COLUMNS]
        packer.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], COLUMNS)

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            docs, prompts, texts = (c.to_pylist() for c in part.columns)
            for doc, before, own in zip(docs, encode([p or "" for p in prompts]), encode([t or "" for t in texts])):
                packer.add(doc, before + own + end, len(own) // 4 + 1)
        yield rows()
    packer.fill(0)
    yield rows()


def pack_documents(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   prompt_column: str | None = None, tokens: int = 2048, segments: int = 128,
                   losses: int | None = None, end_id: int = 1, pool: int = 512) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``tokens`` tokens.

    A document is its prompt (if a column is named) and its text, by the
    tokenizer file ``tokenizer``, then ``end_id``.  A sequence holds at most
    ``segments`` pieces and ``losses`` tokens that bear a loss (those of the
    text and the end; by default as many as ``tokens``).  Documents are cut where a
    sequence ends, and every token lies in exactly one piece.  Sequences that
    cannot be filled have a power of two as length.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.

    A null or empty text is just the end token, repeated rows are packed each
    time, and an empty table gives an empty result.  Other columns are not read.
    The tokenizer must not join text across white space."""
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    prompt = F.col(prompt_column).cast("string") if prompt_column else F.lit(None).cast("string")
    rows = documents.select(F.col(id_column).cast("bigint"), prompt, F.col(text_column).cast("string"))
    limits = (tokens, segments, losses or tokens)
    return rows.mapInArrow(partial(packed, definition=definition, limits=limits, end_id=end_id, pool=pool), SCHEMA)
