"""SentencePiece tokens by suffix-array matching.

The distinct words of a batch are joined into one text, whose suffixes are
sorted.  A binary search finds for every piece of the vocabulary the range of
suffixes that start with it, and so all its occurrences: the edges of a lattice.
The edges are sorted by their end and relaxed from left to right.  In byte-pair
encoding exactly one edge into each place is right: the one that the encoding of
what stands before it allows.
"""

from __future__ import annotations

import codecs
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.known_words import KnownWords

SPACE = "▁"
INDEXED = 1 << 17
NONE = np.int64(1 << 40)


class Vocabulary(NamedTuple):
    """Pieces in the order in which they are merged, single characters first.

    ``left`` and ``right`` are the two that a piece is merged from (itself for a
    character); ``joins`` holds sorted keys of pairs and the piece that each makes."""

    pieces: list[str]
    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    join_keys: np.ndarray
    joins: np.ndarray
    byte_ids: np.ndarray


def merged(word: str, rank: dict[str, int], below: int) -> list[str]:
    """Byte-pair encoding of one piece by the pieces merged before it."""
    parts = list(word)
    while len(parts) > 1:
        best = min((rank.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best[0] >= below:
            break
        parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
    return parts


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-pair SentencePiece model with byte fallback.

    Pieces must not have a space mark after another character, so that words
    can be encoded one by one."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
    usual = [i for i in range(len(names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(SPACE in names[i].lstrip(SPACE) for i in usual):
        raise ValueError("the vocabulary joins words")
    usual.sort(key=lambda i: (len(names[i]) > 1, -model.get_score(i), i))
    rank = {names[i]: r for r, i in enumerate(usual)}
    kept, split = [], {}
    for r, i in enumerate(usual):
        parts = merged(names[i], rank, r)
        if len(parts) <= 2 and all(p in rank for p in parts):
            kept.append(i)
            split[names[i]] = parts
    pieces = [names[i] for i in kept]
    place = {p: k for k, p in enumerate(pieces)}
    pairs = {(place[p[:k]], place[p[k:]]): place[p] for p in pieces for k in range(1, len(p)) if p[:k] in place and p[k:] in place}
    keys = np.array([a << 20 | b for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        pieces, np.array([i for i in kept], dtype=np.int64),
        np.array([place[split[p][0]] for p in pieces]), np.array([place[split[p][-1]] for p in pieces]),
        keys[order], np.array(list(pairs.values()), dtype=np.int64)[order], byte_ids)


def read_words(path: str) -> tuple[list[bytes], list[bool]]:
    """What each id of a SentencePiece model stands for, and whether it is a piece
    that starts with a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    words = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else model.decode([i]).encode() if model.is_unknown(i)
             else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    return words, [name.startswith(SPACE) for name in names]


class PieceIndex:
    """Finds and encodes words with one vocabulary.

    One instance serves all tasks of a worker process, one after another."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.longest = max(map(len, vocabulary.pieces))
        self.sizes = np.array([len(p) for p in vocabulary.pieces])
        letters = sorted(set("".join(vocabulary.pieces)))
        self.codes = np.zeros(0x110000, dtype=np.uint16)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.letters = np.zeros((len(self.sizes), self.longest), dtype=np.uint16)
        for i, p in enumerate(vocabulary.pieces):
            self.letters[i, : len(p)] = self.codes[[ord(c) for c in p]]
        self.known = KnownWords()

    @classmethod
    def shared(cls, vocabulary: tuple) -> PieceIndex:
        """The worker's instance for this vocabulary."""
        if getattr(cls, "latest", None) is None or cls.latest.v.pieces != vocabulary[0]:
            cls.latest = cls(Vocabulary(*vocabulary))
        return cls.latest

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of a piece in the coded text."""
        n = len(text)
        # Only the text's own letters need codes, so that a number holds many.
        own = np.zeros(int(self.codes.max()) + 1, dtype=np.uint64)
        used = np.unique(np.append(text, 0))
        own[used] = np.arange(len(used))
        able = np.flatnonzero(((own[self.letters] > 0) | (self.letters == 0)).all(axis=1))
        bits = len(used).bit_length()
        each = 63 // bits
        columns = -(-self.longest // each)
        top = np.uint64((1 << bits) - 1)

        def packed(rows: np.ndarray) -> np.ndarray:
            out = np.zeros((columns, len(rows)), dtype=np.uint64)
            for k in range(columns * each):
                out[k // each] = out[k // each] << np.uint64(bits) | rows[:, k]
            return out

        padded = np.zeros((len(able), columns * each), dtype=np.uint64)
        padded[:, : self.longest] = own[self.letters[able]]
        low = packed(padded)
        high = packed(np.where(np.arange(padded.shape[1]) < self.sizes[able, None], padded, top))
        ahead = np.concatenate([own[text], np.zeros(columns * each, np.uint64)])
        key = np.zeros(n + (columns - 1) * each, dtype=np.uint64)
        for k in range(each):
            key = key << np.uint64(bits) | ahead[k : k + len(key)]
        keys = [key[each * k : each * k + n] for k in range(columns)]
        suffixes = np.lexsort(keys[::-1])
        keys = [k[suffixes] for k in keys]

        def search(wanted: np.ndarray, after: bool) -> np.ndarray:
            low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], n)
            while (low < high).any():
                middle = np.minimum((low + high) // 2, n - 1)
                less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
                for have, want in zip(keys, wanted):
                    less |= same & (have[middle] < want)
                    same &= have[middle] == want
                right = (less | same if after else less) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(middle, high))
            return low

        first, last = search(low, False), search(high, True)
        count = last - first
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return suffixes[np.repeat(first, count) + within], np.repeat(able, count)

    def allowed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two pieces in a row stay apart when their text is encoded.

        Their merges are undone from the last one on; the two must not join
        earlier than the merge just undone."""
        v, a, b = self.v, a.copy(), b.copy()
        fine, left = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NONE)
        while len(left):
            x, y = a[left], b[left]
            at = np.minimum(np.searchsorted(v.join_keys, x << 20 | y), len(v.join_keys) - 1)
            joined = np.where(v.join_keys[at] == (x << 20 | y), v.joins[at], NONE)
            bad = joined < limit[left]
            fine[left[bad]] = False
            whole_x, whole_y = v.right[x] == x, v.left[y] == y
            undo_x = ((x > y) & ~whole_x) | whole_y
            limit[left] = np.where(undo_x, x, y + 1)
            a[left], b[left] = np.where(undo_x, v.right[x], x), np.where(undo_x, y, v.left[y])
            left = left[~bad & ~(whole_x & whole_y)]
        return fine

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit numbers."""
        joined = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype=np.uint32)
        text = self.codes[joined]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes + 1) - sizes - 1
        start, piece = self.edges(text)
        unknown = np.flatnonzero((text == 0) & (joined != 0))
        start, piece = np.concatenate([start, unknown]), np.concatenate([piece, np.full(len(unknown), -1)])
        end = start + np.where(piece < 0, 1, self.sizes[piece])
        offset = end - np.repeat(begins, sizes + 1)[start]
        order = np.argsort(offset.astype(np.int32), kind="stable")
        start, piece, end, offset = start[order], piece[order], end[order], offset[order]
        first = np.zeros(len(text) + 1, bool)
        first[begins] = True
        last = np.full(len(text) + 1, -2)  # the last piece of what is encoded up to a place
        cuts = np.flatnonzero(np.concatenate([[True], offset[1:] != offset[:-1], [True]])) if len(offset) else np.zeros(1, int)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            s, p = start[a:b], piece[a:b]
            before = last[s]
            good = first[s] | (before == -1) | ((before > -2) & (p == -1))
            ask = np.flatnonzero(~good & (before >= 0))
            good[ask] = self.allowed(before[ask], p[ask])
            last[end[a:b][good]] = p[good]
        # Follow the pieces back from the end of each word.
        at, chosen = (begins + sizes)[sizes > 0], np.zeros(len(text) + 1, bool)
        while len(at):
            chosen[at] = True
            at = at - np.where(last[at] < 0, 1, self.sizes[last[at]])
            at = at[~first[at]]
        place = np.flatnonzero(chosen)
        pieces = last[place]
        ids, counts = self.v.ids[pieces], np.ones(len(place), dtype=np.int64)
        if (pieces < 0).any():  # characters without a piece, as bytes
            raw = {k: self.v.byte_ids[list(chr(joined[place[k] - 1]).encode())] for k in np.flatnonzero(pieces < 0).tolist()}
            counts[list(raw)] = [len(r) for r in raw.values()]
            ids, starts = np.repeat(ids, counts), np.cumsum(counts) - counts
            for k, r in raw.items():
                ids[starts[k] : starts[k] + len(r)] = r
        total = 4 * np.concatenate([[0], np.cumsum(counts)])
        a, b = (total[np.searchsorted(place, x, side="right")].tolist() for x in (begins, begins + sizes))
        stream = ids.astype("<u4").tobytes()
        return [stream[i:j] for i, j in zip(a, b)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; those of words are kept as long as there is room."""
        rows = []
        for text in texts:
            words = text.replace(SPACE, " ").split(" ") if text else []
            if "" in words:
                marks, kept = SPACE, []
                for w in words[:-1]:
                    if w:
                        kept.append(marks + w)
                        marks = SPACE
                    else:
                        marks += SPACE
                rows.append([*kept, marks + words[-1]])
            else:
                rows.append([SPACE + w for w in words])
        new, size, begin = sorted(self.known.missing(set().union(*rows))), 0, 0
        for i, w in enumerate(new):
            size += len(w) + 1
            if size >= INDEXED or i == len(new) - 1:
                self.known.add(new[begin : i + 1], self.encode_words(new[begin : i + 1]))
                size, begin = 0, i + 1
        known = self.known.newer
        return [b"".join([known[w] for w in r]) for r in rows]


def tokenized(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    index = PieceIndex.shared(vocabulary.value)
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            encoded = index.encode([t or "" for t in part.column(1).to_pylist()])
            ends = np.cumsum([0, *[len(e) // 4 for e in encoded]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(ends), pa.int64()), pa.array([zlib.crc32(e) for e in encoded], pa.int64()), ids],
                ["doc_id", "n_tokens", "ids_crc32", "ids"])


def each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """One mark for each byte that is not part of a character."""
    return "\ufffd" * (error.end - error.start), error.end


def joined_words(ids: pa.ListArray, words: pa.LargeBinaryArray, spaced: np.ndarray) -> pa.StringArray:
    """The text of each list of ids, without the space put before its first piece."""
    codecs.register_error("each_byte", each_byte)
    texts: list[str | None] = []
    for at in range(0, len(ids), 1000):
        part = ids.slice(at, 1000)
        flat = part.flatten()
        _, ends, data = words.take(flat).buffers()
        ends = np.frombuffer(ends, dtype=np.int64) if len(flat) else np.zeros(1, np.int64)
        data = memoryview(data or b"")
        own = flat.fill_null(0).to_numpy()
        start = 0
        for count in part.value_lengths().to_pylist():
            if count is None:
                texts.append(None)
                continue
            first, stop = start, start + count
            while first < stop and ends[first] == ends[first + 1]:
                first += 1
            begin = ends[first] + (first < stop and spaced[own[first]])
            texts.append(str(data[begin : ends[stop]], "utf-8", "each_byte"))
            start = stop
    return pa.array(texts, pa.string())


def decode_pieces(table: DataFrame, model: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that a column of ids stands for in the SentencePiece model file
    ``model``, as the library decodes it.

    Null ids have a null text, and a null among ids adds nothing.  An id that the
    model does not have is an error."""
    shared = table.sparkSession.sparkContext.broadcast(read_words(model))

    def decoded(ids: pa.Array) -> pa.Array:
        words, spaced = shared.value
        return joined_words(ids, pa.array(words, pa.large_binary()), np.array(spaced))

    return table.withColumn(text_column, F.arrow_udf(decoded, "string")(F.col(ids_column).cast("array<int>")))


def piece_tokens(documents: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text with the SentencePiece model file ``model``, and
    decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``decoded_crc32`` (of the UTF-8 text that the ids
    decode to), the ``ids`` and that text as ``decoded``.

    A null or empty text has no tokens.  The space mark U+2581 in a text counts
    as a space.  Repeated rows are all returned, an empty table gives an empty
    result, and other columns are not read."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(model)))
    rows = documents.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    encoded = rows.mapInArrow(partial(tokenized, vocabulary=shared), "doc_id bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>")
    return decode_pieces(encoded, model).select("doc_id", "n_tokens", "ids_crc32", F.crc32("decoded").alias("decoded_crc32"), "ids", "decoded")
