"""Byte-level BPE: texts to token ids in linear time, and ids back to texts."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import pre_tokenizers

#: How byte-level BPE cuts a text before merging; tokens never cross these cuts.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ID = np.dtype(np.int32)
#: Ids of pieces up to this length are remembered, at most so many of them in a Python process.
REMEMBERED_LENGTH, REMEMBERED_PIECES = 40, 300_000
#: Pairs of neighbouring tokens whose fit is remembered.
REMEMBERED_PAIRS = 300_000
#: Rows that a task works on at once.
STEP = 256


class NewCharacter(Exception):
    """A piece holds a character that Python's tables do not know, so its cuts may be wrong."""


def read_vocabulary(path: str) -> tuple[list[bytes], dict[str, int], list[tuple[int, int, int]]]:
    """Every id's bytes, the ids of added tokens, and each merge as (left, right, made), first ones first.

    ``path`` names a byte-level BPE description as the ``tokenizers`` library reads it.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    # These files write printable bytes as themselves and all others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ids = described["model"]["vocab"]
    added = {token["content"]: token["id"] for token in described["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *added.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(map(byte_of.__getitem__, token))
    for token, i in added.items():
        tokens[i] = token.encode()
    pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in described["model"]["merges"])
    return tokens, added, [(ids[left], ids[right], ids[left + right]) for left, right in pairs]


class Encoder:
    """Encodes texts by one vocabulary, whose merged tokens have ids in the order of the merges."""

    def __init__(self, path: str):
        self.tokens, self.added, merges = read_vocabulary(path)
        self.merged = {(left, right): made for left, right, made in merges}
        self.made_of = {made: (left, right) for left, right, made in merges}
        if [made for *_, made in merges] != sorted(self.made_of):
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        self.sizes = [*map(len, self.tokens)]

        # Matching reversed tokens in a reversed text finds the tokens that start at a place, longest first.
        id_of = {token: i for i, token in enumerate(self.tokens) if token and i not in self.added.values()}
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.shorter = [-1] * len(self.tokens)
        for token, i in id_of.items():
            self.matcher.add_word(token[::-1].decode("latin-1"), i)
            self.shorter[i] = next((id_of[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in id_of), -1)
        self.matcher.make_automaton()

        names = "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
        self.split_added = regex.compile(f"({names})").split if self.added else lambda text: [text]
        self.fits = lru_cache(maxsize=REMEMBERED_PAIRS)(self._fits)
        self.pieces = _Pieces(self.encode_piece)
        self.cut = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again, with no merge across the border.

        On the way to ``left`` the border's left neighbour is each token down its right edge, for as long as no
        later merge takes it up; likewise for ``right``. Of equal merges the leftmost comes first.
        """
        lefts, until = [], len(self.tokens)
        while left >= 0:
            lefts.append((left, until))
            until, left = left, self.made_of.get(left, (-1, -1))[1]
        until = len(self.tokens)
        while right >= 0:
            for other, other_until in lefts:
                made = self.merged.get((other, right))
                if made is not None and made < other_until and made <= until:
                    return False
            until, right = right, self.made_of.get(right, (-1, -1))[0]
        return True

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece: the longest token at each place that fits its predecessor, going back where none does.

        A sequence whose neighbours all fit is what merging gives, and there is only one for each beginning of the
        piece. So a place from which no token leads on never has to be tried again, which keeps the time linear.
        """
        data = piece.encode()
        last = len(data) - 1
        matches = [*self.matcher.iter(data[::-1].decode("latin-1"))]
        matches.reverse()
        longest = dict(matches)  # by distance from the last byte; of equal keys the last one stays, the longest token
        sizes, shorter, fits = self.sizes, self.shorter, self.fits
        ids, left, token, dead = [], last, longest[last], set()
        while True:
            after = left - sizes[token]
            if after not in dead and (not ids or fits(ids[-1], token)):
                ids.append(token)
                if after < 0:
                    return array("i", ids).tobytes()
                left, token = after, longest[after]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(left)
                token = ids.pop()
                left += sizes[token]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as 32-bit integers; the strings of added tokens become those tokens."""
        found = []
        for n, part in enumerate(self.split_added(text)):
            if n % 2:
                found.append(np.array([self.added[part]], ID).tobytes())
                continue
            try:
                found.append(b"".join(map(self.pieces.__getitem__, PIECE.findall(part))))
            except NewCharacter:
                found += (self.encode_piece(part[start:end]) for _, (start, end) in self.cut(part))
        return b"".join(found)


class _Pieces(dict):
    """Ids of pieces met before; forgets all when it grows too large, and never holds long pieces."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in set(piece)):
            raise NewCharacter
        ids = self.encode_piece(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class OffsetTable:
    """Decodes by copying each id's slice of one long string of all tokens."""

    def __init__(self, path: str):
        tokens, _, _ = read_vocabulary(path)
        self.unknown = len(tokens)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([*map(len, tokens), 0])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ``ids`` in a row, and where those of each id end; unknown ids have none."""
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[places + np.arange(len(places))].tobytes(), ends


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Loaded once in a Python process."""
    return Encoder(path)


@lru_cache(maxsize=1)
def offset_table(path: str) -> OffsetTable:
    """Loaded once in a Python process."""
    return OffsetTable(path)


def encode(docs: DataFrame, vocabulary_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Adds ``ids_column`` (ARRAY<INT>): the token ids of each whole text.

    ``vocabulary_path`` names a byte-level BPE description as the ``tokenizers`` library reads it, on a path that every
    executor has. The ids are those of that library without special tokens put around the text. A null or empty text
    has no ids. Every row stays, repeated ones too; an earlier column called ``ids_column`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(vocabulary_path).encode
        for batch in _steps(batches):
            ids = [encode_text(text or "") for text in batch.column(place).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // ID.itemsize
            yield _with_column(batch, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), ID))), ids_column)

    place = docs.columns.index(text_column)
    return docs.mapInArrow(run, _schema(docs, ids_column, ArrayType(IntegerType())))


def decode(tokens: DataFrame, vocabulary_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Adds ``text_column``: the text that each row's ``ids_column`` stands for.

    Added tokens appear as their strings. Null ids and ids that the vocabulary lacks stand for nothing, a null array for
    an empty text. Bytes that are no UTF-8 become replacement characters. An earlier column called ``text_column`` is
    replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            lists = batch.column(place)
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            data, ends = offset_table(vocabulary_path).decode(ids)
            ends = np.concatenate([[0], ends])
            rows = ends[np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())])].tolist()
            texts = [data[start:end].decode("utf-8", "replace") for start, end in zip(rows, rows[1:], strict=False)]
            yield _with_column(batch, pa.array(texts, pa.string()), text_column)

    place = tokens.columns.index(ids_column)
    return tokens.mapInArrow(run, _schema(tokens, text_column, StringType()))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            yield batch.slice(start, STEP)


def _schema(df: DataFrame, name: str, kind) -> StructType:
    return StructType([*(f for f in df.schema.fields if f.name.lower() != name.lower()), StructField(name, kind)])


def _with_column(batch: pa.RecordBatch, column: pa.Array, name: str) -> pa.RecordBatch:
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() != name.lower()]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), column], names=[*(batch.schema.names[i] for i in kept), name])
