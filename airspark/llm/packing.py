"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import json
import posixpath
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import stored

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Describes the same vocabulary and names the tokens added to it.
DESCRIPTION = "byte_bpe_50k.json"
#: How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as ``PATTERN`` has it, in runs so long that its matcher's stack may overflow.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")
#: Token ids are stored as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")
SEQUENCE_BITS = 33
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"


def long_spaces(text: str) -> list[tuple[int, int]]:
    """Start and end of long runs of white space; the last character before a word belongs to what follows."""
    if len(text) < 1000:
        return []
    return [(m.start(), m.end() - (m.end() < len(text))) for m in _LONG_SPACE.finditer(text)]


@lru_cache(maxsize=1)
def token_encoder(tokenizer_dir: str):
    """Function from a text to its ids as bytes, for the byte-level BPE vocabulary in ``tokenizer_dir``.

    The strings of added tokens, such as the end of a text, become those tokens.
    """
    with open(posixpath.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(posixpath.join(tokenizer_dir, DESCRIPTION), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = lru_cache(maxsize=1)(lambda: tiktoken.Encoding("pieces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}))
    split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split if added else lambda text: [text]

    def encode(text: str) -> bytes:
        ids = []
        for n, part in enumerate(split_added(text)):
            if n % 2:
                ids.append(added[part])
                continue
            at = 0
            for start, end in long_spaces(part):
                ids += encoding.encode_ordinary(part[at:start])
                ids += whole().encode_ordinary(part[start:end])
                at = end
            ids += encoding.encode_ordinary(part[at:])
        return np.array(ids, ID).tobytes()

    return encode


class _Windows:
    """A bounded number of open windows that documents are placed in as they come."""

    def __init__(self, size: int, open_windows: int, slack: int, first_id: int):
        self.size, self.most, self.slack, self.next_id = size, open_windows, slack, first_id
        self.open: list[list] = []  # [tokens, pieces]
        self.done: list[tuple] = []

    def place(self, piece: tuple) -> None:
        """piece: (doc_id, start, ids, doc_tokens). Whole windows go out at once, the rest goes where it fits best."""
        while len(piece[2]) >= self.size * ID.itemsize:
            head, piece = self._cut(piece, self.size)
            self._close([self.size, [head]])
        need = len(piece[2]) // ID.itemsize
        if not need:
            return
        best = max((w for w in self.open if w[0] + need <= self.size), key=lambda w: w[0], default=None)
        if best is None and len(self.open) >= self.most:
            fullest = max(self.open, key=lambda w: w[0])
            self.open.remove(fullest)
            if self.size - fullest[0] > self.slack:
                head, piece = self._cut(piece, self.size - fullest[0])
                fullest = [self.size, [*fullest[1], head]]
            self._close(fullest)
            return self.place(piece)
        if best is None:
            self.open.append(best := [0, []])
        best[0] += need
        best[1].append(piece)
        if best[0] == self.size:
            self.open.remove(best)
            self._close(best)

    def merge(self) -> None:
        """Moves all that is open into as few windows as hold it; one at most is not full, and stays open."""
        pieces = [p for w in sorted(self.open, key=lambda w: -w[0]) for p in w[1]]
        self.open, room = [], self.size
        held: list[tuple] = []
        for piece in pieces:
            while len(piece[2]) >= room * ID.itemsize:
                head, piece = self._cut(piece, room)
                self._close([self.size, [*held, head]])
                held, room = [], self.size
            if piece[2]:
                held.append(piece)
                room -= len(piece[2]) // ID.itemsize
        if held:
            self.open = [[self.size - room, held]]

    def _cut(self, piece: tuple, at: int) -> tuple[tuple, tuple]:
        doc_id, start, ids, total = piece
        return (doc_id, start, ids[: at * ID.itemsize], total), (doc_id, start + at, ids[at * ID.itemsize :], total)

    def _close(self, window: list, is_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in window[1]:
            length = len(ids) // ID.itemsize
            self.done.append((doc_id, start, length, ids, total, self.next_id, offset, is_open))
            offset += length
        self.next_id += 1

    def rows(self, end: bool = False) -> Iterator[pa.RecordBatch]:
        if end:
            self.merge()
            for window in self.open:
                self._close(window, is_open=True)
        if self.done:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.done, strict=True), types, strict=True)], names=names)
            self.done = []


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    open_windows: int = 32,
    slack: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Packs every document's token ids, each text ended by ``end_id``, into sequences of ``sequence_tokens``.

    Each task keeps ``open_windows`` unfinished windows. A document goes into the fullest window that holds
    it whole; if none does, the fullest window goes out, filled up with the document's head when over
    ``slack`` tokens are missing. What is open at a task's end is merged, and the one unfinished window
    that a task may leave is merged with those of other tasks, a thousand at a time.

    Returns a row for each piece: doc_id, start (its document's ids before it), length, ids (BINARY:
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (its place there). A null text is
    empty and gives ``end_id`` alone; repeated rows are packed as often as they occur; ids may be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, windows = token_encoder(tokenizer_dir), np.array([end_id], ID).tobytes(), None
        for batch in batches:
            task, doc_ids, texts = (c.to_pylist() for c in batch.columns)
            windows = windows or _Windows(sequence_tokens, open_windows, slack, task[0] << SEQUENCE_BITS)
            for doc_id, text in zip(doc_ids, texts, strict=True):
                tokens = ids(text or "") + end
                windows.place((doc_id, 0, tokens, len(tokens) // ID.itemsize))
                if len(windows.done) >= 2000:
                    yield from windows.rows()
            yield from windows.rows()
        if windows:
            yield from windows.rows(end=True)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = None
        for batch in batches:
            for doc_id, start, _, tokens, total, sequence_id, _, _ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Its own pieces' ids are free again; one of them numbers what is merged here.
                windows = windows or _Windows(sequence_tokens, open_windows, slack, sequence_id)
                windows.open.append([len(tokens) // ID.itemsize, [(doc_id, start, tokens, total)]])
        if windows:
            yield from windows.rows(end=True)

    task = F.spark_partition_id().cast("bigint")
    first = stored(docs.select(task.alias("task"), F.col(id_column).cast("bigint"), text_column).mapInArrow(run, PIECES), "packed")
    rest = first.where("open").withColumn("group", F.shiftright("sequence_id", SEQUENCE_BITS + 10))
    rest = rest.repartition("group").sortWithinPartitions("group", "sequence_id", "offset").drop("group")
    return first.where("not open").unionByName(rest.mapInArrow(merge, PIECES)).drop("open")
