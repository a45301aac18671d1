"""Merkle-tree fingerprints of documents: equal roots for equal texts, differing branches where texts differ."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import ordered_slices

#: A leaf ends at a line's end, after a word that ends in one of these letters, or after 64 bytes.
_LEAF = re.compile(rb"[^\n]{0,63}?(?:[dnrs][.,]? |\n)|[^\n]{1,64}")
#: Hexadecimal digits of a leaf's short hash, which serves likeness only, of a paragraph's node and of the root.
WIDTH = 6
NODE = 32
ROOT = 64


def fingerprint(text: str | None) -> str:
    """The tree as text: root, ``:``, then sections split by ``;``, paragraphs by ``,``, and each one's node and leaves.

    Paragraphs are lines; a section ends after an empty line or where a paragraph's content says so, so an edit
    moves no later boundary. A paragraph's node hashes its whole content; sections and the root hash the nodes below.
    A null text counts as empty.
    """
    data = (text or "").encode()
    leaves = _LEAF.findall(data)
    hashes = np.fromiter(map(crc32, leaves), ">u4", len(leaves))
    digits = hashes.view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()
    sections, paragraphs, at, begin, end = [], [], 0, 0, 0
    root, section = hashlib.sha256(), hashlib.sha256()
    for n, leaf in enumerate(leaves, 1):
        end += len(leaf)
        if leaf[-1] == 10 or n == len(leaves):
            node = hashlib.sha256(data[begin:end])
            section.update(node.digest())
            paragraphs.append(node.hexdigest()[:NODE] + digits[at * WIDTH : n * WIDTH])
            at, begin = n, end
            if leaf == b"\n" or hashes[n - 1] % 8 == 0 or n == len(leaves):
                sections.append(",".join(paragraphs))
                root.update(section.digest())
                paragraphs, section = [], hashlib.sha256()
    return f"{root.hexdigest()}:{';'.join(sections)}"


def likeness(one: str, other: str) -> float:
    """Share of leaves and roots that two fingerprints have in common, 0 to 1; 1 for equal roots only."""
    if one[:ROOT] == other[:ROOT]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    return 2 * len(a & b) / (len(a) + len(b) + 2)


def _leaves(print_: str) -> set[int]:
    digits = bytes.fromhex("".join([p[NODE:] for p in print_[ROOT + 1 :].replace(";", ",").split(",")]))
    bytes_ = np.frombuffer(digits, np.uint8).reshape(-1, WIDTH // 2).astype(np.int64)
    return set((bytes_ << np.arange(8 * (WIDTH // 2) - 8, -1, -8)).sum(axis=1).tolist())


def changed_paragraphs(old: str, new: str) -> list[int]:
    """Numbers, from 0, of the paragraphs in ``new`` that ``old`` lacks; sections found in both are skipped whole."""
    sections = set(old[ROOT + 1 :].split(";"))
    known = {p for s in sections for p in s.split(",")}
    changed, at = [], 0
    for section in new[ROOT + 1 :].split(";"):
        paragraphs = section.split(",")
        if section not in sections:
            changed += [at + i for i, p in enumerate(paragraphs) if p not in known]
        at += len(paragraphs)
    return changed


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``, or all it has."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def edit_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they and the next document's are.

    The next document is that with the next smaller id; after the last comes the first. Rows with equal
    ids follow each other by text, rows without an id come last. Null texts count as empty. The text of a
    single document follows itself. An empty table gives an empty result.
    """
    order, text = "order", F.coalesce(F.col(text_column), F.lit("")).alias("text")
    # Descending ids: the complement falls as the id rises. The greatest value stands for no id.
    place = F.coalesce(F.bitwise_not(F.col(id_column).cast("bigint")), F.lit((1 << 63) - 1)).alias(order)
    rows = docs.select(place, F.col(id_column).cast("bigint").alias("doc_id"), text)
    sliced = ordered_slices(rows, docs.select(place), ["text"])
    first = rows.orderBy(order, "text").select("text").limit(1).collect()
    first_text = first[0]["text"] if first else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, out = None, []
        for batch in batches:
            for own, _, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                row = (own, doc_id, text, fingerprint(text))
                if held and held[0]:
                    out.append(_report(*held[1:], *row[2:]))
                held = row
                if len(out) >= 1000:
                    yield _batch(out)
                    out = []
        if held and held[0]:
            out.append(_report(*held[1:], first_text, fingerprint(first_text)))
        if out:
            yield _batch(out)

    return sliced.mapInArrow(run, SCHEMA)


def _report(doc_id: int | None, text: str, print_: str, following: str, next_print: str) -> tuple:
    edited = edited_text(text, following)
    edited_print = fingerprint(edited)
    sha = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), sha, print_, edited_print, likeness(print_, edited_print), likeness(print_, next_print)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
