"""SimHash fingerprints of documents, and groups of near-duplicates among them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import stored, task_count, unused
from airspark.llm.graph import components

SEED = 42
BITS = 64


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 values; 0 without a word.

    Shingles are runs of ``shingle_words`` words (split at ASCII white space, A-Z lower-cased), with
    repeats; a shorter text is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text_hash, fingerprint), all BIGINT, a row for each document; null and empty texts have fingerprint 0.

    ``text_hash`` tells documents apart that share an id or have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t, shingle_words) for t in batch.column(2).to_pylist()), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], names=["id", "text_hash", "fingerprint"])

    text = F.col(text_column)
    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary")).mapInArrow(
        run, "id bigint, text_hash bigint, fingerprint bigint"
    )


def anchors(fingerprint: Column, max_distance: int) -> Column:
    """Array of (part, anchor) at which a fingerprint meets all others within ``max_distance`` bits.

    The 64 bits are cut into so many parts that two such fingerprints differ by one bit at most in
    one of them. In each part the anchors are the words of a Hamming code, which cover every value
    within one bit. A fingerprint goes to all anchors within that radius plus the one differing bit: the
    nearest anchor of either of two such fingerprints is then an anchor of both.
    """
    parts = (max_distance + 2) // 2
    checks = (BITS // parts + 1).bit_length() - 1
    length = (1 << checks) - 1
    found = []
    for part in range(parts):
        value = F.shiftrightunsigned(fingerprint, part * (BITS // parts)).bitwiseAND(F.lit((1 << length) - 1))
        # The syndrome: positions 1..length of the set bits, combined by exclusive or.
        syndrome = F.lit(0)
        for k in range(checks):
            covered = sum(1 << (p - 1) for p in range(1, length + 1) if p >> k & 1)
            syndrome += (F.bit_count(value.bitwiseAND(F.lit(covered))) % 2) * (1 << k)
        found.append(F.struct(F.lit(part).alias("part"), value.alias("value"), syndrome.cast("int").alias("syndrome")))
    return F.flatten(F.transform(F.array(*found), lambda piece: _code_words(piece, length)))


def _code_words(piece: Column, length: int) -> Column:
    """The code words within two bits of a value: positions i and i xor syndrome flipped, where position 0 is no bit."""

    def flip(position: Column) -> Column:
        return F.call_function("shiftrightunsigned", F.call_function("shiftleft", F.lit(1).cast("bigint"), position), F.lit(1))

    syndrome = piece["syndrome"]
    first = F.filter(F.sequence(F.lit(0), F.lit(length)), lambda i: (i < i.bitwiseXOR(syndrome)) | ((i == 0) & (syndrome == 0)))
    return F.transform(
        first,
        lambda i: F.struct(
            piece["part"].alias("part"),
            piece["value"].bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(syndrome))).alias("anchor"),
        ),
    )


def _links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join all of ``prints`` that chains of near pairs join, one fewer than they are."""
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                links += [(one, other) for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) among the distinct values of ``prints.fingerprint`` that join all within ``max_distance`` bits.

    Each anchor's fingerprints are compared with each other inside one task, and only links that join
    something new come out: a large group of copies gives as many links as it has members, not as
    many as it has pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            cols = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns, strict=True)]
            last = np.flatnonzero((cols[0] != cols[0][-1]) | (cols[1] != cols[1][-1]))
            end = last[-1] + 1 if len(last) else 0
            held = [c[end:] for c in cols]
            yield from compare([c[:end] for c in cols])
        yield from compare(held)

    def compare(cols: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        part, anchor, prints = cols
        starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (anchor[1:] != anchor[:-1])]) if len(part) else np.empty(0, int)
        ends = np.r_[starts[1:], len(part)]
        links = [x for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True) for x in _links(prints[s:e].view(np.uint64), max_distance)]
        if links:
            pairs = np.array(links, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

    spread = prints.select("fingerprint").distinct().select(F.explode(anchors(F.col("fingerprint"), max_distance)).alias("at"), "fingerprint")
    return (
        spread.select(F.col("at.part").cast("bigint").alias("part"), "at.anchor", "fingerprint")
        .repartition(task_count(prints), "part", "anchor")
        .sortWithinPartitions("part", "anchor", "fingerprint")
        .mapInArrow(run, "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, text_hash, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and so are those that
    a chain of links joins; ``component_id`` is the smallest id reachable, null if all of them are null.
    Texts without a word share fingerprint 0 and are linked like any other. Only distinct fingerprints are
    compared, so exact copies cost nothing. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    roots = components(near_links(prints, max_distance))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")).join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    least = least.withColumn("root", F.coalesce("root", "fingerprint"))
    reached = least.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = least.select("fingerprint", "root").join(reached, "root").drop("root")
    return prints.join(groups, "fingerprint").select("id", "text_hash", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest id (then text hash).

    Rows that repeat both the id and the text count as one.
    """
    found = near_duplicates(docs, shingle_words, max_distance, id_column, text_column)
    # Where no member has an id, component_id is null and each fingerprint keeps one.
    keep = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(
        F.min(F.struct(F.col("id").isNull().alias("without"), "id", "text_hash")).alias("keep")
    )
    hashed, kept_id, kept_hash = unused(docs, "hash", "kept_id", "kept_hash")
    keep = keep.select(F.col("keep.id").alias(kept_id), F.col("keep.text_hash").alias(kept_hash))
    match = F.col(id_column).eqNullSafe(F.col(kept_id)) & (F.col(hashed) == F.col(kept_hash))
    return (
        docs.withColumn(hashed, F.xxhash64(text_column)).join(keep, match, "left_semi").dropDuplicates([id_column, hashed]).drop(hashed)
    )
