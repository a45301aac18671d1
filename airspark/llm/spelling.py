"""Grouping the spelling variants of a corpus: rare words and the frequent ones that they miss by one letter."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import stored, task_count

#: Words, once A-Z are in lower case.
RUN = re.compile("[a-z\u00C0-\u00FF]+")
#: Blocks hold words with the same length and equally many letters of each of these sets.
LETTER_SETS = ["ea", "ionu", "rst"]
#: Letters of the words that are compared at once, about.
CHUNK_LETTERS = 1 << 16
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: Columns of letter counts: one for each of a-z, the other letters share the rest. Sharing only lowers distances.
COLUMNS = 32
NEAR = "word string, n_near bigint, best struct<n: bigint, word: string>"


def spelling_variants(texts: DataFrame, text_column: str = "text", shortest: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Words of all texts with the more frequent spelling that each is a variant of.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case, that have at least
    ``shortest`` letters and occur ``least_count`` times or more. Two words are near if one inserted, deleted or replaced
    letter turns one into the other.

    Returns a row for each word: word, form (its most frequent near word, the first in code-point order of several, if
    that is at least ``times`` as frequent, else null), root (where following the forms ends; the word itself if it has
    none), n (occurrences), n_near (near words) and form_n (the form's occurrences). Null and empty texts have no
    words; a repeated text counts each time; no texts give no rows. Only ``text_column`` is read.
    """
    words = stored(count_words(texts, text_column).where((F.length("word") >= shortest) & (F.col("n") >= least_count)), "words")
    near = near_words(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), _best("best").alias("best"))
    is_form = F.col("best.n") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n"),
    )
    forms = stored(forms, "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) for every word of all texts; each task adds up its own words before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(RUN.findall((text or "").encode().lower().decode()))
                if len(counts) >= HELD_WORDS:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return texts.select(text_column).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """For words (word, n, each word once): how many are near, and the best of those, in parts to be added up.

    Near words have almost the same letters, so the squared distance of their letter counts is two at most. Words are
    laid out in blocks by length and by how many letters of some sets they have. One edit changes each of
    these by one at most, so a block needs comparing with few others. The distances of two blocks are one
    matrix product; pairs within two are then compared letter by letter. Large blocks are cut into chunks,
    and pairs of chunks are dealt to all tasks, so that no block is one task's work.
    """
    # Each task is a process of its own, so matrix products with several threads would fight over the cores.
    words.sparkSession.sparkContext.environment.setdefault("OMP_NUM_THREADS", "1")
    block = ["length", *(f"set_{i}" for i in range(len(LETTER_SETS)))]
    placed = words.select("word", "n", F.length("word").alias("length")).select(
        "*", *((F.col("length") - F.length(F.translate("word", letters, ""))).alias(name) for letters, name in zip(LETTER_SETS, block[1:], strict=True))
    )
    sizes = placed.groupBy(*block).agg(F.ceil(F.count("n") * F.col("length") / CHUNK_LETTERS).alias("chunks"))
    chunks = placed.join(sizes, block).groupBy(*block, F.pmod(F.xxhash64("word"), "chunks").alias("chunk"))
    chunks = chunks.agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("rows"))
    chunks = stored(chunks.select(*block, "chunk", F.concat_ws("", "rows.word").alias("words"), F.col("rows.n").alias("counts")), "chunks")

    moved = F.inline(F.array(*(F.struct(*(F.lit(step).alias(f"to_{name}") for step, name in zip(move, block, strict=True))) for move in _moves())))
    left = chunks.select("*", moved).select(
        *((F.col(name) + F.col(f"to_{name}")).alias(name) for name in block),
        (F.greatest(*(F.abs(f"to_{name}") for name in block)) == 0).alias("same_block"),
        F.col("length").alias("left_length"),
        *(F.col(name).alias(f"left_{name}") for name in ("chunk", "words", "counts")),
    )
    pairs = left.join(chunks, block).where("not same_block or left_chunk <= chunk")
    pairs = pairs.select("left_length", "left_words", "left_counts", "length", "words", "counts", (F.col("same_block") & (F.col("left_chunk") == F.col("chunk"))).alias("same"))
    return pairs.repartition(task_count(words), F.xxhash64("left_words", "words")).mapInArrow(_compare, NEAR)


def _moves() -> list[tuple[int, ...]]:
    """Changes of a block's numbers that one edit can make, each or its reverse once, and no change."""
    none = (0,) * len(LETTER_SETS)
    units = [none, *(tuple(int(i == k) for k in range(len(LETTER_SETS))) for i in range(len(LETTER_SETS)))]
    replaced = {(0, *(x - y for x, y in zip(a, b, strict=True))) for a, b in product(units, units)}
    return [*sorted(m for m in replaced if m >= (0, *none)), *((1, *u) for u in units)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            left_length, left_words, left_counts, length, words, counts, same = (c[i] for c in batch.columns)
            a, b = _letters(left_words.as_py(), left_length.as_py()), _letters(words.as_py(), length.as_py())
            i_a, i_b = near_pairs(a, b)
            if same.as_py():
                i_a, i_b = i_a[i_a < i_b], i_b[i_a < i_b]
            n_a, n_b = (c.values.to_numpy() for c in (left_counts, counts))
            for own, i_own, other, i_other, n_other in ((a, i_a, b, i_b, n_b), (b, i_b, a, i_a, n_a)):
                if len(i_own):
                    yield _summed(own, i_own, other, i_other, n_other)


def _letters(words: str, length: int) -> np.ndarray:
    """Matrix of character codes with a row for each word; ``words`` are joined and of equal ``length``."""
    return np.frombuffer(words.encode("latin-1"), np.uint8).reshape(-1, length)


def _letter_counts(letters: np.ndarray, exact: type) -> np.ndarray:
    columns = np.where(letters < 128, letters - ord("a"), 26 + letters % (COLUMNS - 26))
    counts = np.zeros((len(letters), COLUMNS), exact)
    for place in columns.T:
        counts[np.arange(len(letters)), place] += 1
    return counts


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that one edit turns into each other; words of ``b`` are as long or one letter longer."""
    exact = np.float32 if b.shape[1] < 2000 else np.float64  # holds squares of letter counts without rounding
    x, y = _letter_counts(a, exact), _letter_counts(b, exact)
    # |x - y|^2 = |x|^2 + |y|^2 - 2xy, as one product.
    x, y = (np.column_stack([m, (m * m).sum(1), np.ones(len(m), exact)]) for m in (x, y))
    y = np.column_stack([-2 * y[:, :-2], y[:, -1], y[:, -2]]).T.copy()
    found, step = [], max(1, (1 << 21) // len(b))
    for start in range(0, len(a), step):
        close = np.flatnonzero((x[start : start + step] @ y).ravel() <= 2)
        for part in np.array_split(close, 1 + len(close) * b.shape[1] // (1 << 23)):
            i, k = part // len(b) + start, part % len(b)
            true = one_edit_apart(a[i], b[k])
            found.append((i[true], k[true]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or one letter more in ``b``, turns each row of ``a`` into that of ``b``."""
    size = a.shape[1]
    if size == b.shape[1]:
        return (a != b).sum(1) == 1
    before = np.logical_and.accumulate(a == b[:, :size], 1).sum(1)
    after = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= size


def _summed(own: np.ndarray, i_own: np.ndarray, other: np.ndarray, i_other: np.ndarray, n_other: np.ndarray) -> pa.RecordBatch:
    """A row for each word of ``own`` with near ones; rows of ``other`` are in code-point order."""
    order = np.lexsort((i_other, -n_other[i_other], i_own))
    word, first, times = np.unique(i_own[order], return_index=True, return_counts=True)
    best = i_other[order][first]
    text = lambda letters: pa.array([row.tobytes().decode("latin-1") for row in letters], pa.string())
    best = pa.StructArray.from_arrays([pa.array(n_other[best], pa.int64()), text(other[best])], names=["n", "word"])
    return pa.RecordBatch.from_arrays([text(own[word]), pa.array(times, pa.int64()), best], names=["word", "n_near", "best"])


def _best(near: str):
    """The most frequent of the structs (n, word), the first word of several."""
    least = F.min(F.struct((-F.col(f"{near}.n")).alias("n"), F.col(f"{near}.word").alias("word")))
    return F.struct((-least["n"]).alias("n"), least["word"].alias("word"))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): the end of the chain that starts at each word of ``links`` (word, root: the next word).

    Each round doubles the steps taken. Frequencies grow along a chain, so it has an end and is short.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        links = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return links
