"""Quality rules for texts: lines are cleaned first, then documents that lose too much are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import WORD

SYMBOLS = "#*$%&|<>"
#: How notices, licences and calls to act begin or end. A line of at most ``NOTICE_CHARS`` characters with one of them is boilerplate.
NOTICES = (
    r"(?i)^\W*(?:all rights reserved|©|copyright\W{0,3}(?:©|\(c\)|(?:19|20)\d\d))|all rights reserved\W*$"
    r"|^\W*(?:\w+\W+){0,4}(?:licensed|released) under\b.*(?:licen[cs]e|\bCC\b|public domain|terms)"
    r"|^\W*(?:read more|click here|sign up|log ?in|subscribe)\b|\b(?:read more|click here)\W*$"
    r"|^\W*(?:privacy policy|terms of (?:use|service)|cookie (?:policy|settings))\W*$|lorem ipsum|enable javascript"
)
#: What texts may be about as well as notices, so it marks a notice only in a line that also asks something of a visitor.
TOPICS = r"(?i)\bcookies?\b|privacy policy|terms of (?:use|service)|newsletter"
REQUESTS = (
    r"(?i)\b(?:accept|agree|consent|by (?:using|continuing)|(?:we|site|page) uses? cookies|(?:this|our) (?:web)?site|subscribe|sign up"
    r"|your (?:browser|device|experience|inbox|e-?mail|preferences|settings))\b"
)
NOTICE_CHARS = 160
#: Longest line of a text that is wrapped by line feeds.
WRAP_CHARS = 100
#: Lines from which on a run of short ones may be a menu, whatever their length.
MENU_LINES = 5
MIN_WORDS = 50
WINDOW = 3


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words which the text has twice or more.

    Windows are told apart by 64-bit hashes. Sorting them brings equal ones together, so a long text takes
    little more than its share of time.
    """

    def count(words: Column) -> Column:
        last = F.size(words) - WINDOW
        window = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
        return F.when(last < 1, 0).otherwise(bind(window, covered))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda all_: F.filter(
            F.transform(
                all_, lambda x, k: F.when((x["h"] == F.get(all_, k - 1)["h"]) | (x["h"] == F.get(all_, k + 1)["h"]), x["i"])
            ),
            F.isnotnull,
        )
        start = F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).alias("n"))
        step = lambda done, i: F.struct(i.alias("at"), (done["n"] + F.least(F.lit(WINDOW), i - done["at"])).alias("n"))
        repeats = F.aggregate(F.sort_array(bind(ordered, twice)), start, step, lambda done: done["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    return bind(words, count)


def passing_lines(lines: Column) -> Column:
    """The lines that read like text, of all lines of a document in their order, empty ones included.

    Fails for boilerplate, for rows of menu entries or table cells and other lines with a symbol or exclamation mark
    every few words, and for short lines of several words that no punctuation ends, unless their text goes on
    in the next line. In longer runs of such lines the shortest count too, as menus have them.
    """

    def noise(line: Column) -> Column:
        length = F.length(line)
        marks = F.regexp_count(line, F.lit(r"[#*$%&|<>!?]"))
        asks = F.regexp_like(line, F.lit(TOPICS)) & F.regexp_like(line, F.lit(REQUESTS))
        boilerplate = (length <= NOTICE_CHARS) & (F.regexp_like(line, F.lit(NOTICES)) | asks)
        return boilerplate | ((marks > 3) & (marks * 25 > length))

    def unended(line: Column, run: Column) -> Column:
        entry = (F.length(line) >= 20) & F.contains(line, F.lit(" "))
        return (F.length(line) <= 80) & (entry | (run >= MENU_LINES)) & open_end(line)

    def blocks(lines: Column) -> Column:
        """Runs of lines that may be one wrapped text; every other line is a block of its own."""
        joins = lambda line: (F.length(line) <= WRAP_CHARS) & F.regexp_like(line, F.lit(WORD))
        starts = lambda wraps: F.filter(
            F.transform(wraps, lambda wrap, i: F.when((i == 0) | ~wrap | ~F.get(wraps, i - 1), i)), F.isnotnull
        )
        cut = lambda starts: F.transform(
            starts, lambda at, k: F.slice(lines, at + 1, F.coalesce(F.get(starts, k + 1), F.size(lines)) - at)
        )
        return bind(bind(F.transform(lines, joins), starts), cut)

    def keep(block: Column) -> Column:
        entry = lambda line: unended(line, F.size(block))
        return F.when(F.exists(block, entry) & ~reads_on(block), F.filter(block, lambda line: ~entry(line))).otherwise(block)

    # An empty line takes the place of noise, so that a menu does not read on into a notice.
    quiet = F.transform(lines, lambda line: F.when(noise(line), "").otherwise(line))
    return F.filter(F.flatten(F.transform(bind(quiet, blocks), keep)), lambda line: F.regexp_like(line, F.lit(WORD)))


def open_end(line: Column) -> Column:
    """Whether a line ends in a letter or digit."""
    return F.regexp_like(F.right(F.rtrim(line), F.lit(1)), F.lit(r"[\p{L}\p{N}]"))


def reads_on(block: Column) -> Column:
    """Whether consecutive short lines are one text, as in wrapped prose and verse, and not a list of entries.

    In wrapped prose most lines without an end mark go on in lower case. Scripts without case show it by even lines, and
    verse by punctuation at every few lines' ends; either must lead to an end mark.
    """
    longest = F.array_max(F.transform(block, F.length))
    open_ = F.size(F.filter(block, open_end))
    going_on = F.size(
        F.filter(block, lambda line, i: open_end(line) & F.regexp_like(F.coalesce(F.get(block, i + 1), F.lit("")), F.lit(r"^\s*[\p{Ps}\p{Pi}\"']?\p{Ll}")))
    )
    even = (longest >= 50) & ~F.exists(block, lambda line: open_end(line) & (3 * F.length(line) < 2 * longest))
    ended = ~open_end(F.element_at(block, -1))
    return ((longest >= 40) & (2 * going_on >= open_)) | (ended & (even | (5 * (F.size(block) - open_) >= F.size(block))))


def judge_documents(
    docs: DataFrame, least_kept: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Counts and verdict for every document, and its text without the lines that fail.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (BIGINT), base_failed,
    kept, kept_share (of the lines' characters) and clean_text. A document is kept if it passes the base
    rules and its passing lines hold ``least_kept`` of it. Words are runs without ASCII white space. Null and empty texts
    have no words and fail; repeated rows come back as often as they occur.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"))
    has_word = lambda line: F.regexp_like(line, F.lit(WORD))
    lines = F.filter(F.split("text", "\n"), has_word)
    split = rows.withColumns({"lines": lines, "words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0))})
    counted = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.array_join("lines", "")).alias("chars"),
        F.array_join(passing_lines(F.split("text", "\n")), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share = F.when(F.col("chars") > 0, F.least(F.lit(1.0), F.length("clean_text") / F.col("chars"))).otherwise(0.0)
    judged = counted.withColumns({"base_failed": failed, "kept_share": share})
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(F.col(c).cast("bigint").alias(c) for c in numbers),
        "base_failed",
        (~F.col("base_failed") & (F.col("kept_share") >= least_kept)).alias("kept"),
        "kept_share",
        "clean_text",
    )
