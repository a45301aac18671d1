"""Credentials in texts: those that show by themselves, and parts that count only together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import unused
from airspark.llm.rules import bind

#: Kinds that count by themselves: pattern, and the least length of its last group, if it has one. A run of
#: which only a part is long enough is a match where the whole run is, so its length stands in the pattern.
SURE = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
    "access": (r"AKIA[A-Z0-9]{12,}", None),
    "hex": (r"[0-9a-f]{32,}", None),
}
#: What is given as a key: a quoted text, or all up to the next space.
VALUE = r"""["']?\x20*[:=]\x20*(?:"[^"\n]+(?=")|'[^'\n]+(?=')|\S*[^\s,;])"""
#: Kinds that are weak alone: an account's name or number, a key or pass phrase, a server.
WEAK = {
    "identifier": (r"(?i:\b(?:user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?|access_?key_?id))[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]+", None),
    "key": (
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
        r"|(?i:password|passwd|secret|token|api_?key|\b(?:pass|pwd|passphrase|private_?key|auth))" + VALUE +
        r"|(?<=://)[^\s/:@\"'<>]*:[^\s/\"'<>]+(?=@)",
        None,
    ),
    "endpoint": (r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/\"'<>]+|(?i:\b(?:host|hostname|endpoint|server))[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9.-]+", None),
}
#: Kinds that hold something secret; the others tell where or for whom it works. A weak part counts with one of the other side near it.
SECRET_KINDS = ("assign", "hex", "key")
#: Characters within which parts belong together.
REACH = 200
#: Elements that are handled one after the other, or characters that are cut from, at a time.
BLOCK, CHUNK = 128, 1024

SPAN = "struct<start:int,order:int,end:int,kind:string>"


def running(values: Column, zero: Column, add) -> Column:
    """For each integer of an array what ``add`` makes of it and all before it, starting from ``zero``.

    Every append copies an array, so blocks are totalled first and then filled in: time grows with the length, not its square.
    """

    def fill(part: Column, start: Column) -> Column:
        state = lambda total, all_: F.struct(total.alias("total"), all_.alias("all"))
        step = lambda done, x: bind(add(done["total"], x), lambda total: state(total, F.array_append(done["all"], total)))
        return F.aggregate(part, state(start, F.expr("cast(array() as array<int>)")), step, lambda done: done["all"])

    def cut(values: Column) -> Column:
        count = F.floor(F.size(values) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), count), lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))

    def join(blocks: Column) -> Column:
        totals = fill(F.transform(blocks, lambda part: F.aggregate(part, zero, add)), zero)
        return bind(totals, lambda t: F.flatten(F.transform(blocks, lambda part, i: fill(part, F.coalesce(F.get(t, i - 1), zero)))))

    return bind(bind(values, cut), join)


def further(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def matches(text: Column, kind: str) -> Column:
    """Array of (start, order, end, kind) of a kind's matches, leftmost first, in characters; end is exclusive."""
    pattern, least = {**SURE, **WEAK}[kind]
    order = [*SURE, *WEAK].index(kind)
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(hits: Column) -> Column:
        # What lies between the matches and the matches themselves make up the text, so lengths give the places.
        ends = running(F.zip_with(gaps, hits, lambda gap, hit: gap + F.coalesce(hit, F.lit(0))), F.lit(0), lambda a, b: a + b)
        found = F.arrays_zip(hits.alias("hit"), ends.alias("end"), (lengths(2) if least else hits).alias("part"))
        return F.filter(F.transform(found, span), F.isnotnull)

    def span(x: Column) -> Column:
        place = F.struct((x["end"] - x["hit"]).alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"))
        return F.when(x["part"] >= (least or 0), place)

    return F.when(F.regexp_like(text, F.lit(pattern)), bind(lengths(0), spans)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def reached(parts: Column, others: Column, reach: int) -> Column:
    """Array of (far, span): each part, with the furthest end of the ``others`` that start before its end plus ``reach``.

    So a part meets one of the others within ``reach`` exactly if ``far`` lies behind its start less ``reach``. One sweep in
    the order of the text finds this for all parts.
    """
    event = lambda at, late, end, span: F.struct(at.alias("at"), F.lit(late).alias("late"), end.alias("end"), span.alias("span"))
    given = F.transform(others, lambda x: event(x["start"], 1, x["end"], F.lit(None).cast(SPAN)))
    asked = F.transform(parts, lambda x: event(x["end"] + reach, 0, F.lit(None).cast("int"), x))

    def sweep(events: Column) -> Column:
        far = running(F.transform(events, lambda e: e["end"]), F.lit(-REACH), further)
        met = F.zip_with(events, far, lambda e, far: F.struct(far.alias("far"), e["span"].alias("span")))
        return F.filter(met, lambda x: x["span"].isNotNull())

    return bind(F.sort_array(F.concat(given, asked)), sweep)


def with_spans(docs: DataFrame, text_column: str, sure: str, weak: str, spans: str) -> DataFrame:
    """Adds columns of the names given: the matches of the kinds in ``SURE``, those in ``WEAK``, and all that count.

    Each part of a credential spans an interval, which ``REACH`` widens. An interval join within the document
    finds the weak parts that have a complement there; those overlapping a sure match add nothing, except keys that go on
    after it.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.withColumns({sure: F.sort_array(F.concat(*(matches(text, k) for k in SURE))), weak: F.concat(*(matches(text, k) for k in WEAK))})

    def adds(x: Column) -> Column:
        span = x["span"]
        return (x["far"] <= span["start"]) | ((span["kind"] == "key") & (x["far"] < span["end"]))

    def linked(parts: Column) -> Column:
        secret = lambda x: x["kind"].isin(*SECRET_KINDS)
        other = lambda x: ~secret(x)
        near = lambda x: x["far"] > x["span"]["start"] - REACH
        meet = lambda mine, theirs: F.filter(reached(F.filter(parts, mine), F.filter(F.concat(sure, weak), theirs), REACH), near)
        return F.transform(F.concat(meet(secret, other), meet(other, secret)), lambda x: x["span"])

    new = F.transform(F.filter(reached(F.col(weak), F.col(sure), 0), adds), lambda x: x["span"])
    return found.withColumn(spans, F.when(F.size(weak) > 0, F.sort_array(F.concat(sure, bind(new, linked)))).otherwise(F.col(sure)))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, sure, spans) for every document: its sure matches, and all secrets with the linked weak parts.

    Both are arrays of (start, order, end, kind) by start, then kind. Null and empty texts have none; repeated
    rows come back as often as they occur; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return with_spans(rows, "text", "sure", "weak", "spans").select("doc_id", "sure", "spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def without_secrets(docs: DataFrame, mask: str = "[SECRET]", text_column: str = "text") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mask``, and ``n_chars``, if there, brought up to date.

    Overlapping secrets become one mask. Other text stays as it is, and no document is left out.
    """
    sure, weak, spans = unused(docs, "sure", "weak", "spans")
    text = F.col(text_column)

    def masked(chunks: Column, ends: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = (start / CHUNK).cast("int")
            return F.substring(F.array_join(F.slice(chunks, first + 1, (end / CHUNK).cast("int") - first + 1), ""), start % CHUNK + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(span["start"] >= before, F.concat(cut(before, span["start"]), F.lit(mask)))

        return F.array_join(F.concat(F.transform(spans, piece), F.array(cut(F.element_at(ends, -1), F.length(text)))), "")

    # Reading on from the start of a long text for each secret would take too long, so it is cut from chunks.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    ends = running(F.transform(spans, lambda span: span["end"]), F.lit(0), further)
    masked_text = bind(F.struct(chunks.alias("chunks"), ends.alias("ends")), lambda x: masked(x["chunks"], x["ends"]))
    found = with_spans(docs, text_column, sure, weak, spans)
    cleaned = found.withColumn(text_column, F.when(F.size(spans) > 0, masked_text).otherwise(text)).select(docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length(text_column).cast(docs.schema["n_chars"].dataType))
    return cleaned
