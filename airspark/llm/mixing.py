"""Mixing sources of documents to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspark.llm.common import SPACE, stored, unused, word_count

#: Words in a block, the unit that sources are given.
BLOCK_WORDS = 16
#: Documents in a shard, on average.
SHARD_DOCUMENTS = 20_000


def source_targets(totals: DataFrame, weights: list[float], most: float) -> DataFrame:
    """Adds ``target`` to a row for each source with its ``source_size``.

    Sources in order of their names, the one without a name last, take ``weights`` in turn and share the total
    size by them. No target exceeds ``most`` times its source's size; what is over goes to the others by weight.
    One row a source is small whatever the documents are, so it is ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double")
    weighted = totals.withColumn("weight", F.when(F.col("source_size") > 0, weight).otherwise(0.0)).withColumn("most", most * F.col("source_size"))
    # Sources reach their limit in order of limit by weight. ``level`` is size by weight if all up to here are at theirs.
    order = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).asc_nulls_last(), F.col("source").isNull(), "source")
    earlier, later, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    leveled = weighted.withColumn("level", F.when(F.col("weight") > 0, level))
    # Where the next source is below its limit, the level holds for all from there on; the first such level is the greatest.
    held = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return leveled.select("source", "source_size", F.least("most", F.coalesce(held * F.col("weight"), "most")).alias("target"))


def apportion(parties: DataFrame, group: str, party: str, weight: str, seats: str, quota: str) -> DataFrame:
    """Adds ``quota``: how many of its group's ``seats`` each party gets by the Sainte-Laguë method.

    Seats go to the highest quotients of weight by 1, 3, 5 and so on, ties to the first party. A divisor that
    is slightly too large gives each party all its seats but a few; only those left are dealt
    by quotient, so the work grows with the number of parties and not with that of seats.
    """
    whole = Window.partitionBy(group)
    total, count = F.sum(weight).over(whole), F.count(F.lit(1)).over(whole)
    share = F.when(total > 0, F.col(weight) / total).otherwise(0.0)
    sure = F.floor(share * F.greatest(F.lit(0.0), F.col(seats) - count / 2) + 0.5 - 1e-9)
    based = parties.withColumns({"sure": sure, "tries": F.ceil(share * count) + 1})
    # In steps of their own: sums over the group have to come before its rows are multiplied.
    dealt = based.withColumn("left", F.col(seats) - F.sum("sure").over(whole)).withColumn("seat", F.explode(F.expr("sequence(1L, tries)")))
    quotient = F.col(weight) / (2 * (F.col("sure") + F.col("seat")) - 1)
    place = F.row_number().over(whole.orderBy(quotient.desc(), party, "seat"))
    won = dealt.withColumn("won", (F.col(weight) > 0) & (place <= F.col("left")))
    return won.groupBy(*parties.columns, "sure").agg(F.count_if("won").alias("won")).withColumn(quota, F.col("sure") + F.col("won")).drop("sure", "won")


def mix(
    docs: DataFrame,
    weights: list[float],
    most: float = 3.0,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words of each document a mix takes: (id, source, size, source_size, target, taken).

    Documents are dealt into shards by a hash. Each shard's blocks of ``BLOCK_WORDS`` words are apportioned to
    sources by their targets (see ``source_targets``). A source takes its quota from the shard's documents in
    an order drawn by ``seed``: from the start again after the last, so a document can count several times,
    ``most`` times its size at most, and the last one in part. Equal rows and reruns give equal results.

    A null text has size 0 and gives nothing; null sources form one source; ids may be null or repeat.
    """
    size = word_count(F.col(text_column))
    sized = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(source_column).cast("string").alias("source"), size.alias("size"))
    shards = max(1, round(docs.count() / SHARD_DOCUMENTS))
    sized = stored(sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(shards))), "sizes")
    cells = sized.groupBy("shard", "source").agg(F.sum("size").alias("cell_size"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, most)
    cells = cells.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    share = F.when(F.col("source_size") > 0, F.col("target") * F.col("cell_size") / F.col("source_size")).otherwise(0.0)
    cells = cells.withColumn("share", share)
    cells = cells.withColumn("blocks", F.round(F.sum("share").over(Window.partitionBy("shard")) / BLOCK_WORDS))
    quotas = apportion(cells, "shard", "source", "share", "blocks", "quota").select(
        F.col("shard").alias("in_shard"),
        F.col("source").alias("of"),
        "source_size",
        "target",
        "cell_size",
        F.least(F.col("quota") * BLOCK_WORDS, F.floor(most * F.col("cell_size"))).cast("bigint").alias("words"),
    )
    found = sized.join(quotas, (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("of")))
    drawn = Window.partitionBy("shard", "source").orderBy(F.xxhash64(F.lit(seed + 1), "id", "size"), "id", "size")
    before = F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rest = F.expr("words % cell_size") - before
    taken = F.expr("words div cell_size") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return found.select("id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).cast("bigint").alias("taken"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of so many words, with its white space."""
    return F.array_join(F.slice(F.split(text, f"(?<!{SPACE})(?={SPACE})"), 1, words.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 7) -> DataFrame:
    """The mix itself: ``docs`` (doc_id, text, source and others), each as often as it is taken, the last time in part.

    Documents that the mix takes nothing of are left out. Rows with equal ids and sizes share what they take.
    """
    taken = mix(docs, weights, most, seed)
    kept_id, kept_size, size, times, copy = unused(docs, "kept_id", "kept_size", "size", "taken", "copy")
    taken = taken.where("taken > 0").groupBy("id", "size").agg(F.max("taken").alias(times))
    taken = taken.withColumnsRenamed({"id": kept_id, "size": kept_size})
    sized = docs.withColumn(size, word_count(F.col("text")))
    chosen = sized.join(taken, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(size) == F.col(kept_size)))
    copies = chosen.withColumn(copy, F.explode(F.sequence(F.lit(1), F.ceil(F.col(times) / F.col(size)).cast("int"))))
    left = F.col(times) - (F.col(copy) - 1) * F.col(size)
    text = F.when(left >= F.col(size), F.col("text")).otherwise(first_words(F.col("text"), left))
    length = {"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return copies.withColumns({"text": text, **length}).select(docs.columns)
