"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled with a block of words from one
source.  Slots are dealt by van der Corput points mapped through the cumulated
weights, so every stretch of the mix, long or short, has the sources in nearly
their target shares.  Each source's documents are shuffled and laid end to end
in blocks of equal size, which its slots take in turn, over again where a
target exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.frames import stored
from clipframe.llm.running import hashed, running_total
from clipframe.operators.ordering import global_row_number, global_running_sum

BLOCK = 1024
WEIGHTS = (1, 2, 3)
MOST = 3


def word_count(text: Column | str) -> Column:
    """Number of runs of bytes other than white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``: how many words of each
    source to take, all of them together as many as there are.

    Sources in the order of their code points, null last, have ``weights`` in
    turn.  No target exceeds ``most`` times its source; what is over goes to
    the others by weight.
    """
    numbered = global_row_number(sizes, [F.col("source").asc_nulls_last()], "place")
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    weighed = stored(numbered.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)), "sources")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    limit, level, full = F.col("source_size") * float(most), 0.0, None
    while True:  # each pass fixes the sources that the level of the last one overfills
        over = limit <= F.lit(level) * F.col("weight")
        sums = weighed.agg(F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight"))), F.count(F.when(over, 1))).first()
        if sums[2] == full or not sums[1]:
            break
        full, level = sums[2], (total - (sums[0] or 0.0)) / sums[1]
    return weighed.withColumn("target", F.least(limit, F.lit(level) * F.col("weight"))).drop("weight")


def schedule_slots(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """The slots of the mix: ``slot`` (they are taken in its order), the
    ``place`` of the source, which of the source's blocks to take, and how many
    of the block's ``words``.

    Every source owns as many of the numbers 0, 1, 2, ... as it needs slots,
    side by side; a number's bits in reverse are its slot.
    """
    blocks = F.ceil(F.col("source_size") / block)
    words = F.round("target").cast("long")
    passes = F.floor(words / F.greatest("source_size", F.lit(1)))
    rest = words - passes * F.col("source_size")
    needs = stored(sources.select("place", "source_size", blocks.alias("blocks"), passes.alias("passes"), rest.alias("rest"),
                                  (passes * blocks + F.ceil(rest / block)).alias("slots")).where("slots > 0"), "needs")
    total = needs.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (total - 1).bit_length()) if total else 1
    owned = global_running_sum(needs, [F.col("place")], "slots", "first")
    # In two steps, so that a large source's slots are made in many tasks.
    runs = owned.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / 4096)))).repartition("place", "run")
    numbers = runs.withColumn("number", F.explode(F.sequence(
        F.col("run") * 4096, F.least(F.col("run") * 4096 + 4095, F.col("slots") - 1)))).withColumn("number", F.col("number") + F.col("first"))
    slot = F.conv(F.reverse(F.lpad(F.bin("number"), bits, "0")), 2, 10).cast("long")
    slots = stored(numbers.select("place", "source_size", "blocks", "passes", "rest", slot.alias("slot")), "slots")
    ranked = running_total(slots, ["place"], F.col("slot") / float(1 << bits), [F.col("slot")], F.lit(1), "rank", total)
    start = F.col("rank") % F.col("blocks") * block
    end = F.when(F.floor(F.col("rank") / F.col("blocks")) < F.col("passes"), F.col("source_size")).otherwise(F.col("rest"))
    return ranked.select("slot", "place", (F.col("rank") % F.col("blocks")).alias("block"), F.least(F.lit(block), end - start).alias("words"))


def document_blocks(sized: DataFrame, rows: int, block: int = BLOCK) -> DataFrame:
    """Lay the documents of ``sized(place, doc_id, size)``, a stored table, end
    to end within their source, in an order set by their ids, and cut them at
    the blocks: ``number`` tells a source's rows apart, and ``at`` and
    ``length`` say where in the block the piece is (null for an empty text)."""
    order = [F.col("doc_id"), F.col("size")]
    laid = running_total(sized, ["place"], hashed("doc_id", "size"), order, F.col("size"), "start", rows)
    # Rows without words share a start, so they are numbered by their task.
    laid = laid.withColumn("number", F.when(F.col("size") == 0, F.monotonically_increasing_id()).otherwise(-1))
    end = F.col("start") + F.col("size")
    cut = laid.withColumn("block", F.explode_outer(F.when(
        F.col("size") > 0, F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block)))))
    at = F.greatest(F.col("start") - F.col("block") * block, F.lit(0))
    return cut.select("place", "doc_id", "size", "start", "number", "block", at.alias("at"),
                      (F.least(end - F.col("block") * block, F.lit(block)) - at).alias("length"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, block: int = BLOCK,
                  text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, source, text)``.  Returns the sources with their
    ``target``, and the mix: one row for each piece of a document in a slot,
    with ``slot``, its place ``at`` and ``length`` there, and the document
    (``place`` of its source, ``doc_id``, ``size``, ``start`` and ``number``).
    Documents that the mix leaves out, or without words, have a row without
    slot.  Reruns give the same mix; repeated rows count each.
    """
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(text).alias("size")), "sizes")
    sources = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), weights, most), "targets")
    placed = stored(sized.join(sources.select(F.col("source").alias("of"), "place"), F.col("source").eqNullSafe(F.col("of")))
                    .select("place", "doc_id", "size"), "placed")
    rows = sources.agg(F.sum("rows")).first()[0] or 0
    slots = schedule_slots(sources, block)
    pieces = document_blocks(placed, rows, block)
    mix = pieces.join(slots, ["place", "block"], "left").withColumn(
        "length", F.when(F.col("words") > F.col("at"), F.least(F.col("length"), F.col("words") - F.col("at"))).otherwise(0))
    return sources, mix.drop("words", "block")


def words_taken(sources: DataFrame, mix: DataFrame) -> DataFrame:
    """How much of each document the mix takes, repeats counted."""
    taken = mix.groupBy("place", "doc_id", "size", "start", "number").agg(F.coalesce(F.sum("length"), F.lit(0)).alias("taken"))
    return taken.join(sources, "place").select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them: whole, once, or up
    to ``most`` times.  The one document of a source that the end of its share
    cuts is rounded; texts without words stay once.  Rows that share a doc_id
    and source are taken equally often."""
    taken = words_taken(*mix_documents(docs, weights, most, text=text)).groupBy("doc_id", "source").agg(
        F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    taken = stored(taken.select(F.col("doc_id").alias("id"), F.col("source").alias("of"), times.alias("times")).where("times > 0"), "taken")
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))  # whatever its columns are called
    return (rows.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("times")))).select("row.*"))
