"""Mixes sources to target weights by a low-discrepancy schedule.

Targets come from weights by raising all sources together until each has its
weight's share or ``MOST_REPEATS`` times its size. The schedule then says where
in the mix each source has its turns. Every turn is a slot of as many words as a
document has on average, and a source has as many slots as its target needs, so
even the smallest has one. The slots of all sources, laid side by side, are
visited in steps of the golden ratio: any stretch of the mix is then close to
the weights, and a source's documents are spread over all of it.

A source's documents are shuffled by hash and laid end to end, and its slots
take words from the start, and from the start again after the last document.
The last slot is cut to size, so a source gives its target to the word.

Running totals over a source's documents or slots are made of totals of ranges
and totals within them, so no source is ever in one task. Documents without
words take no words. A null source is a source. Rows that are equal in all that
is used here are interchangeable, so reruns return the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.workspace import written

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Documents in a hash range, on average, and places in a range of the schedule.
RANGE_ROWS = 20_000
#: Slots in the schedule, about; with more documents than that a slot holds several.
MOST_SLOTS = 1 << 30


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``number`` (in the order of sources), ``weight`` and ``target`` to one row for each source.

    Sources by how soon they reach their limit: those before some point stop at it, and the rest share what
    remains by weight. The windows hold one row for each source, not for its documents.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("number", F.row_number().over(ordered) - 1)
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * MOST_REPEATS)
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    shared = ranked.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("limit"))
    common = F.min(F.when(F.col("free"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "number", "level"))).over(everything)["level"]
    return shared.withColumn("target", F.least(F.col("limit").cast("double"), common * F.col("weight"))).drop("limit", "level", "free")


def running_total(rows: DataFrame, part: Column, order: list[str], size: str) -> DataFrame:
    """Adds ``end``, the running total of ``size`` within each source ``number``; ``part`` rises with the order."""
    rows = rows.withColumn("part", part)
    parts = rows.groupBy("number", "part").agg(F.sum(size).alias("held"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("number", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("inside", F.sum(size).over(within)).join(parts, ["number", "part"]).withColumn("end", F.col("before") + F.col("inside"))


def golden_steps(slots: int) -> tuple[int, int]:
    """A Fibonacci number of places that hold so many slots, and the one before it.

    Steps of that size visit every place once, and their ratio to all places is the golden ratio.
    """
    step, places = 1, 1
    while places < slots:
        step, places = places, step + places
    return places, step


def schedule(targets: DataFrame) -> DataFrame:
    """``place`` in the mix of every slot, by the source's ``number`` and the ``slot``'s own within the source, from 0."""
    places, step = golden_steps(targets.agg(F.sum("slots")).first()[0] or 1)
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each source
    beside = targets.select("number", "slots", F.coalesce(F.sum("slots").over(earlier), F.lit(0)).alias("first"))
    # Listed in two steps, so that no array grows with a source.
    runs = beside.select("*", F.explode(F.expr(f"sequence(0L, (slots - 1) DIV {RANGE_ROWS})")).alias("run")).repartition("number", "run")
    own = F.explode(F.expr(f"sequence(run * {RANGE_ROWS}, least(slots, (run + 1) * {RANGE_ROWS}) - 1)"))
    placed = runs.select("number", "first", own.alias("own")).select("number", ((F.col("first") + F.col("own")) * step % places).alias("place"), F.lit(1).alias("one"))
    in_turn = running_total(placed, F.floor(F.col("place") / RANGE_ROWS), ["place"], "one")
    return in_turn.select("number", (F.col("end") - 1).alias("slot"), "place")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """What the mix takes of every document, and where.

    ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target``, ``taken`` (words the mix takes, repeats counted)
    and ``places`` (where in the mix the document begins, each time that it is taken).
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")), "sizes")
    totals = written(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), "totals")
    documents, all_words = totals.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    block = max(1, -(-all_words // max(1, min(documents, MOST_SLOTS))))
    targets = source_targets(totals, weights).withColumn("words", F.round("target").cast("long"))
    targets = written(targets.withColumn("slots", F.greatest(F.lit(1), F.ceil(F.col("words") / block))), "targets")

    named = sized.withColumn("named", F.struct("source")).join(
        targets.select(F.struct("source").alias("named"), "number", "source_size", "target", "words"), "named")
    named = named.withColumn("place_hash", F.xxhash64("doc_id", "text_hash", F.lit(0)))
    ranges = -(-documents // RANGE_ROWS) or 1
    part = F.floor((F.col("place_hash") / 2.0**64 + 0.5) * ranges)
    laid = running_total(named, part, ["place_hash", "doc_id", "size"], "size")
    laid = written(laid.select("doc_id", "text_hash", "number", "size", "source_size", "target", "words", "end"), "laid")

    filled = laid.where("size > 0 AND end - size < words").select(
        "number", "end", "size", "words", F.explode(F.expr("sequence(end - size, words - 1, source_size)")).alias("begin"))
    filled = filled.withColumn("stop", F.expr("least(begin + size, words)"))
    pieces = filled.select("*", F.explode(F.expr(f"sequence(begin DIV {block}, (stop - 1) DIV {block})")).alias("slot"))
    inside = F.expr(f"least(stop, (slot + 1) * {block}) - greatest(begin, slot * {block})")
    begins = F.when(F.expr(f"slot = begin DIV {block}"), F.col("place"))
    taken = pieces.join(schedule(targets), ["number", "slot"]).groupBy("number", "end").agg(
        F.sum(inside).alias("taken"), F.array_sort(F.collect_list(begins)).alias("places"))

    # A document without words ends where the one before it does.
    mixed = laid.withColumn("has_words", F.col("size") > 0).join(taken.withColumn("has_words", F.lit(True)), ["number", "end", "has_words"], "left")
    return mixed.select(
        "doc_id", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"))


def repeat_to_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, place: str | None = None) -> DataFrame:
    """The mix as whole documents, with all their columns, in the order of the schedule.

    Each comes as often as it is taken, to the nearest whole number. A document without words comes once, at the start.
    Rows equal in ``doc_id`` and text are repeated alike. ``place`` names a column to add, by which the rows are in
    order, for writers that sort again.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    places = F.when(F.col("size") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.slice("places", 1, times))
    counts = mix(docs, weights).select(F.struct("doc_id", "text_hash").alias("mixed_row"), places.alias("places"))
    counts = counts.groupBy("mixed_row").agg(F.max(F.struct(F.size("places").alias("times"), "places"))["places"].alias("places"))
    rows = docs.select(F.struct("*").alias("document"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("mixed_row"))
    mixed = rows.join(written(counts, "repeats"), "mixed_row").select("document", "mixed_row", F.explode("places").alias("place"))
    return mixed.orderBy("place", "mixed_row").select("document.*", *([F.col("place").alias(place)] if place else []))
