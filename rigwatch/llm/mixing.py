"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies the mix takes on average.
Among all rates between 0 and ``most`` that give each source its target number
of words, the ones with the highest entropy are ``most / (1 + exp(-tilt * x))``,
where x is the document's size in units of its source's mean size. The tilts
are the solution of a convex dual problem, found by Newton steps whose sums run
over the whole corpus. Rates are then rounded to whole copies.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.llm.checkpoints import checkpointed
from rigwatch.llm.numbering import numbered
from rigwatch.llm.text import word_count

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix in sizes of the corpus, and most copies of a document.
MIX_SIZE = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-6
MOST_STEPS = 60


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...], mix_size: float, most: int
) -> DataFrame:
    """One row per source: ``source``, its number ``no`` by name (null last),
    ``source_size`` and ``target``.

    Targets share ``mix_size`` times all words by weight. A target stops at
    ``most`` times its source's size, and the others share the excess by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One short row per source, so a single task can rank them.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("no"), F.lit(len(weights))) + 1)
    ranked = totals.withColumn("no", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), "no")
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)

    def before(c: Column) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0))

    limit = most * F.col("source_size")
    wanted = mix_size * F.sum("source_size").over(everything)
    # Sources reach their limits in order of size per weight: a source is at its
    # limit if its share of what the earlier ones leave is above it.
    share = F.col("weight") * (wanted - before(limit)) / (
        F.sum("weight").over(everything) - before(F.col("weight"))
    )
    rest = ranked.withColumn("at_limit", share >= limit).withColumn("wanted", wanted)
    left = F.col("wanted") - F.sum(F.when(F.col("at_limit"), limit).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(~F.col("at_limit"), F.col("weight"))).over(everything)
    target = F.when(F.col("at_limit"), limit).otherwise(F.col("weight") * left / open_weight)
    return rest.select("no", "source", "source_size", target.cast("double").alias("target"))


def balance(groups: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """The dual's solution per source: ``no``, ``unit`` (mean size) and ``tilt``.

    ``groups`` has ``no``, ``size`` and ``docs``, the number of documents of that
    size. Each Newton step is one aggregation over all groups; a step that would
    leave the interval known to hold the solution halves it instead.
    """
    infinite = F.lit(float("inf"))
    unit = F.sum(F.col("docs") * F.col("size")) / F.sum("docs")
    state = (
        groups.groupBy("no")
        .agg(unit.alias("unit"), F.sum(F.col("docs") * F.col("size")).alias("total"))
        .join(targets.select("no", "target"), "no")
        .withColumn("done", F.col("target") >= most * F.col("total"))
        .withColumn("tilt", F.when(F.col("done"), infinite).otherwise(F.lit(0.0)))
        .withColumn("low", F.lit(-1e6))
        .withColumn("high", F.lit(1e6))
    )
    keys = ["no", "unit", "total", "target", "done", "tilt", "low", "high"]
    for _ in range(MOST_STEPS):
        state = checkpointed(state)
        if not state.where(~F.col("done")).take(1):
            break
        x = F.col("size") / F.col("unit")
        rate = rate_of(F.col("size"), F.col("unit"), F.col("tilt"), most)
        words = F.col("docs") * F.col("size")
        sums = (
            groups.join(state.where(~F.col("done")), "no")
            .groupBy(*keys)
            .agg(F.sum(words * rate).alias("taken"), F.sum(words * x * rate * (1 - rate / most)).alias("slope"))
            .withColumn("low", F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("taken") > F.col("target"), F.col("tilt")).otherwise(F.col("high")))
            .withColumn("step", F.col("tilt") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope")))
            .withColumn("done", F.abs(F.col("taken") - F.col("target")) <= TOLERANCE * F.col("target"))
        )
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        newton = F.when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2)
        moved = sums.withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(newton))
        state = state.where("done").unionByName(moved.select(*keys))
    return state.select("no", "unit", "tilt", "target")


def rate_of(size: Column, unit: Column, tilt: Column, most: int) -> Column:
    return most / (1 + F.exp(-tilt * size / unit))


def round_copies(groups: DataFrame, most: int) -> DataFrame:
    """Whole copies per group of ``no`` and ``size``: adds ``copies``, for all
    ``docs`` of the group together.

    Goes from the longest to the shortest documents of a source and carries the
    words that rounding left over, so a source misses its target by about one of
    its shortest documents. A source has one row per different size.
    """

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False, ignore_index=True)
        copies, carry = np.zeros(len(rows), dtype=np.int64), 0.0
        for i, (size, docs, rate) in enumerate(zip(rows["size"], rows["docs"], rows["rate"], strict=True)):
            carry += docs * size * rate
            copies[i] = min(max(round(carry / size), 0), most * docs)
            carry -= copies[i] * size
        return rows.assign(copies=copies)[["no", "size", "docs", "copies"]]

    return groups.groupBy("no").applyInPandas(spread, "no int, size long, docs long, copies long")


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    mix_size: float = MIX_SIZE,
    most: int = MOST_COPIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Copies of each document in a mix of the sources.

    One row per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (words the mix wants of the source), ``copies`` from 0 to ``most``
    and ``taken`` (words the mix takes). Null is a source of its own. Documents
    without words have size 0 and one copy; they change no total. Repeated rows
    are documents of their own. Which documents get the extra copies depends on
    a hash of ``id_col`` only, so reruns agree.
    """
    sizes = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
        )
    )
    targets = checkpointed(source_targets(sizes, weights, mix_size, most))
    same = sizes["source"].eqNullSafe(targets["source"])
    rows = sizes.join(targets, same).select("id", "size", "no", "source_size", "target")
    groups = checkpointed(
        rows.where("size > 0").groupBy("no", "size").agg(F.count(F.lit(1)).alias("docs"))
    )
    tilts = balance(groups, targets, most)
    rates = groups.join(tilts, "no").select(
        "no", "size", "docs", rate_of(F.col("size"), F.col("unit"), F.col("tilt"), most).alias("rate")
    )
    shares = round_copies(rates, most)
    order = numbered(rows.withColumn("_mixed", F.xxhash64("id")), ["no", "size"], ["_mixed", "id"], "_number")
    extra = (F.col("_number") < F.col("copies") % F.col("docs")).cast("long")
    copies = F.floor(F.col("copies") / F.col("docs")) + extra
    return (
        order.join(shares, ["no", "size"], "left")
        .withColumn("copies", F.when(F.col("size") == 0, F.lit(1)).otherwise(copies).cast("long"))
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The documents as the mix takes them: rows without a copy go, rows with two
    stand twice. Columns are those of ``docs``.

    Rows are told apart by id, source and text. Those equal in all three share the
    copies that the mix gives to them, each as many as the next or one more.
    """
    known = [x for c in (id_col, source_col) for x in (F.coalesce(F.col(c).cast("string"), F.lit("")), F.col(c).isNull())]
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate([*known, digest])])
    # The caller's columns stay in one, so that no name can clash.
    rows = docs.select(
        F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"), F.col(source_col).alias("source")
    )
    shares = mix(rows, id_col="key", **options).groupBy(F.col("key").alias("of"))
    shares = checkpointed(
        shares.agg(F.min("copies").alias("copies"), F.sum("copies").alias("all"), F.count(F.lit(1)).alias("rows"))
    )
    joined = rows.select("row", "key").join(shares.where("all > 0"), F.col("key") == F.col("of"))
    even = F.col("all") == F.col("copies") * F.col("rows")
    taken = joined.where(even).select("row", "copies")
    if shares.where(~even).take(1):
        placed = numbered(joined.where(~even).withColumn("hash", F.xxhash64("row")), ["key"], ["hash"], "place")
        more = (F.col("place") < F.col("all") % F.col("rows")).cast("long")
        taken = taken.union(placed.select("row", F.floor(F.col("all") / F.col("rows")) + more))
    taken = taken.where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
