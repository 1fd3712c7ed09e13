"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.checkpoints import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = both.join(least, F.col("a") == F.col("n")).where("b > a")
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
    joined = links.join(least, F.col("a") == F.col("n"))
    moved = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("n", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for linked nodes.

    ``links`` has two columns of one orderable type, not null. Large and small
    stars alternate until every component is one star; a component of any size
    takes a few rounds, and no node's neighbours are gathered in one place.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    links = checkpointed(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    digest = F.struct(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).alias("digest")
    before = links.agg(digest).first()
    while before["digest"][0]:
        links = checkpointed(_small_star(_large_star(links)))
        after = links.agg(digest).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
