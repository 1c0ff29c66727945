"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import materialized


def _shortened(links: DataFrame) -> DataFrame:
    """One large-star step and one small-star step: nodes move to the smallest neighbour of their neighbours."""
    least = links.groupBy(F.col("high").alias("middle")).agg(F.min("low").alias("least"))
    moved = links.join(least, F.col("low") == F.col("middle"), "left").select("high", F.coalesce("least", "low").alias("low"))
    moved = moved.repartition("high")  # shared by the grouping and the join below
    least = moved.groupBy("high").agg(F.min("low").alias("least"))
    others = moved.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where(F.col("high") > F.col("low"))
    return others.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller one that has none itself."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of the links (a, b), whole numbers; a component is its smallest node.

    Large-star and small-star steps alternate until only stars are left, which takes about as many rounds as the
    logarithm of the longest path.  Every round is written to the shared scratch folder.  Null ends are left out.
    """
    current = materialized(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where((F.col("high") > F.col("low")) & F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(),
        "links",
    )
    while not _is_settled(current):
        current = materialized(_shortened(current), "links")
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
