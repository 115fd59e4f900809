"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlist.llm.tables import stage


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every left end; pre-aggregated, so hubs do not gather in one task."""
    return edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of the edges ``a bigint, b bigint``.

    ``component`` is the smallest identifier reachable. Large-star and
    small-star steps alternate until every node hangs on the smallest one of
    its component; that takes a number of rounds logarithmic in the longest
    chain. Every round is written to shared storage. Edges with a null end
    and loops are left out.
    """
    stars = stage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = _smallest(both).select("hub", F.least("hub", "least").alias("least"))
        large = both.join(hubs, F.col("a") == F.col("hub")).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        joined = large.join(_smallest(large), F.col("a") == F.col("hub"))
        small = joined.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", F.col("least").alias("b")))
        stars = stage(small.distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
