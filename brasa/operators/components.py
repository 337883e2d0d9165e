"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.session import ensure_checkpointing


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of an id to the smallest id next to it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(smallest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _flatten(links: DataFrame) -> DataFrame:
    """Tie an id and all its smaller neighbours to the smallest of them (links have a > b)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    siblings = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return siblings.union(smallest).distinct()


#: Links that one task and file hold, at least.
LINKS_A_FILE = 20_000


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)``: the smallest id reachable from every id that ``links`` (a, b) names.

    Alternates two star contractions until nothing changes, which takes about
    the logarithm of the longest chain. Minima are pre-aggregated before they
    are shuffled and the joins back to them can be split, so one id may hold a
    large share of the links. Ids may be of any orderable type; links with a
    null end are ignored.
    """
    ensure_checkpointing(links.sparkSession)
    current = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a != b").distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        # Few links make few files, however many partitions the session has for large tables.
        current = _flatten(_towards_smallest(current)).coalesce(state[0] // LINKS_A_FILE + 2).checkpoint()
    roots = current.select(F.col("b").alias("id")).distinct()
    return current.toDF("id", "component_id").union(roots.select("id", F.col("id").alias("component_id")))
