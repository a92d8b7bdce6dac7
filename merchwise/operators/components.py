"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwise.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from every node that is not itself the smallest.

    ``links`` holds undirected links between the values of columns ``a`` and
    ``b`` (one orderable type); links with a NULL end and links of a node to
    itself say nothing and are ignored.  Returns ``(node, component)``: a node
    missing from it is the smallest of its component or has no link.

    Each round hangs every node's higher neighbours on its lowest neighbour,
    then its lower neighbours likewise, so the distance to the smallest node
    shrinks by a factor: the number of rounds grows with the logarithm of the
    longest chain.  No round creates more links than it read.  Minima are
    combined before the shuffle, and both joins are plain equi-joins that
    adaptive execution can split where one node has very many links.  Lineage
    is cut by a reliable checkpoint per round.
    """
    shared_dir(links.sparkSession)
    stars = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(stars)
    while state[0]:
        stars = _hang_lower(_hang_higher(stars)).checkpoint()
        previous, state = state, _fingerprint(stars)
        if state == previous:
            break
    return stars


def _hang_higher(links: DataFrame) -> DataFrame:
    lowest = (
        links.select(F.col("component").alias("at"), F.col("component").alias("low"))
        .union(links.select("node", "component"))
        .groupBy("at")
        .agg(F.min("low").alias("low"))
    )
    return links.join(lowest, links.component == lowest.at).select(
        "node", F.col("low").alias("component")
    )


def _hang_lower(links: DataFrame) -> DataFrame:
    lowest = links.groupBy(F.col("node").alias("at")).agg(F.min("component").alias("low"))
    ends = links.join(lowest, links.node == lowest.at).select("component", "low")
    return (
        ends.filter(F.col("component") != F.col("low"))
        .union(lowest.select("at", "low"))
        .toDF("node", "component")
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    mixed = F.xxhash64("node", "component").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())
