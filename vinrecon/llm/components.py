"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinrecon.llm.scratch import stored


def _with_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Add to each (node, other) the least of the node and all its neighbours.

    The minimum is aggregated on the map side before it meets the pairs again,
    and is stored, so a node with very many neighbours is an ordinary skewed
    join of two tables, which adaptive execution splits. It is merged, not
    broadcast: several rounds' tables would add up in the driver's memory.
    """
    least = stored(pairs.groupBy("node").agg(F.min("other").alias("least")), "components")
    joined = pairs.join(least.hint("merge"), "node")
    return joined.withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_least_neighbour(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    marked = _with_least_neighbour(down)
    moved = marked.select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = marked.select("node", F.col("least").alias("other"))
    return moved.unionByName(own).where("node <> other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``node``, ``other``, both long).

    Returns ``node, component``, one row per node that is not itself the least
    of its component; ``component`` is the least node it can reach. Alternates
    the large-star and small-star steps until nothing changes, which takes a
    number of rounds logarithmic in the component's size, not its diameter.
    Self-links and repeated links are allowed; an empty table gives no rows.
    """
    edges = stored(edges.where("node <> other").distinct(), "components")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 1_000_000_007)).first()
        if summary == state or summary[0] == 0:
            return edges.withColumnRenamed("other", "component")
        state = summary
        edges = stored(_small_star(_large_star(edges)), "components")
