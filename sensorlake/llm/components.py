"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import keep


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Each (node, other) edge with the lowest node of ``node``'s star.

    The minimum is aggregated before the shuffle and written before it is joined
    back: only then can the skew join split a node with very many edges.
    """
    lowest = keep(edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low")), "components-lowest")
    return edges.join(lowest, "node")


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (u, v) to the lowest node it reaches.

    Alternates between hanging larger and smaller neighbours below the lowest
    node of each star until nothing changes; the number of passes grows with
    the logarithm of the graph. Each pass is written to the shared folder.
    Self-loops, repeated and reversed edges are allowed; an empty table gives
    an empty table. Returns (node, root); a root maps to itself.
    """
    now = keep(
        edges.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("other"))
        .where("node != other")
        .distinct(),
        "components",
    )
    before = None
    while True:
        both = now.union(now.select(F.col("other"), F.col("node")))
        larger = _with_lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        smaller = _with_lowest(keep(larger.where("node != other").distinct(), "components-larger"))
        now = keep(
            smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
            .where("node != other")
            .distinct(),
            "components",
        )
        state = now.agg(F.count("*"), F.sum(F.hash("node", "other").cast("long")), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
        before = state
    roots = now.select("node", F.col("other").alias("root"))
    return roots.union(now.select("other", "other").distinct())
