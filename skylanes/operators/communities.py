"""Communities of a travel graph by modularity.

Nodes move to the neighbouring community that raises modularity most; then
every community becomes a single node and the moves begin again. The moves of a
round are chosen so that modularity rises in every round, and the rounds end by
themselves when no move is left. Node and edge tables are small sums of the traffic; each round is
written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylanes.operators.graphs import materialize

# Gains in modularity below this are rounding errors.
LEAST_GAIN = 1e-12


def both_ways(edges: DataFrame) -> DataFrame:
    """``src, dst, w``: the travellers between two different nodes in either direction, listed from both sides."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    return edges.select("src", "dst", "w").unionByName(back).where("src <> dst").groupBy("src", "dst").agg(F.sum("w").alias("w"))


def chosen_moves(links: DataFrame, labels: DataFrame, total: float) -> DataFrame:
    """``node, label``: moves to better communities that together raise modularity.

    ``labels`` has ``node, strength, label``; ``total`` is the sum of all
    strengths. A move from A to B gains
    ``2 (w(node, B) - w(node, A)) / total - 2 strength (S(B) - S(A) + strength) / total**2``.

    In one round a community either gives or takes nodes, by its best move.
    Two moves that share a community then gain together at least the sum of
    their gains less ``2 strength strength' / total**2``. A move is chosen if
    its gain outweighs that for all better moves of both its communities. The
    best move of all always is.
    """
    sizes = labels.groupBy("label").agg(F.sum("strength").alias("size"))
    toward = (
        links.join(labels.select(F.col("node").alias("dst"), "label"), "dst")
        .groupBy(F.col("src").alias("node"), "label")
        .agg(F.sum("w").alias("w"))
    )
    here = (
        labels.join(toward.withColumnRenamed("w", "inside"), ["node", "label"], "left")
        .join(sizes.withColumnRenamed("size", "home"), "label")
        .select("node", "strength", F.col("label").alias("own"), "home", F.coalesce("inside", F.lit(0)).alias("inside"))
    )
    linked = 2 * (F.col("w") - F.col("inside")) / total
    expected = 2 * F.col("strength") * (F.col("size") - F.col("home") + F.col("strength")) / total**2
    options = toward.join(here, "node").where("label <> own").join(sizes, "label")
    best = (
        options.withColumn("gain", linked - expected)
        .where(F.col("gain") > LEAST_GAIN)
        .groupBy("node", "strength", "own")
        .agg(F.min(F.struct((-F.col("gain")).alias("less"), "label")).alias("best"))
        .select("node", "strength", "own", "best.*")
    )
    sides = F.array(*[F.struct(F.col(c).alias("community"), F.lit(role).alias("role")) for c, role in (("own", "gives"), ("label", "takes"))])
    roles = best.select("less", "node", F.inline(sides)).groupBy("community").agg(F.min(F.struct("less", "node", "role")).alias("first"))
    roles = roles.select("community", "first.role")
    giving = roles.where("role = 'gives'").select(F.col("community").alias("own"))
    taking = roles.where("role = 'takes'").select(F.col("community").alias("label"))
    open_moves = best.join(giving, "own", "left_semi").join(taking, "label", "left_semi")
    # Strength that better moves take from or bring to the same community, at most.
    before = sum(
        F.coalesce(F.sum("strength").over(Window.partitionBy(side).orderBy("less", "node").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        for side in ("own", "label")
    )
    least = -F.col("less") - 2 * F.col("strength") * F.col("before") / total**2
    return open_moves.withColumn("before", before).where(least > LEAST_GAIN).select("node", "label")


def modularity_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, community`` for every node; a community bears the name of a member.

    ``edges`` are ``src, dst, w`` with positive weights; direction does not
    matter. A node without edges is its own community.
    """
    links = materialize(both_ways(edges))
    strengths = links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("strength"))
    labels = materialize(
        nodes.select("node").join(strengths, "node", "left").select("node", F.coalesce("strength", F.lit(0)).alias("strength"), F.col("node").alias("label"))
    )
    total = float(labels.agg(F.sum("strength")).first()[0] or 0)
    members = labels.select("node", F.col("node").alias("community"))
    moving = total > 0
    while moving:
        moving = False
        while True:
            moves = materialize(chosen_moves(links, labels, total))
            if moves.isEmpty():
                break
            moving = True
            moved = labels.join(F.broadcast(moves.withColumnRenamed("label", "to")), "node", "left")
            labels = materialize(moved.select("node", "strength", F.coalesce("to", "label").alias("label")))
        if moving:
            members = materialize(
                members.join(labels.select(F.col("node").alias("community"), "label"), "community").select("node", F.col("label").alias("community"))
            )
            ends = links
            for end in ("src", "dst"):
                ends = ends.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end)
            merged = ends.where("src_label <> dst_label").groupBy(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
            links = materialize(merged.agg(F.sum("w").alias("w")))
            labels = materialize(labels.groupBy(F.col("label").alias("node")).agg(F.sum("strength").alias("strength")).withColumn("label", F.col("node")))
    # A merged node's name is that of a member at some earlier round; name each community after its first member.
    first = members.groupBy("community").agg(F.min("node").alias("first"))
    return members.join(first, "community").select("node", F.col("first").alias("community"))
