"""Travel-graph algorithms as iterated DataFrame joins.

Vertices are countries or level-1 areas; edges are traveller totals summed
from the extract first (one map-side-combined aggregation), so every iteration
works on the edge list, never on raw rows. Scores, labels and frontiers are
kept per vertex and joined to the edges each round. Each round's vertex
table is written below the session's shared checkpoint folder and read back:
that keeps the query plan from growing with the rounds (a round reads the
previous one more than once) and means a lost executor recomputes at most
one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylanes.operators.flows import MEASURE, od_flows
from skylanes.session import work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write one round's table below the shared folder and read it back.

    Reading the written table starts a fresh plan, so iterative plans do not
    nest round after round (a checkpointed frame still carries its origin
    plan).
    """
    path = work_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def country_edges(traffic: DataFrame, year: int, self_pairs: bool = False) -> DataFrame:
    """``src, dst, w``: a year's travellers between non-NULL countries (``w > 0``)."""
    rows = traffic.where(
        (F.col("year") == year)
        & F.col("origin_country").isNotNull()
        & F.col("destination_country").isNotNull()
        & F.col(MEASURE).isNotNull()
    )
    if not self_pairs:
        rows = rows.where(F.col("origin_country") != F.col("destination_country"))
    return (
        rows.groupBy(F.col("origin_country").alias("src"), F.col("destination_country").alias("dst"))
        .agg(F.sum(MEASURE).alias("w"))
        .where(F.col("w") > 0)
    )


def year_countries(traffic: DataFrame, year: int) -> DataFrame:
    """Distinct non-NULL countries at either end of a year's rows."""
    return (
        traffic.where(F.col("year") == year)
        .select(F.explode(F.array("origin_country", "destination_country")).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )


# Id of the virtual restart vertex used by ``pagerank``; real ids are never NULL.
_RESTART = None
# Power steps chained in one plan between checkpoints.
STEPS_PER_ROUND = 10


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_steps: int = 2000,
) -> DataFrame:
    """Weighted PageRank: ``node, score`` with scores summing to 1.

    score(v) = (1-d)/N + d * (sum over a with out(a) > 0 of score(a) w(a,v)/out(a)
    + sum over dangling a of score(a)/N).

    The teleport and dangling terms are routed through one virtual restart
    vertex: every vertex sends ``1-d`` of its mass (all of it when dangling)
    to the restart vertex, which sends its mass evenly back to the N real
    vertices. Watching only the real vertices, this walk is exactly the
    PageRank walk, so its stationary mass on them, renormalised, is the
    PageRank vector. Each step is then one sparse join and sum with no global
    total, so ``STEPS_PER_ROUND`` steps are chained between checkpoints.
    Stops when the L1 change over a round drops below ``tol``, and raises if
    ``max_steps`` are not enough for that.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score")).limit(0)
    real = nodes.select("node")
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    follow = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out") * damping).alias("p"))
    senders = materialize(out.select(F.col("src").alias("node"), F.lit(True).alias("_sends")))
    to_restart = real.join(senders, "node", "left").select(
        F.col("node").alias("src"),
        F.lit(_RESTART).cast("string").alias("dst"),
        F.when(F.col("_sends"), F.lit(1.0 - damping)).otherwise(F.lit(1.0)).alias("p"),
    )
    from_restart = real.select(
        F.lit(_RESTART).cast("string").alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p")
    )
    walk = materialize(follow.unionByName(to_restart).unionByName(from_restart))
    mass = real.select("node", F.lit(1.0 / (n + 1)).alias("x")).unionByName(
        real.sparkSession.createDataFrame([(None, 1.0 / (n + 1))], "node string, x double")
    )
    mass = materialize(mass)
    for _ in range(0, max_steps, STEPS_PER_ROUND):
        step = mass
        for _ in range(STEPS_PER_ROUND):
            step = (
                walk.join(step.select(F.col("node").alias("_at"), "x"), F.col("src").eqNullSafe(F.col("_at")))
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("x") * F.col("p")).alias("x"))
            )
        step = materialize(step)
        diff = step.unionByName(mass.select("node", (-F.col("x")).alias("x")))
        change = diff.groupBy("node").agg(F.sum("x").alias("d")).agg(F.sum(F.abs("d"))).first()[0]
        mass = step
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"scores still change by more than {tol} after {max_steps} steps")
    on_real = mass.where(F.col("node").isNotNull())
    total = on_real.agg(F.sum("x")).first()[0]
    return on_real.select("node", (F.col("x") / F.lit(total)).alias("score"))


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add ``rank`` (1 = highest score, ties by node ascending).

    The vertex set is one row per country, so the global ordering window runs
    over a bounded table.
    """
    w = Window.orderBy(F.desc("score"), F.asc("node"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def bfs_hops(edges: DataFrame, seed: str) -> DataFrame:
    """``node, hops``: least number of directed edges from ``seed`` to each reachable node."""
    visited = edges.sparkSession.createDataFrame([(seed, 0)], "node string, hops int")
    frontier = visited.select("node")
    adjacency = materialize(edges.select("src", "dst").distinct())
    for hops in itertools.count(1):
        reached = (
            adjacency.join(frontier.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
        )
        reached = materialize(reached)
        if reached.isEmpty():
            break
        visited = materialize(visited.unionByName(reached.withColumn("hops", F.lit(hops))))
        frontier = reached
    return visited


def connected_components(edges: DataFrame, nodes: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., node, component``: the smallest node id of each node's undirected component.

    Min-label propagation: every node takes the smallest label among itself
    and its neighbours until no label changes. ``keys`` partition the graph
    into independent graphs (for example one per week) solved together.
    """
    k = list(keys)
    both = materialize(
        edges.select(*k, "src", "dst")
        .unionByName(edges.select(*k, F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    labels = materialize(nodes.select(*k, "node", F.col("node").alias("label")))
    round_no = 0
    while True:
        round_no += 1
        offered = (
            both.join(labels.withColumnRenamed("node", "src"), [*k, "src"])
            .groupBy(*k, F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        new = labels.join(offered, [*k, "node"], "left").select(
            *k, "node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("_changed")
        )
        new = materialize(new)
        changed = new.where(F.col("_changed")).limit(1).count()
        labels = new.drop("_changed")
        if not changed:
            break
    return labels.withColumnRenamed("label", "component")


def propagate_mass(edges: DataFrame, seed: str, steps: int) -> DataFrame:
    """``node, mass`` after ``steps`` moves of a unit mass placed on ``seed``.

    Each step moves a node's mass along its out-edges in proportion to their
    weights; a node with no out-edges keeps its mass.
    """
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    trans = materialize(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    senders = materialize(out.select(F.col("src").alias("node"), F.lit(True).alias("_sends")))
    mass = edges.sparkSession.createDataFrame([(seed, 1.0)], "node string, mass double")
    for step in range(1, steps + 1):
        moved = (
            trans.join(mass.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"), (F.col("mass") * F.col("p")).alias("mass"))
        )
        kept = mass.join(senders, "node", "left").where(F.col("_sends").isNull()).select("node", "mass")
        mass = materialize(moved.unionByName(kept).groupBy("node").agg(F.sum("mass").alias("mass")))
    return mass.where(F.col("mass") > 0)


def travel_steps(traffic: DataFrame) -> DataFrame:
    """``year, src, dst, length``: 1 - ln of the share of a country's outbound travellers of the year who go to ``dst``."""
    rows = traffic.where(F.col("year").isNotNull() & (F.col("origin_country") != F.col("destination_country")))
    pairs = (
        rows.groupBy("year", F.col("origin_country").alias("src"), F.col("destination_country").alias("dst"))
        .agg(F.sum(MEASURE).alias("w"))
        .where("w > 0")
    )
    share = F.col("w") / F.sum("w").over(Window.partitionBy("year", "src"))
    return pairs.select("year", "src", "dst", (1 - F.log(share)).alias("length"))


def shortest_distances(steps: DataFrame, keys: tuple[str, ...] = ("year",)) -> DataFrame:
    """``keys..., source, node, distance``: length of the shortest path between all nodes that have one.

    Steps have positive lengths. Each round extends the paths that the round
    before found or shortened by one step; no such path ends the search.
    """
    steps = materialize(steps)
    known = materialize(steps.select(*keys, F.col("src").alias("source"), F.col("dst").alias("node"), F.col("length").alias("distance")))
    ends = [*keys, "source", "node"]
    newer = known
    while True:
        longer = newer.withColumnRenamed("node", "src").join(steps, [*keys, "src"]).where("source <> dst")
        offers = longer.groupBy(*keys, "source", F.col("dst").alias("node")).agg(F.min(F.col("distance") + F.col("length")).alias("distance"))
        before = known.withColumnRenamed("distance", "_before")
        newer = materialize(offers.join(before, ends, "left").where("_before IS NULL OR distance < _before").drop("_before"))
        if newer.isEmpty():
            return known
        known = materialize(known.unionByName(newer).groupBy(*ends).agg(F.min("distance").alias("distance")))


def area_year_edges(traffic: DataFrame, admins: DataFrame, year: int) -> DataFrame:
    """``src, dst, w``: a year's level-1 area flows between different non-NULL areas."""
    flows = od_flows(traffic.where(F.col("year") == year), "admin1", admins, keys=())
    return flows.where(
        F.col("orig").isNotNull() & F.col("dest").isNotNull() & (F.col("orig") != F.col("dest"))
    ).select(F.col("orig").alias("src"), F.col("dest").alias("dst"), F.col("cnt").alias("w"))


__all__ = [
    "area_year_edges",
    "bfs_hops",
    "connected_components",
    "country_edges",
    "pagerank",
    "propagate_mass",
    "rank_scores",
    "shortest_distances",
    "travel_steps",
    "year_countries",
]
