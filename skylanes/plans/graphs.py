"""Jobs on the travel graph: importance, reach, connectivity and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylanes.operators import graphs as gr
from skylanes.operators.communities import modularity_communities
from skylanes.operators.flows import od_flows
from skylanes.sources.tables import read_table


def _top_sender(edges: DataFrame) -> str | None:
    """The node with the largest total out-weight, ties to the smallest id."""
    row = edges.groupBy("src").agg(F.sum("w").alias("out")).orderBy(F.desc("out"), F.asc("src")).first()
    return row["src"] if row else None


def country_pagerank(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Countries ranked by PageRank in the year's directed travel graph, weighted by travellers."""
    traffic = read_table(spark, data_dir, "traffic_extract")
    scores = gr.pagerank(gr.year_countries(traffic, year), gr.country_edges(traffic, year))
    return gr.rank_scores(scores).select(F.col("node").alias("country"), "score", "rank")


def spread_reach_hops(
    spark: SparkSession, data_dir: str, year: int = 2016, seed: str | None = None, threshold: int = 100
) -> DataFrame:
    """Least number of travel steps from a seed level-1 area to every area it reaches.

    An edge joins two different areas whose yearly travellers reach
    ``threshold``. The default seed is the area sending the most travellers
    to other areas that year.
    """
    traffic = read_table(spark, data_dir, "traffic_extract")
    admins = read_table(spark, data_dir, "airport_admins")
    edges = gr.materialize(gr.area_year_edges(traffic, admins, year))
    seed = seed or _top_sender(edges)
    if seed is None:
        return spark.createDataFrame([], "area string, hops int")
    strong = edges.where(F.col("w") >= threshold)
    return gr.bfs_hops(strong, seed).select(F.col("node").alias("area"), "hops")


def flow_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of level-1 areas in each week's travel graph."""
    traffic = read_table(spark, data_dir, "traffic_extract").where(F.col("year").isNotNull() & F.col("week").isNotNull())
    flows = gr.materialize(od_flows(traffic, "admin1", read_table(spark, data_dir, "airport_admins")))
    keys = ("year", "week")
    nodes = (
        flows.select(*keys, F.explode(F.array("orig", "dest")).alias("node")).where(F.col("node").isNotNull()).distinct()
    )
    edges = flows.where(
        F.col("orig").isNotNull() & F.col("dest").isNotNull() & (F.col("orig") != F.col("dest")) & (F.col("cnt") > 0)
    ).select(*keys, F.col("orig").alias("src"), F.col("dest").alias("dst"))
    comps = gr.connected_components(edges, nodes, keys)
    return comps.select(*keys, F.col("node").alias("area"), "component")


def importation_risk(
    spark: SparkSession, data_dir: str, year: int = 2016, k: int = 3, seed: str | None = None
) -> DataFrame:
    """Share of a seed country's travellers reaching each country within ``k`` journeys."""
    traffic = read_table(spark, data_dir, "traffic_extract")
    edges = gr.materialize(gr.country_edges(traffic, year, self_pairs=True))
    seed = seed or _top_sender(edges)
    if seed is None:
        return spark.createDataFrame([], "country string, risk double")
    return gr.propagate_mass(edges, seed, k).select(F.col("node").alias("country"), F.col("mass").alias("risk"))


def effective_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart countries are in each year's travel, which tells in which order an outbreak reaches them.

    A step from one country to another has length 1 - ln P, where P is the
    share of the first one's outbound travellers who go there. A distance is
    the length of the shortest path.
    """
    found = gr.shortest_distances(gr.travel_steps(read_table(spark, data_dir, "traffic_extract")))
    return found.select("year", "source", F.col("node").alias("country"), "distance")


def travel_communities(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Countries grouped into communities that mostly travel among themselves.

    Modularity on the year's undirected country graph decides. Each
    row gives the community (named after a member), its size, and the share
    of the country's travellers (both directions, other countries) that stay
    inside the community.
    """
    traffic = read_table(spark, data_dir, "traffic_extract")
    edges = gr.materialize(gr.country_edges(traffic, year))
    nodes = gr.year_countries(traffic, year)
    comm = gr.materialize(modularity_communities(edges, nodes))
    c_src = comm.select(F.col("node").alias("src"), F.col("community").alias("c_src"))
    c_dst = comm.select(F.col("node").alias("dst"), F.col("community").alias("c_dst"))
    tagged = edges.join(c_src, "src").join(c_dst, "dst")
    ends = tagged.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), "w", (F.col("c_src") == F.col("c_dst")).alias("inside")),
                F.struct(F.col("dst").alias("node"), "w", (F.col("c_src") == F.col("c_dst")).alias("inside")),
            )
        ).alias("e")
    ).select("e.*")
    share = ends.groupBy("node").agg(
        (F.sum(F.when(F.col("inside"), F.col("w")).otherwise(0)) / F.sum("w")).alias("internal_share")
    )
    sized = comm.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("community")))
    return sized.join(share, "node", "left").select(
        F.lit(year).alias("year"), F.col("node").alias("country"), "community", "members", "internal_share"
    )
