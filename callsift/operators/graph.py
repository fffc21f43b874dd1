"""Graph analysis: connected components of numbers that share handsets, and personalised PageRank over calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.values import safe_ratio
from callsift.operators.labels import with_membership_flag, get_reported_numbers
from callsift.operators.skew import HotKeys, find_hot_keys, salted_join
from callsift.schemas import CALLEE, CALLER
from callsift.sources.scratch import materialize

PAGERANK_ITERATIONS = 10
# The fraction of the PageRank score redistributed to the reported numbers in each iteration.
RESTART_PROBABILITY = 0.15

_CHECKPOINT_INTERVAL = 5


def _canonicalize_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    """Orient each edge from the larger ``node`` to the smaller ``neighbour``, dropping self-loops and null endpoints."""
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    return edges.filter(F.col("node") != F.col("neighbour"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(
    edges: DataFrame, adjacency: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``smallest``: the minimum of each edge's node and that node's neighbours in ``adjacency``."""
    min_neighbours = adjacency.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("smallest")
    )
    return salted_join(edges, min_neighbours, ["node"], hot_keys)


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    adjacency = _symmetrize_edges(edges)
    larger_neighbours = _with_min_neighbour(
        adjacency.filter(F.col("neighbour") > F.col("node")), adjacency, hot_keys
    )
    return _canonicalize_edges(larger_neighbours, "neighbour", "smallest").distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    member = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _canonicalize_edges(
        _with_min_neighbour(edges, edges, hot_keys), member, "smallest"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path of n nodes takes about log n iterations.
    """
    edges = materialize(_canonicalize_edges(df, src, dst).distinct())
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_symmetrize_edges(edges), ["node"])
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    members = edges.select("node", F.col("neighbour").alias("component"))
    return members.union(members.select("component", "component").distinct())


def find_handset_rings(legs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the members of each ring, a group of two or more callers connected by shared handsets.

    Each user of a handset is linked only to its smallest ``msisdn``, which connects them without generating all pairs.
    """
    is_valid_imei = F.btrim("imei", F.lit("0")) != ""
    usage = materialize(
        legs.filter(is_valid_imei)
        .select(F.col(CALLER).alias("msisdn"), "imei")
        .dropna()
        .distinct()
    )
    owners = usage.groupBy("imei").agg(F.min("msisdn").alias("owner"))
    edges = materialize(
        salted_join(usage, owners, ["imei"], find_hot_keys(usage, ["imei"])).drop(
            "imei"
        )
    )

    handset_counts = (
        edges.filter(F.col("msisdn") == F.col("owner"))
        .groupBy("msisdn")
        .agg(F.count("*").alias("handsets"))
    )
    components = (
        connected_components(edges, "msisdn", "owner")
        .toDF("msisdn", "ring_id")
        .join(handset_counts, "msisdn", "left")
    )
    members = materialize(
        with_membership_flag(components, get_reported_numbers(reports), "reported")
    )
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.sum("handsets").alias("ring_handsets"),
        F.count_if("reported").alias("ring_reported"),
    )
    return salted_join(
        members, ring_stats, ["ring_id"], find_hot_keys(members, ["ring_id"])
    ).select(
        "msisdn", "ring_id", "ring_size", "ring_handsets", "reported", "ring_reported"
    )


def compute_suspicion_rank(
    legs: DataFrame, reports: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Run personalised PageRank on the undirected call graph, seeded with the reported numbers."""
    edges = _symmetrize_edges(
        materialize(_canonicalize_edges(legs, CALLER, CALLEE).distinct())
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("neighbours"))
    nodes = materialize(
        with_membership_flag(
            degrees, get_reported_numbers(reports).toDF("node"), "reported"
        )
    )
    hot_keys = find_hot_keys(edges, ["node"])
    seed = safe_ratio(
        F.col("reported").cast("int"), F.lit(nodes.filter("reported").count())
    )

    scores = nodes.withColumn("suspicion", seed)
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        outflow = scores.select(
            "node", (F.col("suspicion") / F.col("neighbours")).alias("flow")
        )
        inflow = salted_join(edges, outflow, ["node"], hot_keys).groupBy(
            F.col("neighbour").alias("node")
        )
        received = nodes.join(inflow.agg(F.sum("flow").alias("flow")), "node")
        scores = received.withColumn(
            "suspicion",
            RESTART_PROBABILITY * seed + (1 - RESTART_PROBABILITY) * F.col("flow"),
        ).drop("flow")
    return scores.withColumnRenamed("node", "msisdn")
