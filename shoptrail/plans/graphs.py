"""Iterative graph algorithms built on joins and aggregations, checkpointed to truncate lineage."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail.plans.folds import min_agg, total
from shoptrail.plans.groups import salt, with_group_aggregates
from shoptrail.plans.scratch import materialize, temporary_folder

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the undirected edges ``(node, other)``, where root is the component's minimum node.

    Root nodes have no row of their own. Uses the alternating large-star and small-star algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which shortens long chains geometrically.
    """
    canonical_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    with temporary_folder(edges.sparkSession, "components") as folder:
        current_edges = materialize(canonical_edges.distinct(), folder)
        while not _is_star_forest(current_edges):
            current_edges = materialize(
                _small_star(materialize(_large_star(current_edges), folder)), folder
            )
        return materialize(current_edges.withColumnRenamed("other", "root"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute weighted PageRank ``(node, score)`` over edges ``(source, target, weight)`` from uniform initial scores.

    Dangling nodes distribute their score evenly across all nodes. Scores always sum to 1, so any mass not propagated
    along an edge makes up the uniform base score, and each iteration needs only one join and one observed sum.
    """
    nodes = materialize(nodes)
    node_count = max(nodes.count(), 1)
    base_score = 1 / node_count
    inflow = nodes.select("node", F.lit(0.0).alias("inflow"))
    with temporary_folder(nodes.sparkSession, "page-rank") as folder:
        transitions = materialize(_with_transition_probabilities(edges), folder)
        for remaining in reversed(range(0 if transitions.isEmpty() else iterations)):
            observation = Observation()
            score = F.coalesce("inflow", F.lit(0.0)) + base_score
            next_inflow = (
                transitions.join(inflow, F.col("source") == F.col("node"), "left")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(damping * F.col("share") * score).alias("inflow"))
                .observe(observation, F.sum("inflow").alias("total"))
            )
            inflow = materialize(next_inflow, folder if remaining else None)
            base_score = (1 - observation.get["total"]) / node_count
    score = F.coalesce("inflow", F.lit(0.0)) + base_score
    return nodes.join(inflow, "node", "left").select("node", score.alias("score"))


def compute_success_probability(edges: DataFrame, max_steps: int) -> DataFrame:
    """Compute the probability that a random walk from each node ends in success within ``max_steps``.

    Edges are ``(source, target, succeeds, weight)``. A null target terminates the walk, successfully if ``succeeds``.
    Returns ``(node, weight, chance)``, where ``weight`` is the node's total outgoing edge weight.
    """
    with temporary_folder(edges.sparkSession, "walks") as folder:
        # Terminal edges join on their source and ignore the result: a null join key would skew them into one task.
        transitions = materialize(
            _with_transition_probabilities(edges).withColumn(
                "node", F.coalesce("target", "source")
            ),
            folder,
        )
        success_prob = F.when(
            F.col("target").isNull(), F.col("succeeds").cast("double")
        ).otherwise(F.col("chance"))
        edge_probs = transitions.withColumn("chance", F.lit(0.0))
        for step in range(1, max_steps):
            node_probs = edge_probs.groupBy(F.col("source").alias("node")).agg(
                F.sum(F.col("share") * success_prob).alias("chance")
            )
            edge_probs = transitions.join(
                (
                    node_probs
                    if step % CHECKPOINT_INTERVAL
                    else materialize(node_probs, folder)
                ),
                "node",
            )
        return materialize(
            edge_probs.groupBy(F.col("source").alias("node")).agg(
                F.sum("weight").alias("weight"),
                F.least(F.sum(F.col("share") * success_prob), F.lit(1.0)).alias(
                    "chance"
                ),
            )
        )


def _with_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Add ``share``, each edge's weight divided by the total outgoing weight of its source."""
    edges_with_totals = with_group_aggregates(
        edges, ["source"], salt("target"), outgoing=total("weight")
    )
    return edges_with_totals.withColumn(
        "share", F.col("weight") / F.col("outgoing")
    ).drop("outgoing")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], salt("other"), smallest=min_agg(F.least("node", "other"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = F.when(
        F.col("other") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("other"))
    return (
        _with_min_neighbour(edges)
        .select(relinked_node.alias("node"), F.col("smallest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_unconverged = F.bool_or(F.col("other") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
