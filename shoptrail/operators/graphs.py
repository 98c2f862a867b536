"""Graph algorithms implemented as iterative joins and aggregations.

Nodes are rows with a ``node`` column, and edges are rows with ``source`` and ``target``. State is
checkpointed to scratch tables, so losing an executor costs at most a few iterations. Messages to a
high-degree node are combined before the shuffle, and adaptive query execution splits the skewed
join on its edges.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from shoptrail.operators.joins import join_skewed
from shoptrail.storage.files import literal
from shoptrail.storage.scratch import latest_only, materialize, scratch_path

_ITERATIONS_PER_CHECKPOINT = 4


def _iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_steps: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically.

    ``step`` should read the state only once, so that several iterations can share one query plan.
    """
    for iteration in range(num_steps):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            state = materialize(state)
        state = step(state)
    return state


def _rename_node_column(nodes: DataFrame, new_name: str) -> DataFrame:
    return nodes.withColumnRenamed("node", new_name)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan of ``edges``."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reverse_edge)), *other_cols
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, score)`` from PageRank over edges with a ``weight``. Scores sum to 1.

    A dangling node distributes its score uniformly across all nodes. Dangling nodes and random
    jumps account for all mass not sent along an edge, so one sum per iteration gives every node's
    share of it.
    """
    initial_state = materialize(nodes.select("node", lit(0.0).alias("received")))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    share = damping * col("weight") / col("out_weight")
    links = materialize(
        join_skewed(edges, out_weights, "source").select(
            "source", "target", share.alias("share")
        )
    )

    def get_scores(state: DataFrame) -> DataFrame:
        uniform_share = state.agg(
            try_divide(1 - F.sum("received"), count("*"))
        ).scalar()
        return state.select("node", (col("received") + uniform_share).alias("score"))

    state = initial_state
    with latest_only(nodes.sparkSession) as checkpoint:
        for _ in range(iterations):
            messages = links.join(
                _rename_node_column(get_scores(state), "source"), "source"
            ).select(
                col("target").alias("node"),
                (col("score") * col("share")).alias("received"),
            )
            received = F.sum("received").alias("received")
            state = checkpoint(
                messages.unionByName(initial_state).groupBy("node").agg(received)
            )
        return materialize(get_scores(state))


def reach_probability(nodes: DataFrame, edges: DataFrame, max_steps: int) -> DataFrame:
    """Return ``(node, probability)`` of a random walk reaching a goal within ``max_steps``.

    The walk starts at ``node``. At each step, it reaches the goal with the current node's
    ``chance`` or follows an edge with that edge's ``chance``. Otherwise it terminates.
    """
    direct = nodes.select("node", col("chance").alias("probability"))

    def step(state: DataFrame) -> DataFrame:
        indirect = join_skewed(
            edges, _rename_node_column(state, "target"), "target"
        ).select(
            col("source").alias("node"),
            (col("chance") * col("probability")).alias("probability"),
        )
        total = F.sum("probability").alias("probability")
        return indirect.unionByName(direct).groupBy("node").agg(total)

    return _iterate(direct.withColumn("probability", lit(0.0)), step, max_steps)


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``(node, label)`` from synchronous label propagation, treating edges as undirected.

    Neighbours vote with their edge ``weight``, and ties go to the smallest label. Each node gets a
    self-loop with its maximum edge weight, which prevents labels from oscillating between two nodes.
    """
    neighbours = materialize(
        symmetrize_edges(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    max_weights = neighbours.groupBy("source").agg(F.max("weight").alias("weight"))
    self_loops = (
        _rename_node_column(nodes, "source")
        .join(max_weights, "source", "left")
        .fillna({"weight": 1})
    )
    links = materialize(
        neighbours.unionByName(self_loops.withColumn("target", col("source")))
    )

    def step(labels: DataFrame) -> DataFrame:
        return (
            join_skewed(links, _rename_node_column(labels, "source"), "source")
            .groupBy(col("target").alias("node"), "label")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("node")
            .agg(min_by("label", struct(-col("votes"), "label")).alias("label"))
        )

    return _iterate(nodes.select("node", col("node").alias("label")), step, iterations)


def breadth_first_search(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, depth, parent)`` for each node reachable from ``sources``.

    The parent is the smallest node at the previous depth that has an edge to the node.
    """
    no_parent = lit(None).cast(sources.schema["node"].dataType)
    spark, depth = sources.sparkSession, 0
    path = scratch_path(spark, "levels")
    roots = sources.select(
        "node", lit(0).cast("long").alias("depth"), no_parent.alias("parent")
    )
    frontier = visited = materialize(roots, f"{path}/0")
    while not frontier.isEmpty():
        depth += 1
        visited = spark.read.schema(roots.schema).parquet(
            literal(path), recursiveFileLookup=True
        )
        next_frontier = (
            edges.join(_rename_node_column(frontier, "source"), "source", "left_semi")
            .groupBy(col("target").alias("node"))
            .agg(
                lit(depth).cast("long").alias("depth"), F.min("source").alias("parent")
            )
            .join(visited, "node", "left_anti")
        )
        frontier = materialize(next_frontier, f"{path}/{depth}")
    return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that is connected to a smaller one.

    A component is identified by its smallest node, which has no output row. The algorithm
    alternates large-star and small-star steps (Kiveris et al., 2014). The number of iterations is
    polylogarithmic in the size of a component, regardless of its diameter.
    """
    # Invariant: every edge points from its larger node to its smaller one.
    edges = materialize(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("source"),
            least("source", "target").alias("target"),
        )
        .distinct()
    )
    while True:
        neighbourhoods = materialize(
            symmetrize_edges(edges)
            .groupBy(col("source").alias("node"))
            .agg(
                F.min(least("source", "target")).alias("least"),
                count("*").alias("degree"),
            )
        )
        not_converged = (col("least") < col("node")) & (col("degree") > 1)
        if neighbourhoods.filter(not_converged).isEmpty():
            return edges.select(
                col("source").alias("node"), col("target").alias("component")
            )
        large_star = edges.join(
            _rename_node_column(neighbourhoods, "target"), "target"
        ).select("source", col("least").alias("target"))
        edges = materialize(_small_star(large_star.distinct()))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("least"))
    source = when(col("target") == col("least"), col("source")).otherwise(col("target"))
    return (
        join_skewed(edges, min_neighbours, "source")
        .select(source.alias("source"), col("least").alias("target"))
        .distinct()
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` as ``(node, ancestor)``, including self-pairs.

    Only ancestors present in ``nodes`` are included. The distance covered doubles with each
    iteration. A cycle yields each pair once.
    """
    identity = nodes.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    parents = nodes.select(
        "node", col("parent").alias("ancestor"), lit(1).alias("distance")
    )
    paths = identity.unionByName(
        parents.join(identity.select("ancestor"), "ancestor", "left_semi")
    )
    max_distance = 1
    while True:
        min_distance = F.min("distance").alias("distance")
        paths = materialize(paths.groupBy("node", "ancestor").agg(min_distance))
        frontier = paths.filter(col("distance") == max_distance).select(
            "node", col("ancestor").alias("end")
        )
        if frontier.isEmpty():
            return paths.drop("distance")
        extended_paths = frontier.join(_rename_node_column(paths, "end"), "end").select(
            "node", "ancestor", (col("distance") + max_distance).alias("distance")
        )
        paths = paths.unionByName(extended_paths)
        max_distance *= 2
