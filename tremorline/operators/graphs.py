"""Graph algorithms implemented as iterative joins and aggregations.

Edges have ``source`` and ``target`` columns. Lineage is truncated by checkpointing to the shared workspace
directory. Neighbours are never collected into lists: the edges of a high-degree node are aggregated map-side
before the shuffle, and join skew is handled by salting or, between materialized tables, by adaptive query execution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tremorline.functions.numbers import total
from tremorline.operators.pick import first_per_key
from tremorline.operators.skew import ROWS_PER_TASK, SaltedRows
from tremorline.storage.workspace import materialize, release

# Iterations chained in one job. They reuse one shuffle of the edges while keeping the query plan small.
STEPS_PER_CHECKPOINT = 5

# Number of pointer jumps (replacing a node's leader with that leader's leader) before each graph contraction.
POINTER_JUMPS = 2

# ``materialize``, or a wrapper that calls it as its last step.
CheckpointFn = Callable[[DataFrame], DataFrame]


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass."""
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse_edge)))


def connected_components(
    edges: DataFrame, checkpoint: CheckpointFn = materialize
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another, ignoring edge direction.

    Each component is identified by one of its nodes. Every iteration merges each node into the neighbour with the
    lowest hash and rewrites the edges between the merged nodes. This contracts even a long chain by a constant
    factor, so the number of iterations is logarithmic and each is cheaper than the last.
    """
    leader_maps = []
    remaining_edges = checkpoint(_to_undirected_edges(edges))
    while not remaining_edges.isEmpty():
        leader_maps.append(_choose_leaders(remaining_edges, checkpoint))
        contracted_edges = _relabel(
            _relabel(remaining_edges, "source", leader_maps[-1]),
            "target",
            leader_maps[-1],
        )
        remaining_edges = _release_earlier_steps(
            checkpoint(_to_undirected_edges(contracted_edges)), remaining_edges
        )
    labels = leader_maps[-1] if leader_maps else remaining_edges.toDF("node", "leader")
    for leader_map in reversed(leader_maps[:-1]):
        labels = _relabel(leader_map, "leader", labels)
    return _release_earlier_steps(
        checkpoint(labels.select("node", col("leader").alias("component"))),
        remaining_edges,
        *leader_maps,
    )


def _release_earlier_steps(
    materialized: DataFrame, *upstream_checkpoints: DataFrame
) -> DataFrame:
    """Release the upstream checkpoints of a newly materialized DataFrame, then return it."""
    release(*upstream_checkpoints)
    return materialized


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    lower_hash_node = when(
        xxhash64("source") <= xxhash64("target"), col("source")
    ).otherwise(col("target"))
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        lower_hash_node.alias("leader"),
    )
    initial_leaders = checkpoint(
        candidates.groupBy("node").agg(
            min_by("leader", xxhash64("leader")).alias("leader")
        )
    )
    leaders = initial_leaders
    for _ in range(POINTER_JUMPS):
        leaders = _relabel(leaders, "leader", initial_leaders)
    return _release_earlier_steps(checkpoint(leaders), initial_leaders)


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("new_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .drop("new_label")
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return ``node``, ``weight_out``, ``weight_in`` and PageRank ``score``, given edges with a positive ``weight``.

    Every score is within the relative ``tolerance`` of its converged value. For any constant c, the ranks that solve
    ``rank = c + damping * inflow`` are proportional to PageRank. Once an iteration changes no rank by more than
    e * c, each rank is within relative error e of that solution. Normalizing to sum to 1 at most doubles that error.
    """
    edges = materialize(edges)
    # Joining on numeric IDs is several times cheaper than on names. Materialize the IDs to keep them stable.
    nodes = materialize(
        _compute_node_weights(edges).withColumn("id", monotonically_increasing_id())
    )
    transitions = SaltedRows(
        materialize(_build_transitions(edges, nodes)),
        ["id"],
        "target_id",
        rows_per_task,
    )
    ranks = nodes.select(
        "id", (col("weight_out") > 0).alias("has_links"), lit(1.0).alias("rank")
    )
    ranks = ranks.withColumn("previous", lit(0.0))
    checkpoints = []
    while True:
        node_count, total_rank, non_dangling_rank, max_delta = ranks.agg(
            count("*"),
            F.sum("rank"),
            total(when(col("has_links"), col("rank"))),
            F.max(F.abs(col("rank") - col("previous"))),
        ).first()
        # Redistribute teleport and dangling-node rank uniformly to keep the total rank constant.
        base_rank = (
            (total_rank - damping * non_dangling_rank) / node_count
            if node_count
            else None
        )
        if not node_count or max_delta <= base_rank * tolerance / (2 + tolerance):
            return nodes.join(
                ranks.select("id", (col("rank") / total_rank).alias("score")), "id"
            ).drop("id")
        rank_aggregates = _rank_step(base_rank, damping)
        for _ in range(STEPS_PER_CHECKPOINT):
            ranks = (
                transitions.join(ranks)
                .groupBy(col("target_id").alias("id"))
                .agg(*rank_aggregates)
            )
        ranks = _release_earlier_steps(materialize(ranks), *checkpoints)
        checkpoints = [ranks]


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", posexplode(array("source", "target")).alias("end", "node")
    )
    return endpoints.groupBy("node").agg(
        total(when(col("end") == 0, col("weight"))).alias("weight_out"),
        total(when(col("end") == 1, col("weight"))).alias("weight_in"),
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from node ``id`` to ``target_id``.

    Every node also gets a self-loop with a null share. It carries the node's own columns through each iteration,
    which avoids a second join.
    """
    transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(
            nodes.select(col("node").alias("target"), col("id").alias("target_id")),
            "target",
        )
        .select("id", "target_id", (col("weight") / col("weight_out")).alias("share"))
    )
    return transitions.unionByName(
        nodes.select("id", col("id").alias("target_id")), allowMissingColumns=True
    )


def _rank_step(base_rank: float, damping: float) -> list[Column]:
    def get_self_loop_value(column: str) -> Column:
        return F.max(when(isnull("share"), col(column)))

    inflow = total(col("rank") * col("share"))
    return [
        (base_rank + damping * inflow).alias("rank"),
        get_self_loop_value("rank").alias("previous"),
        get_self_loop_value("has_links").alias("has_links"),
    ]


def find_nearest_origin(
    edges: DataFrame, origins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a multi-source breadth-first search over undirected edges for many sets of origins at once.

    ``origins`` has a ``node`` column and the ``keys`` that identify each search. Every node reached gets its
    distance in ``hops`` and its nearest ``origin``, with ties broken by the smallest origin.
    """
    bidirectional_edges = add_reverse_edges(edges)
    nodes = bidirectional_edges.select("source").unionByName(
        origins.select(col("node").alias("source"))
    )
    self_loops = nodes.withColumn("target", col("source"))
    adjacency = materialize(
        bidirectional_edges.unionByName(self_loops)
        .distinct()
        .withColumnRenamed("source", "node")
    )
    hops = col("hops") + (col("node") != col("target")).cast("int")

    visited = origins.select(
        *keys, "node", lit(0).alias("hops"), col("node").alias("origin")
    )
    depth, checkpoints = 0, []
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            candidates = visited.join(adjacency, "node").withColumns(
                {"hops": hops, "node": col("target")}
            )
            visited = first_per_key(candidates, [*keys, "node"], ["hops", "origin"])
        visited = _release_earlier_steps(materialize(visited), *checkpoints)
        checkpoints = [visited]
        depth += STEPS_PER_CHECKPOINT
        if visited.filter(col("hops") == depth).isEmpty():
            return visited


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for a forest given as ``node`` and ``parent`` (null for roots).

    Uses pointer jumping, so the number of iterations is logarithmic in the tree depth.
    """
    initial_columns = (
        coalesce("parent", "node").alias("root"),
        isnull("parent").alias("arrived"),
    )
    ancestors = materialize(parents.select("node", *initial_columns))
    while not ancestors.filter("NOT arrived").isEmpty():
        next_ancestors = ancestors.drop("arrived").join(
            ancestors.toDF("root", "further", "arrived"), "root"
        )
        ancestors = _release_earlier_steps(
            materialize(
                next_ancestors.select("node", col("further").alias("root"), "arrived")
            ),
            ancestors,
        )
    return ancestors.drop("arrived")
