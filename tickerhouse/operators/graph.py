"""Graph algorithms built from joins and aggregations, without collecting any node's full adjacency list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tickerhouse.operators.relational import (
    join_on_keys,
    union_all,
    with_group_aggregates,
)
from tickerhouse.runtime import materialize

_ITERATIONS_PER_PLAN = 2


def _explode_edges(*endpoints: tuple[str, str]) -> Column:
    """Emit one ``(a, b)`` row for each given pair of columns."""
    return inline(
        array(*[struct(col(a).alias("a"), col(b).alias("b")) for a, b in endpoints])
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["a"], F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges.select(_explode_edges(("a", "b"), ("b", "a"))))
        .filter(col("b") > col("a"))
        .select(col("b").alias("a"), least("a", "least").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        _with_min_neighbour(edges)
        .select(_explode_edges(("a", "least"), ("b", "least")))
        .filter(col("a") != col("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    return (
        edges.select(_explode_edges(("a", "b"), ("b", "a")))
        .groupBy("a")
        .agg(F.min("b").alias("least"), F.max("b").alias("greatest"))
        .filter((col("least") < col("a")) & (col("least") != col("greatest")))
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``(a, b)`` edges with the minimum node of their connected component.

    Returns ``(node, component)`` for every node except each component's minimum. Large-star and
    small-star steps alternate until only stars remain (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so a chain of n nodes takes about log n iterations rather than n.
    """
    edges = edges.filter(col("a") != col("b"))
    edges = edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()
    edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.select(col("a").alias("node"), col("b").alias("component"))


def page_rank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank from distinct ``(group, node)`` rows, weighting edges by the number of shared groups.

    Returns ``(node, rank)``, summing to 1, for nodes that share at least one group. Edges are never materialized:
    each group sums its nodes' contributions, and a node receives its groups' totals minus its own contributions.
    The subtraction is modelled as an extra singleton group with a negative weight. Work per iteration is linear
    in the number of memberships.
    """
    with_sizes = with_group_aggregates(
        memberships.toDF("group", "node"), ["group"], count("*").alias("size")
    )
    shared = materialize(with_sizes.filter(col("size") > 1), "memberships")
    nodes = shared.groupBy("node").agg(
        F.sum(col("size") - 1).alias("strength"), count("*").alias("groups")
    )
    self_links = nodes.select(
        "node", col("node").alias("owner"), "strength", (-col("groups")).alias("factor")
    )
    group_links = join_on_keys(shared, nodes, ["node"]).select(
        "node", "group", "strength", lit(1).alias("factor")
    )
    links = materialize(union_all([self_links, group_links]), "links")
    group_keys = ["group", "owner"]

    # Ranks are kept as multiples of the uniform rank, so the node count is needed only for the final normalization.
    ranks = links.filter(col("factor") < 0).select("node", lit(1.0).alias("value"))
    for iteration in range(1, iterations + 1):
        contribs = (
            join_on_keys(links, ranks, ["node"])
            .groupBy(*group_keys)
            .agg(expr("sum(value / strength) AS sent"))
        )
        new_rank = 1 - damping + damping * expr("sum(factor * sent)")
        ranks = (
            join_on_keys(links, contribs, group_keys)
            .groupBy("node")
            .agg(new_rank.alias("value"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            ranks = materialize(ranks, "ranks")
    return ranks.select(
        "node", (col("value") / ranks.select(count("*")).scalar()).alias("rank")
    )


def count_shared_groups(
    memberships: DataFrame, group_col: str, member_col: str, block_size: int = 128
) -> DataFrame:
    """Count the groups shared by each pair of members, returning ``(a, b, shared)`` with ``a < b``.

    Input rows must be distinct. Large groups are split into blocks of about ``block_size`` members, and each
    block pair is processed separately, so no task holds a whole group. Identical block pairs from different
    groups are exploded only once and weighted by their count.
    """
    blocks = (
        with_group_aggregates(memberships, [group_col], count("*").alias("size"))
        .filter(col("size") > 1)
        .withColumn("blocks", ceil(col("size") / block_size))
        .groupBy(
            group_col, "blocks", pmod(xxhash64(member_col), "blocks").alias("block")
        )
        .agg(sort_array(collect_list(member_col)).alias("members"))
    )
    left_blocks = blocks.select(
        group_col,
        col("block").alias("first"),
        explode(sequence("block", col("blocks") - 1)).alias("second"),
        col("members").alias("firsts"),
    )
    right_blocks = blocks.select(
        group_col,
        explode(sequence(lit(0), "block")).alias("first"),
        col("block").alias("second"),
        col("members").alias("seconds"),
    )
    block_pairs = (
        left_blocks.join(right_blocks, [group_col, "first", "second"])
        .groupBy("firsts", "seconds")
        .count()
    )
    # Block pairs are small but explode into many rows; a fixed partition count stops AQE from coalescing by size.
    num_partitions = memberships.sparkSession.sparkContext.defaultParallelism
    return (
        block_pairs.repartition(num_partitions, "firsts", "seconds")
        .withColumn("is_one_block", col("firsts") == col("seconds"))
        .withColumn("x", explode("firsts"))
        .withColumn("y", explode("seconds"))
        .filter(~col("is_one_block") | (col("x") < col("y")))
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(F.sum("count").alias("shared"))
    )
