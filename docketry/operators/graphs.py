"""Graph operators for connected components and chain resolution.

Both operators take a number of iterations that is logarithmic in the chain length, and
materialize each iteration in shared scratch storage.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import fits_broadcast, lookup_join
from docketry.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges from ``node`` to ``other``.

    The component ID is an arbitrary member. Each iteration contracts every node into a random
    nearby node, which shrinks any graph by a constant factor, until no edges remain (based on
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    for iteration in itertools.count():
        edges = materialize(_deduplicate_links(edges), "links")
        if edges.isEmpty():
            break
        # Each edge has at most two nodes, so the edges bound the size of this iteration's tables.
        small = fits_broadcast(edges, allowance=0.5)
        leaders = materialize(_pick_random_leaders(edges, iteration, small), "leaders")
        contractions.append((leaders, small))
        edges = remap_values(edges, ["node", "other"], leaders, small)

    if not contractions:
        return edges.toDF("node", "component")
    components, broadcast_components = contractions.pop()
    for leaders, small in reversed(contractions):
        merged = remap_values(leaders, ["component"], components, broadcast_components)
        components = materialize(merged, "components")
        broadcast_components = small
    return components


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build an edge from each node to the smallest node with its value, avoiding all pairs."""
    node_bounds = df.groupBy(F.xxhash64(value_col), value_col).agg(
        F.min(node_col).alias("other"), F.max(node_col).alias("last")
    )
    shared = materialize(
        node_bounds.filter("other < last").select(value_col, "other"), "shared-values"
    )
    return lookup_join(df, shared, [value_col], "inner").select(
        F.col(node_col).alias("node"), "other"
    )


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _pick_random_leaders(edges: DataFrame, iteration: int, small: bool) -> DataFrame:
    """Map each node to its lowest-hash neighbour, or to that neighbour's pick if it hashes lower.

    The second hop lets a pair, a star or a clique contract in a single iteration.
    """

    def sort_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), name).alias("draw"), F.col(name).alias("name")
        )

    bidirectional = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    picks = bidirectional.groupBy("node").agg(
        F.min(sort_key("other"))["name"].alias("pick")
    )
    hops = lookup_join(picks, picks.toDF("pick", "onward"), ["pick"], small=small)
    return hops.select(
        "node", F.least(sort_key("pick"), sort_key("onward"))["name"].alias("component")
    )


def remap_values(
    df: DataFrame, columns: list[str], mapping: DataFrame, small: bool | None = None
) -> DataFrame:
    """Replace values in ``columns`` using the two-column ``mapping``, keeping unmapped values."""
    if small is None:
        small = fits_broadcast(mapping)
    column_order = df.columns
    for column in columns:
        joined = lookup_join(df, mapping.toDF(column, "_name"), [column], small=small)
        df = joined.withColumn(column, F.coalesce("_name", column)).select(
            *column_order
        )
    return df


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``final`` and ``n_steps``, given one ``node``-to-``next`` edge per node.

    Both results are null for a path that leads into a cycle. Pointer jumping doubles the steps
    covered in each iteration. If an iteration resolves no path, all remaining paths lead to cycles.
    """
    non_terminal = edges.select(
        F.col("node").alias("next"), F.lit(True).alias("under_way")
    )
    paths = edges.join(non_terminal, "next", "left").select(
        "node",
        "next",
        F.lit(1).cast("bigint").alias("n_steps"),
        F.isnotnull("under_way").alias("under_way"),
    )
    previous_count = None
    while True:
        paths = materialize(paths, "paths")
        unresolved = paths.filter("under_way")
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            break
        successors = paths.toDF("next", "_next", "_n_steps", "_under_way")
        extended = lookup_join(unresolved, successors, ["next"], "inner").select(
            "node", "_next", F.col("n_steps") + F.col("_n_steps"), "_under_way"
        )
        paths = paths.filter("NOT under_way").union(extended)
        previous_count = unresolved_count

    is_resolved = ~F.col("under_way")
    return paths.select(
        "node",
        F.when(is_resolved, F.col("next")).alias("final"),
        F.when(is_resolved, F.col("n_steps")).cast("int").alias("n_steps"),
    )
