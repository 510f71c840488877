"""Connected components for grouping records that are linked, directly or transitively, by shared values.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020) until no edges remain. Each random iteration merges a constant fraction of the nodes into neighbours,
regardless of the graph's shape, so the number of iterations is logarithmic and each processes less data than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import union_all, fill_nulls_with_zero
from funnelwright.operators.salting import with_group_aggregates
from funnelwright.operators.totals import sums
from funnelwright.sources.workspace import materialize


def find_linked_groups(
    pairs: DataFrame,
    member_col: str,
    link_col: str,
    member_metrics: DataFrame | None = None,
) -> DataFrame:
    """Return one row per member, with the group of all members connected to it through shared link values.

    ``group`` is the group's smallest member; ``group_members`` and ``group_links`` count its distinct
    members and links. Null links do not connect members. Each measure in ``member_metrics``, which must have
    at most one row per member, is summed over the group as ``group_<measure>``.
    """
    pairs = materialize(pairs.select(member_col, link_col).distinct(), "ties")
    anchors = materialize(_find_link_anchors(pairs, member_col, link_col), "anchors")
    shared_links = anchors.filter(F.col(link_col).isNotNull()).select(
        link_col, F.col(member_col).alias("a")
    )
    roots = connected_components(
        join_dimension(
            pairs.select(link_col, F.col(member_col).alias("b")), shared_links, link_col
        )
    )

    # Most members are isolated and form singleton groups. Only connected members need to be aggregated by group.
    roots = roots.withColumnRenamed("node", member_col)
    link_counts = anchors.select(member_col, "links")
    isolated = join_dimension(link_counts, roots, member_col, "left_anti")
    connected = (
        union_all(roots, join_dimension(link_counts, roots, member_col))
        .groupBy(member_col, "root")
        .agg(*sums("links"))
    )
    if member_metrics is not None:
        isolated, connected = (
            members.join(member_metrics, member_col, "left")
            for members in (isolated, connected)
        )

    measures = [name for name in isolated.columns if name != member_col]
    totals = {f"group_{name}": ("sum", name) for name in measures}
    groups = with_group_aggregates(
        connected,
        ["root"],
        member_col,
        group=("min", member_col),
        group_members=("count", member_col),
        **totals,
    )
    singletons = isolated.select(
        member_col, F.col(member_col).alias("group"), F.lit(1), *measures
    )
    return fill_nulls_with_zero(
        groups.select(member_col, "group", "group_members", *totals).union(singletons),
        totals,
    )


def _find_link_anchors(pairs: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Count links by their anchor (smallest member), keeping a separate row for each link with multiple members.

    Connecting the other members to the anchor takes one edge per member rather than one per pair. Each link is
    counted at exactly one member, so the counts are additive across a group.
    """
    null_link_key = F.when(F.col(link_col).isNull(), F.col(member_col))
    links = pairs.groupBy(link_col, null_link_key).agg(
        F.min(member_col).alias("first"), F.max(member_col).alias("last")
    )
    shared_link = F.when(F.col("first") != F.col("last"), F.col(link_col))
    return links.groupBy(
        F.col("first").alias(member_col), shared_link.alias(link_col)
    ).agg(F.count(link_col).alias("links"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to a ``root`` that identifies its component, ignoring self-loops."""
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_roots(edges, len(mappings)), "merges"))
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = materialize(_relabel_nodes(mapping, "root", roots), "roots")
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _choose_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``root`` it merges into: the lowest-ranked of itself and its neighbours.

    Even iterations rank by value, which collapses a star centred on its smallest node in one step. Odd iterations rank
    by hash, which also contracts sorted chains. Hashes replace random numbers to keep task retries deterministic.
    """

    def rank(node_col: str) -> Column:
        return F.struct(
            (
                F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.lit(0)
            ).alias("draw"),
            F.col(node_col).alias("id"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank("a"), rank("b")).alias("rank"),
    )
    return endpoints.groupBy("node").agg(F.min("rank")["id"].alias("root"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmapped nodes unchanged."""
    joined = join_dimension(
        df,
        mapping.select(F.col("node").alias(node_col), F.col("root").alias("_into")),
        node_col,
        "left",
    )
    return joined.withColumn(node_col, F.coalesce("_into", node_col)).select(df.columns)
