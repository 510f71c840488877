"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles and adaptive multi-match prefixes.

Document pairs are never materialized as rows. Sets that share a prefix token form a group (``family``), which is
partitioned into cells of bounded size. Spark joins the cells on their prefix tokens. In each pair of cells with enough
matches, the larger is the ``host`` and the smaller is the ``guest``. Each task filters and verifies the pairs between
one host and a cell-sized batch of guests, and returns one edge per document.

A family that spans multiple cells is first compared against just one of them. Sets that link to the same cluster in
that cell form a ``core``. Cells of the same core need no comparison, so cost grows linearly with the size of a large
group of near-duplicates.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.frames import unwrap_rows, join_results, wrap_rows
from funnelwright.llm.prefixes import (
    PREFIXED_SETS_SCHEMA,
    find_similar_pairs,
    with_prefixes,
)
from funnelwright.llm.shingle_sets import ShingleSets
from funnelwright.operators.components import connected_components
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import explode_variants
from funnelwright.sources.workspace import materialize

# Approximate upper bounds on the number of sets and tokens per cell.
SETS_PER_CELL = 512
TOKENS_PER_CELL = 500_000


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per integer id, with ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component. Each document is represented by its set
    of distinct ``width``-word shingles, with A-Z lowercased, compared by 64-bit hash. A shorter text is one shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold``. ``count_links`` adds ``n_links``,
    the number of documents that each one links to. This requires verifying every pair of non-identical
    near-duplicates, in blocks, which clustering alone does not.

    Null and blank texts have no shingles and link to nothing, not even each other. Long texts are not truncated. Rows
    with the same id are treated as one document, using the text with the lowest hash. Rows with a null id are dropped,
    other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    corpus = ShingleSets.of(texts.filter(F.col("doc_id").isNotNull()), width)
    sets = materialize(
        corpus.with_tokens(
            partial(with_prefixes, min_similarity), PREFIXED_SETS_SCHEMA
        ),
        "sets",
    )

    cells = _assign_cells(sets.withColumn("core", F.lit(None).cast("long")))
    if not count_links:
        first_cell_pairs = cells.filter(F.col("parts") > 1).selectExpr(
            "first_cell AS host", "cell AS guest", "1 AS load"
        )
        cores = _meet(
            cells,
            first_cell_pairs,
            partial(_link_to_core_clusters, min_similarity),
            "doc_id long, core long",
        )
        cells = _assign_cells(join_dimension(sets, cores, "doc_id", "left"))
    links = _meet(
        cells,
        _find_candidate_cell_pairs(cells),
        partial(_link_similar_sets, min_similarity),
        "doc_id long, reached long, links long",
    )

    edges = (
        links.select("doc_id", "reached")
        .union(cells.select("doc_id", "core"))
        .toDF("a", "b")
    )
    members = join_dimension(
        corpus.members, _find_component_min_ids(edges), "original", "left"
    )
    output_cols = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("smallest", "original").alias("component_id"),
    ]
    if not count_links:
        return members.select(output_cols)
    link_counts = links.groupBy(F.col("doc_id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return join_dimension(members, link_counts, "original", "left").select(
        *output_cols, n_links.alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows with the same id are deduplicated to the one whose text was compared. Rows with a null id or no words are kept.
    Long texts are not truncated, input column names cannot collide with internal ones, and empty input returns an
    empty result.
    """
    wrapped_docs = wrap_rows(
        docs, doc_id=F.col(id_col).cast("long"), text=F.col(text_col)
    )
    clusters = cluster_near_duplicates(wrapped_docs, width=width, threshold=threshold)
    near_duplicate_ids = clusters.filter(
        F.col("doc_id") != F.col("component_id")
    ).select("doc_id")
    retained_docs = join_results(
        wrapped_docs, near_duplicate_ids, ["doc_id"], "left_anti"
    )

    non_unique_ids = materialize(
        wrapped_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "shared-ids",
    )
    if non_unique_ids.isEmpty():
        return unwrap_rows(retained_docs)
    canonical_row = F.min_by(
        "row", F.struct(F.xxhash64("text"), F.to_json("row"))
    ).alias("row")
    deduplicated_docs = (
        join_dimension(retained_docs, non_unique_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row)
    )
    return unwrap_rows(
        join_dimension(retained_docs, non_unique_ids, "doc_id", "left_anti")
        .select("row")
        .union(deduplicated_docs.select("row"))
    )


def _cell_load() -> Column:
    """Return an aggregate expression for the fractional number of cells needed to hold a group's sets."""
    return F.greatest(F.count("*") / SETS_PER_CELL, F.sum("size") / TOKENS_PER_CELL)


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Hash-partition the sets of each (family, core) block into as many ``parts`` as needed, each one a ``cell``."""
    sets = sets.withColumn("block", F.xxhash64("family", "core"))
    oversized_blocks = (
        sets.groupBy("block")
        .agg(F.ceil(_cell_load()).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    return join_dimension(
        sets, materialize(oversized_blocks, "crowded"), "block", "left"
    ).withColumns(
        {
            "cell": F.xxhash64("block", salt),
            "first_cell": F.xxhash64("block", F.lit(0).cast("long")),
        }
    )


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the cell pairs with enough prefix matches for at least one of their sets, except pairs within a core.

    The larger cell of each pair is the ``host``, and ``load`` is the load of the smaller cell, the ``guest``.
    """
    tokens = F.posexplode(F.slice("tokens", 1, F.col("probed"))).alias("place", "token")
    prefixes = cells.select("cell", "core", "matches", "indexed", tokens)
    postings = prefixes.groupBy("token", "cell", F.struct("core").alias("party")).agg(
        F.min("matches").alias("matches"),
        F.max(F.col("place") < F.col("indexed")).alias("is_indexed"),
    )
    postings = materialize(postings, "postings")
    probes = postings.select(
        "token",
        F.col("cell").alias("prober"),
        F.col("matches").alias("wanted"),
        "party.core",
    )
    index = postings.filter("is_indexed")

    # Join each probe to the distinct cores ("party") with its token first, so pairs within a core are never generated.
    candidate_cores = probes.join(
        index.select("token", "party").distinct().hint("rebalance"), "token"
    )
    candidate_cores = candidate_cores.filter(
        F.coalesce(F.col("core") != F.col("party.core"), F.lit(True))
    )
    has_enough_matches = F.count("*") >= F.min(F.least("wanted", "matches"))
    pairs = (
        candidate_cores.join(index, ["token", "party"])
        .groupBy("prober", "cell")
        .agg(has_enough_matches.alias("enough"))
        .filter("enough")
    )

    cell_loads = materialize(
        cells.groupBy("cell").agg(
            F.struct(_cell_load().alias("load"), "cell").alias("own")
        ),
        "loads",
    )
    pairs_with_loads = join_dimension(
        join_dimension(pairs, cell_loads, "cell"),
        cell_loads.toDF("prober", "other"),
        "prober",
    )
    host = F.greatest("own", "other")
    guest = F.least("own", "other")
    return pairs_with_loads.select(
        host["cell"].alias("host"),
        guest["cell"].alias("guest"),
        guest["load"].alias("load"),
    )


def _meet(
    cells: DataFrame,
    pairs: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each host cell and its guests in roughly cell-sized batches, and materialize the result."""

    def compare_batch(sets: pa.Table) -> pa.Table:
        return compare(
            sets.filter(pc.equal(sets["cell"], sets["host"])),
            sets.filter(sets["is_guest"]),
        )

    distinct_pairs = materialize(pairs.distinct(), "visits")
    batch_counts = distinct_pairs.groupBy("host").agg(
        F.ceil(F.sum(F.col("load").cast("decimal(20,9)"))).alias("sittings")
    )
    batched_pairs = join_dimension(distinct_pairs, batch_counts, "host").withColumn(
        "sitting", F.pmod("guest", F.col("sittings").cast("long"))
    )
    roles = [
        {"cell": F.col(role), "is_guest": F.lit(role == "guest")}
        for role in ("host", "guest")
    ]
    batch_assignments = explode_variants(
        batched_pairs, ["host", "sitting"], roles
    ).groupBy("host", "sitting", "cell")
    batch_assignments = materialize(
        batch_assignments.agg(F.max("is_guest").alias("is_guest")), "seats"
    )
    sets = cells.select(
        "cell", "doc_id", "size", "copies", "tokens", "matches", "probed"
    )
    batches = join_dimension(sets, batch_assignments, "cell").groupBy("host", "sitting")
    return materialize(batches.applyInArrow(compare_batch, schema), "met")


def _propagate_min_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest reachable id for each node on both sides of a bipartite adjacency matrix."""
    max_id = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], max_id).min(axis=0, initial=max_id),
        )
        next_left = np.minimum(
            left, np.where(adjacency, right, max_id).min(axis=1, initial=max_id)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _link_to_core_clusters(
    threshold: Fraction, first_cell: pa.Table, guests: pa.Table
) -> pa.Table:
    """Return the guests linked to a cluster covering at least 10% of the first cell, with that cluster's smallest id."""
    ids = first_cell["doc_id"].to_numpy()
    cluster_ids, _ = _propagate_min_ids(
        find_similar_pairs(threshold, first_cell, first_cell), ids, ids
    )
    _, cluster_indices, cluster_sizes = np.unique(
        cluster_ids, return_inverse=True, return_counts=True
    )
    guest_indices, match_indices = np.nonzero(
        find_similar_pairs(threshold, guests, first_cell)
        & (10 * cluster_sizes[cluster_indices] >= len(ids))
    )
    guest_indices, first_indices = np.unique(guest_indices, return_index=True)
    return pa.table(
        {
            "doc_id": guests["doc_id"].to_numpy()[guest_indices],
            "core": cluster_ids[match_indices[first_indices]],
        }
    )


def _link_similar_sets(
    threshold: Fraction, host: pa.Table, guests: pa.Table
) -> pa.Table:
    """Return the smallest reachable id (``reached``) and number of ``links`` for each set linked to the other side.

    The host cell may also appear among the guests, in which case its sets are counted once, on the host side.
    """
    ids = host["doc_id"].to_numpy(), guests["doc_id"].to_numpy()
    adjacency = find_similar_pairs(threshold, host, guests)
    min_ids = np.concatenate(_propagate_min_ids(adjacency, *ids))
    non_self_links = adjacency & np.not_equal.outer(*ids)
    link_counts = np.concatenate(
        [
            non_self_links @ guests["copies"].to_numpy(),
            host["copies"].to_numpy() @ non_self_links,
        ]
    )
    doc_ids, first_indices = np.unique(np.concatenate(ids), return_index=True)
    return pa.table(
        {
            "doc_id": doc_ids,
            "reached": min_ids[first_indices],
            "links": link_counts[first_indices],
        }
    ).filter(link_counts[first_indices] > 0)


def _find_component_min_ids(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (``original``) to the ``smallest`` id in its connected component."""
    roots = connected_components(edges)
    min_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("smallest")), "smallest"
    )
    return materialize(
        join_dimension(roots, min_ids, "root").select(
            F.col("node").alias("original"), "smallest"
        ),
        "classes",
    )
