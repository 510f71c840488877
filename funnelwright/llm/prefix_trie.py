"""Prefix trie of conversations, with the tokens saved by encoding each shared prefix once.

Identical conversations are first deduplicated into weighted sequences, each with the list of conversations that end
there. An anti-join finds the leaves by dropping sequences that are proper prefixes of others. Every node metric is
then a sum over sequence prefixes, so no level-by-level traversal is needed.

A prefix is identified by its length and a 128-bit fingerprint: the XOR of the hashes of each turn and its position.
Texts are hashed once and never shuffled. Long or frequent conversations are never collected into a single row or task.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.numbers import coalesce_zero
from funnelwright.llm.tokens import WHITESPACE_TOKEN, count_matches
from funnelwright.operators.reshape import union_all
from funnelwright.sources.workspace import materialize, releasing

# Conversations are processed in buckets of this many turn numbers, and end lists in blocks of this many ids.
TURNS_PER_STRETCH = 1024
IDS_PER_BLOCK = 4096

# Skew threshold: a parent is broadcast if its children exceed this fraction of all nodes. The number of such parents
# is always below the denominator, which bounds the broadcast size.
_CROWDED = 1 / 16_384

_ROWS_PER_BATCH = 4096
_NODE_KEY = ["conv_id", "depth"]


class ConversationTrie(NamedTuple):
    """A trie whose nodes are keyed by ``conv_id`` (the smallest id among the node's conversations) and ``depth``.

    ``nodes`` also has ``parent_conv_id`` (null at the root) and the counts of conversations, children and subtree
    leaves: ``n_convs``, ``n_children`` and ``n_leaves``. ``saved_tokens`` is the subtree sum of the word count of each
    node's last text times ``n_convs - 1``. ``ends`` lists the ``conv_ids`` that end at each node, in sorted blocks.
    """

    nodes: DataFrame
    ends: DataFrame


def with_turn_depth(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add ``depth``: the 1-based row number per ``conv_id``, ordered by ``turn`` (nulls first) and ``tiebreakers``."""
    bucket = F.coalesce(F.floor(F.col("turn") / TURNS_PER_STRETCH), F.lit(-(1 << 63)))
    return _with_running_aggregates(
        turns, bucket, ["turn", *tiebreakers], F.sum, operator.add, depth=F.lit(1)
    )


@releasing
def conversation_trie(
    conversations: DataFrame, turnless: DataFrame | None = None
) -> ConversationTrie:
    """Build a trie, one node per distinct prefix, from rows of integer ``conv_id``, ``turn``, ``role`` and ``text``.

    ``turnless`` optionally lists additional ``conv_id`` values. Those that have no turns end at the root.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers sort first. Ties are
    broken by role and then by text digest, and a duplicate row counts as a separate turn. Rows with a null ``conv_id``
    are dropped and other columns are ignored. With no conversations there are no nodes, not even a root.
    """
    steps = materialize(_steps(conversations, turnless), "steps")
    fingerprints = steps.groupBy("conv_id").agg(F.max("prefix").alias("whole"))
    blocks = fingerprints.groupBy(
        "whole",
        F.call_function("div", F.col("conv_id"), F.lit(IDS_PER_BLOCK)).alias("block"),
    )
    end_lists = materialize(
        blocks.agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids")), "ends"
    )
    sequences = end_lists.groupBy("whole").agg(
        F.min(F.get("conv_ids", 0)).alias("conv_id"),
        F.sum(F.size("conv_ids")).alias("weight"),
    )

    prefixes = materialize(steps.join(sequences, "conv_id"), "prefixes")
    proper_prefixes = prefixes.select(F.col("parent").alias("whole")).distinct()
    leaves = sequences.join(proper_prefixes, "whole", "left_anti").select(
        "conv_id", F.col("whole.depth").alias("depth")
    )
    nodes = materialize(_build_nodes(prefixes), "nodes")

    node_stats = _with_parents(nodes).join(
        _aggregate_subtrees(prefixes, nodes, leaves), "prefix"
    )
    return ConversationTrie(
        node_stats.select(
            *_NODE_KEY,
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        end_lists.withColumnRenamed("whole", "prefix")
        .join(nodes, "prefix")
        .select(*_NODE_KEY, "conv_ids"),
    )


def with_end_digests(trie: ConversationTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``: the digest of the sorted, comma-joined ids (if any) that end there.

    Partial digests cannot be merged, so all blocks of a node are streamed through a single task, one at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in zip(*batch.to_pydict().values())
        )
        digests = (
            (*node, _digest_blocks(group))
            for node, group in groupby(blocks, operator.itemgetter(0, 1))
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*rows))), [*_NODE_KEY, "ends_sha256"]
            )

    sorted_ends = trie.ends.repartition(*_NODE_KEY).sortWithinPartitions(
        *_NODE_KEY, F.get("conv_ids", 0)
    )
    serialized = sorted_ends.select(
        *_NODE_KEY,
        F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"),
    )
    digests = serialized.mapInArrow(
        digest_partition, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, _NODE_KEY, "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _digest_blocks(blocks: Iterator[tuple]) -> str:
    digest = sha256()
    for i, (*_, ids) in enumerate(blocks):
        digest.update(f"{',' if i else ''}{ids}".encode())
    return digest.hexdigest()


def _with_running_aggregates(
    df: DataFrame,
    bucket: Column,
    order_by: list,
    agg_fn: Callable,
    merge_fn: Callable,
    **values: Column,
) -> DataFrame:
    """Add running aggregates per ``conv_id`` by merging the within-bucket result with the total of earlier buckets."""
    df = df.withColumn("stretch", bucket)
    key = ["conv_id", "stretch"]
    carry_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = df.groupBy(key).agg(
        *(agg_fn(value).alias(name) for name, value in values.items())
    )
    carries = totals.select(
        *key,
        F.struct(
            *(agg_fn(name).over(carry_window).alias(name) for name in values)
        ).alias("carry"),
    )
    bucket_window = (
        Window.partitionBy(key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial = df.withColumns(
        {name: agg_fn(value).over(bucket_window) for name, value in values.items()}
    )
    merged_cols = {
        name: merge_fn(F.col(name), coalesce_zero(F.col("carry")[name]))
        for name in values
    }
    return (
        partial.join(carries.hint("merge"), key)
        .withColumns(merged_cols)
        .drop("stretch", "carry")
    )


def _steps(conversations: DataFrame, turnless: DataFrame | None) -> DataFrame:
    """Return each conversation's ``prefix`` at every depth from 0, with its ``parent`` and last text's ``words``."""
    conv_id = F.col("conv_id").cast("long")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    hashed = conversations.filter(conv_id.isNotNull()).select(
        conv_id,
        "turn",
        role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("said"),
        count_matches(text, WHITESPACE_TOKEN),
    )
    turns = materialize(
        hashed.toDF("conv_id", "turn", "role", "said", "words"), "turns"
    )
    conv_ids = (
        turns.select("conv_id")
        if turnless is None
        else turns.select("conv_id").union(turnless.select(conv_id))
    )
    roots = (
        conv_ids.dropna().distinct().selectExpr("conv_id", "0L AS depth", "0L AS words")
    )

    depth = F.col("depth")
    turn_hashes = {
        half: F.xxhash64(F.lit(half), depth, "said", "role") for half in ("high", "low")
    }
    numbered = materialize(
        union_all(with_turn_depth(turns, ["role", "said"]), roots), "numbered"
    )
    fingerprinted = _with_running_aggregates(
        numbered,
        F.floor(depth / TURNS_PER_STRETCH),
        [depth],
        F.bit_xor,
        _xor,
        **turn_hashes,
    )
    parent_hashes = (
        _xor(F.col(half), value).alias(half) for half, value in turn_hashes.items()
    )
    return fingerprinted.select(
        "conv_id",
        "words",
        F.struct(depth, *turn_hashes).alias("prefix"),
        F.struct((depth - 1).alias("depth"), *parent_hashes).alias("parent"),
    )


def _xor(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(second)


def _build_nodes(prefixes: DataFrame) -> DataFrame:
    """Return one row per distinct prefix, with the tokens ``saved`` at that node, excluding its descendants."""
    weight = F.sum("weight")
    return prefixes.groupBy(
        "prefix", "parent", F.col("prefix.depth").alias("depth")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        weight.alias("n_convs"),
        ((weight - 1) * F.max("words")).alias("saved"),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``, handling skew: the root or a common first turn can be a hot key."""
    child_counts = nodes.groupBy(F.col("parent").alias("prefix")).agg(
        F.count("*").alias("n_children")
    )
    with_counts = materialize(
        nodes.join(child_counts, "prefix", "left").fillna({"n_children": 0}), "branches"
    )
    is_skewed = F.col("n_children") > max(1, _CROWDED * with_counts.count())
    skewed_parents = with_counts.filter(is_skewed).selectExpr(
        "prefix AS parent", "conv_id AS crowded_parent"
    )
    other_parents = with_counts.filter(
        ~is_skewed & (F.col("n_children") > 0)
    ).selectExpr("prefix AS sought", "conv_id AS found")

    # The broadcast join resolves children of skewed parents. They use their own key in the second join to avoid skew.
    broadcast_joined = with_counts.join(F.broadcast(skewed_parents), "parent", "left")
    join_key = F.when(F.col("crowded_parent").isNull(), F.col("parent")).otherwise(
        F.col("prefix")
    )
    joined = broadcast_joined.withColumn("sought", join_key).join(
        other_parents, "sought", "left"
    )
    return joined.withColumn("parent_conv_id", F.coalesce("crowded_parent", "found"))


def _aggregate_subtrees(
    prefixes: DataFrame, nodes: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute ``n_leaves`` and ``saved_tokens`` for each prefix.

    Each node is attributed only to the sequence with its smallest ``conv_id``. The sequences that share a prefix then
    cover, from that depth on, every node of its subtree exactly once.
    """
    steps = prefixes.select("conv_id", F.col("prefix.depth").alias("depth"), "prefix")
    entries = union_all(
        steps, nodes.select(*_NODE_KEY, "saved"), leaves.withColumn("leaf", F.lit(1))
    )
    attributed = entries.groupBy(_NODE_KEY).agg(
        *(F.max(name).alias(name) for name in ("prefix", "saved", "leaf"))
    )
    negated_depth = -F.col("depth")
    metrics = {
        "n_leaves": coalesce_zero("leaf"),
        "saved_tokens": coalesce_zero("saved"),
    }
    bucket = F.floor(negated_depth / TURNS_PER_STRETCH)
    suffix_sums = _with_running_aggregates(
        materialize(attributed, "booked"),
        bucket,
        [negated_depth],
        F.sum,
        operator.add,
        **metrics,
    )
    return suffix_sums.groupBy("prefix").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
