"""Jobs that run each operator with its production settings on the full tables of a corpus folder.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``. Each
job returns one row per document, page, word or conversation with the operator's results. Rewritten texts are reported
as digests.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.llm.chat import format_turns
from funnelwright.llm.chat_audit import compute_conversation_digests
from funnelwright.llm.decontamination import find_contamination
from funnelwright.llm.frames import unwrap_rows, wrap_rows
from funnelwright.llm.jaccard import cluster_near_duplicates
from funnelwright.llm.language import identify_language, train_language_model
from funnelwright.llm.mentions import PII_KINDS
from funnelwright.llm.mixing import assign_cyclic_weights, mix_sources
from funnelwright.llm.page_differencing import extract_main_text
from funnelwright.llm.personal_data import find_personal_data
from funnelwright.llm.prefix_trie import conversation_trie, with_end_digests
from funnelwright.llm.quality import (
    SYMBOL_PATTERN,
    score_quality,
    train_quality_model,
    with_statistics,
)
from funnelwright.llm.sharding import assign_shards
from funnelwright.llm.spelling import group_spellings, extract_latin_words
from funnelwright.llm.substrings import remove_repeated_passages
from funnelwright.llm.tokens import WHITESPACE_TOKEN, count_matches
from funnelwright.llm.toxicity import score_toxicity, train_toxicity_model
from funnelwright.sources.workspace import materialize, releasing

NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

# Source weights, assigned cyclically in source name order, and the size of the mix relative to the corpus.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Favour recall: missing a toxic document costs more than dropping a clean one.
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's equivalent DuckDB query over views named after the tables, or None if it has no SQL form."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text("utf-8") if path.exists() else None


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def stored_size_bytes(text: Column) -> Column:
    """Return a document's size in a shard, including the per-row overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def shard_documents(docs: DataFrame) -> DataFrame:
    """Assign documents to shards in hash order, which interleaves the sources.

    The hash covers the text and the row number among rows with the same id and text. Copies of an upsampled document
    are therefore placed independently and do not appear consecutively during training.
    """
    rows = wrap_rows(
        docs,
        doc_id=F.col("doc_id"),
        text_hash=F.xxhash64("text"),
        size=stored_size_bytes(F.col("text")),
    )
    copy_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy("size")
    )
    keyed = rows.withColumn("order", F.xxhash64("text_hash", copy_number))
    sharded = assign_shards(
        keyed, [F.col("order"), F.col("doc_id")], F.col("size"), NUM_SHARDS
    )
    return unwrap_rows(sharded, shard=F.col("shard"), slot=F.col("slot"))


def prose_quality_weight(text: Column) -> Column:
    """Return a sampling weight that is 1 for text without symbols and 0.5 when 2% of the characters are symbols."""
    return 1 / (
        1
        + 50
        * count_matches(text, SYMBOL_PATTERN)
        / F.greatest(F.length(text), F.lit(1))
    )


def mix_documents(docs: DataFrame, size: Column, quality: Column) -> DataFrame:
    """Mix documents using the production weights and budget."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, size, quality, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS
    )


@releasing
def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its cluster at a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_corpus_table(spark, folder, "documents"))


@releasing
def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot across 40 shards of roughly equal byte size.

    ``law`` names the metric the shards are balanced on. ``grown_shard`` is null because adding a shard would move
    every boundary.
    """
    text = F.col("text")
    metadata = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        stored_size_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("order"),
    )
    sharded = assign_shards(
        materialize(metadata, "manifest"),
        [F.col("order"), F.col("doc_id")],
        F.col("size"),
        NUM_SHARDS,
    )
    return sharded.drop("order").withColumn("grown_shard", F.lit(None).cast("int"))


@releasing
def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    matches = find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


@releasing
def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language. 25% are ``held_out`` from training to measure accuracy."""
    held_out = is_held_out(F.col("doc_id"))
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return identify_language(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    ).drop("text", "lang")


@releasing
def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, its length, and the counts of lines removed as template and based on markup."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", length, "n_shared", "n_set_apart")


@releasing
def mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a mix of 1.5x the corpus, capped at two epochs."""
    text = F.col("text")
    doc_stats = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        count_matches(text, WHITESPACE_TOKEN).alias("size"),
        prose_quality_weight(text).alias("quality"),
    )
    plan = mix_documents(
        materialize(doc_stats, "sizes"), F.col("size"), F.col("quality")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


@releasing
def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicate 35-word passages and a digest of the text left."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


@releasing
def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and digest of known-format PII, plus all detected spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


@releasing
def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the trees trained on ``labels``."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    doc_stats = materialize(with_statistics(docs).drop("text"), "statistics")
    scored = score_quality(
        doc_stats,
        train_quality_model(doc_stats, read_corpus_table(spark, folder, "labels")),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


@releasing
def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation as parsed back from its training text, and whether its role order is ``accepted``."""
    return compute_conversation_digests(
        format_turns(read_corpus_table(spark, folder, "conversations"))
    )


@releasing
def spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to the more frequent word it likely misspells."""
    return group_spellings(
        extract_latin_words(read_corpus_table(spark, folder, "documents"))
    )


@releasing
def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label. 25% are ``held_out`` from training."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"))
    model = train_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


@releasing
def shared_prefix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix and the number of words saved by encoding its subtree only once."""
    return with_end_digests(
        conversation_trie(read_corpus_table(spark, folder, "conversations"))
    )
