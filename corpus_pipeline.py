"""Training corpus pipeline: language filtering, deduplication, benchmark decontamination, source mixing and sharding.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory holding its auxiliary tables.
Every stage processes long texts without truncation, returns an empty DataFrame for empty input, and passes extra
columns through unchanged regardless of name. Only the last stage overwrites existing ``shard`` and ``slot`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.llm.decontamination import remove_contaminated
from funnelwright.llm.frames import unwrap_rows, wrap_rows
from funnelwright.llm.jaccard import drop_near_duplicates
from funnelwright.llm.jobs import (
    read_corpus_table,
    mix_documents,
    prose_quality_weight,
    shard_documents,
)
from funnelwright.llm.language import identify_language, train_language_model
from funnelwright.llm.mixing import explode_copies
from funnelwright.llm.tokens import WHITESPACE_TOKEN, count_matches
from funnelwright.sources.workspace import Scratch, materialize

# Low enough to keep one- or two-word texts that are valid in several languages.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    Null and empty texts, and texts with no letters, are dropped; if no document is labelled, all rows are. Null labels
    and ids are allowed, texts tied between a few languages are kept, and duplicate rows are kept or dropped together.
    """
    scored_df = identify_language(
        wrap_rows(docs, text=F.col("text")), train_language_model(docs)
    )
    return unwrap_rows(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Rows with a null id or no words are always kept. If several rows share an id, one is kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item.

    Matching uses only the text, so null and duplicate ids have no effect. Null and empty texts are kept.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting zero, one or two copies of each.

    A null source is treated as a separate source, and a null text has zero words. Duplicate rows are sampled together.
    """
    wrapped_df = wrap_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    text = F.col("text")
    return unwrap_rows(
        explode_copies(
            mix_documents(
                wrapped_df,
                count_matches(text, WHITESPACE_TOKEN),
                prose_quality_weight(text),
            )
        )
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, and sort by those columns.

    Copies of the same document are assigned independently. Identical texts with different ids, including null and
    empty texts, are ordered by id, nulls first.
    """
    return shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to the shared directory.

    After each write, this run's earlier intermediate data is released, so only the final output remains.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
            scratch.release(docs)
    return docs
