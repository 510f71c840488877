"""Audit formatted conversations by parsing them back, to verify that the formatted text matches the source turns."""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelwright.llm.chat import DEFAULT_TEMPLATE, ChatTemplate

_ROWS_PER_BATCH = 1024


def compute_conversation_digests(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_turns`` on the template markers and return one digest row per conversation.

    ``n_turns`` counts the parsed turns, so an injected turn is detectable. ``turns_sha256`` hashes each role and text,
    each followed by a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.
    ``formatted_chars`` is the length of the formatted text. ``in_order`` is true if every turn is in a valid order, and
    ``accepted`` is true if the role state machine also ends in a final state.

    A digest cannot be merged from partial results, so each conversation, however long, streams through a single task
    one turn at a time. Nulls, ties and duplicate rows are left as ``format_turns`` produced them. Empty input returns
    an empty result.
    """
    schema = StructType.fromDDL(
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean, accepted boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (conv_id, *_digest_conversation(template, conv_rows))
            for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    sort_keys = [
        F.asc_nulls_last("turn"),
        "role",
        template.unescaped(F.col("segments")[1]["text"]),
    ]
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *sort_keys
    )
    loss_text = template.unescaped(
        F.array_join(F.filter("segments", lambda segment: segment["loss"])["text"], "")
    )
    formatted_text = F.array_join("segments.text", "").alias("written")
    return sorted_turns.select(
        "conv_id", "in_order", formatted_text, loss_text.alias("learned")
    ).mapInArrow(digest_partition, schema)


def _digest_conversation(template: ChatTemplate, rows: Iterator[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    totals = Counter()

    def iter_formatted_turns() -> Iterator[str]:
        for row in rows:
            loss_hash.update(row["learned"].encode())
            totals.update(
                learned=len(row["learned"]),
                written=len(row["written"]),
                refused=not row["in_order"],
            )
            yield row["written"]

    n_turns, role = 0, None
    for n_turns, (role, text) in enumerate(
        template.read(iter_formatted_turns()), start=1
    ):
        turns_hash.update(f"{role}\n{text}\n".encode())
    validity_flags = (
        not totals["refused"],
        not totals["refused"] and role in template.final,
    )
    return (
        n_turns,
        turns_hash.hexdigest(),
        totals["learned"],
        loss_hash.hexdigest(),
        totals["written"],
        *validity_flags,
    )
