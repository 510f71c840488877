"""Test the conversation trie against a reference built turn by turn. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from funnelwright.llm import prefix_trie
from funnelwright.llm.prefix_trie import conversation_trie, with_end_digests
from tests.llm.corpus import spaced_words
from tests.support.results import in_order, rows
from tests.support.tables import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes = []

    def visit(conv_ids, depth, parent, text):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[
                (
                    conversations[conv_id][depth]
                    if depth < len(conversations[conv_id])
                    else None
                )
            ].append(conv_id)
        terminal_ids = ",".join(map(str, children.pop(None, [])))
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], turn[1])
            for turn, child_ids in children.items()
        ]
        num_leaves = sum(leaves for leaves, _ in child_stats) or 1
        words_saved = (len(conv_ids) - 1) * len(spaced_words(text)) + sum(
            saved for _, saved in child_stats
        )
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(child_stats),
                num_leaves,
                words_saved,
                sha256_hex(terminal_ids),
            )
        )
        return num_leaves, words_saved

    visit(sorted(conversations), 0, None, "")
    return in_order(nodes)


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("finely_cut", [False, True])
def test_nodes_match_reference_trie(spark, monkeypatch, finely_cut):
    if finely_cut:
        for name, value in {
            "TURNS_PER_STRETCH": 2,
            "IDS_PER_BLOCK": 7,
            "_CROWDED": 0.02,
        }.items():
            monkeypatch.setattr(prefix_trie, name, value)
    rng = random.Random(2)
    messages = [
        ("user", "hi there"),
        ("assistant", "hi there"),
        ("user", "a\xa0b c"),
        ("use", "rhi there"),
        (None, None),
    ]
    input_rows = [
        (conv_id, turn, *rng.choices(messages, [8, 2, 1, 1, 1])[0])
        for conv_id in range(-20, 150)
        for turn in rng.sample([None, *range(-5, 9)], rng.randint(1, 5))
    ]
    input_rows += [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id in (200, 201)
        for turn in range(conv_id - 150)
    ]
    input_rows += [(conv_id, 0, "", "long " * 50_000) for conv_id in (202, 203)]
    input_rows += [
        (204, 1, *messages[0]),
        (204, 1, *messages[2]),
        (204, 1, *messages[1]),
        input_rows[0],
        (None, 0, *messages[0]),
    ]

    conversations = defaultdict(list, {-99: [], 999: []})
    for conv_id, _, role, _, text in in_order(
        (*row[:2], row[2] or "", sha256_hex(row[3] or ""), row[3]) for row in input_rows
    ):
        conversations[conv_id].append((role, text or ""))
    del conversations[None]

    turns_df = (
        make_df(spark, TURNS_SCHEMA, input_rows)
        .repartition(3)
        .selectExpr("*", "'rubbish' AS depth", "'rubbish' AS prefix")
    )
    trie = conversation_trie(
        turns_df,
        turnless=make_df(
            spark, "conv_id long", [(-99,), (999,), (999,), (3,), (None,)]
        ),
    )
    assert rows(with_end_digests(trie)) == reference_trie(conversations)
    blocks = [ids for (ids,) in rows(trie.ends, "conv_ids")]
    assert sorted(sum(blocks, [])) == sorted(conversations)
    assert max(map(len, blocks)) < 2 * prefix_trie.IDS_PER_BLOCK
