"""Test the edit-distance join against a brute-force comparison of all pairs."""

import random
import re
from functools import cache

import pytest

from funnelwright.operators import near_names
from funnelwright.operators.near_names import edit_distance_join
from tests.support.results import in_order, rows
from tests.support.tables import make_df

NAMES_SCHEMA = "kind string, name string"


@cache
def edits(first: str, second: str) -> int:
    if not first or not second:
        return len(first + second)
    substitution_cost = edits(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost, edits(first[1:], second) + 1, edits(first, second[1:]) + 1
    )


def brute_force_matches(queries, candidates, max_distance):
    queries, candidates = (
        {names for names in side if None not in names} for side in (queries, candidates)
    )
    pairs = (
        (*query, *candidate, sum(map(edits, query, candidate)))
        for query in queries
        for candidate in candidates
    )
    return in_order(pair for pair in pairs if pair[-1] <= max_distance)


def generate_misspelled_names(seed: int, count: int = 120) -> list[tuple]:
    """Generate synthetic names a few edits from shared base names, including empty and non-BMP strings."""
    rng = random.Random(seed)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", "é", "𝛑"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    base_names = (
        ["", "ab", "core"],
        ["", "a", "abab", "été | 𝛑 search 10", "aaaaaaaa"],
    )
    names = [
        tuple(add_typos(rng.choice(choices)) for choices in base_names)
        for _ in range(count)
    ]
    return [*names, *names[:5], (None, "a"), ("ab", None)]


@pytest.mark.parametrize(
    ("limit", "tile"), [(0, 2048), (1, 2048), (3, 2048), (3, 4), (5, 2048)]
)
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, limit, tile):
    monkeypatch.setattr(near_names, "NAMES_PER_TILE", tile)
    queries = generate_misspelled_names(1)
    candidates = generate_misspelled_names(2)
    joined_df = edit_distance_join(
        make_df(spark, NAMES_SCHEMA, queries),
        make_df(spark, NAMES_SCHEMA, candidates),
        ["kind", "name"],
        limit,
    )
    assert rows(joined_df) == brute_force_matches(queries, candidates, limit) != []


def test_top_k_ranking_avoids_cross_join_and_limits_before_shuffle(spark, capsys):
    queries = generate_misspelled_names(3)
    candidates = generate_misspelled_names(4)
    joined_df = edit_distance_join(
        make_df(spark, NAMES_SCHEMA, queries),
        make_df(spark, NAMES_SCHEMA, candidates),
        ["kind", "name"],
        3,
        2,
    )
    matches_by_query = {}
    for pair in sorted(
        brute_force_matches(queries, candidates, 3), key=lambda pair: pair[:1:-1]
    ):
        matches_by_query.setdefault(pair[:2], []).append(pair)
    assert rows(joined_df) == in_order(
        (*pair, rank)
        for matches in matches_by_query.values()
        for rank, pair in enumerate(matches[:2], 1)
    )
    joined_df.explain()
    plan = capsys.readouterr().out
    assert re.search("WindowGroupLimit .* Partial", plan) and not re.search(
        "CartesianProduct|NestedLoop", plan
    )


def test_single_column_join_handles_long_names(spark):
    name = "campaign " * 2000
    queries_df, candidates_df = (
        make_df(spark, "name string", [(text,)]) for text in (f"x{name}", f"{name}y")
    )
    assert rows(
        edit_distance_join(queries_df, candidates_df, ["name"], 2), "distance"
    ) == [(2,)]
    assert edit_distance_join(queries_df, candidates_df.limit(0), ["name"], 2).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        edit_distance_join(queries_df, candidates_df, ["name"], -1)
