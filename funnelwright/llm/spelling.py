"""Group spelling variants using a breadth-first search over tries stored as DataFrames.

A search state consists of a word, its ``position``, a trie ``node`` and the number of ``edits`` used so far. At each
level the frontier is joined with that level's edges. A state that reaches a terminal node with exactly one edit
identifies a neighbour.

Three optimisations keep the frontier small without missing any neighbours. First, there is a separate trie per word
length. Second, a single edit leaves one half of a word unchanged, so the search enters forward and reversed tries after
an exactly matching half, where there is little branching (Mihov and Schulz, "Fast approximate search in large
dictionaries", 2004). Third, the tries are path-compressed, so a very long word needs no more levels than a short one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.tokens import ascii_lower
from funnelwright.operators.joins import join_dimension
from funnelwright.operators.reshape import explode_variants, explode_axes, union_all
from funnelwright.sources.workspace import Scratch, materialize, releasing

# Matches a run of ASCII letters and characters in U+00C0-U+00FF, the range that holds Latin-1's accented letters.
LATIN_WORD = r"[A-Za-z\u00C0-\u00FF]+"


def extract_latin_words(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each ``LATIN_WORD`` match in the full text, with A-Z lower-cased.

    Null and empty texts produce no rows. Duplicate rows are not removed, and other columns are ignored.
    """
    words = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LATIN_WORD), 0)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(words).alias("word"))


@releasing
def group_spellings(
    occurrences: DataFrame,
    *,
    word_col: str = "word",
    least_length: int = 5,
    least_count: int = 3,
    ratio: float = 2
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Returns one row per word with at least ``least_length`` code points and ``least_count`` occurrences, counted in
    ``n``. ``n_near`` is the number of its neighbours: words that differ by one inserted, deleted or substituted code
    point. ``form`` is the most frequent neighbour, provided it occurs at least ``ratio`` times as often as the word,
    and ``form_n`` is its count; otherwise both are null. ``root`` is the end of the chain of ``form`` links, or the
    word itself if it has no form.

    Ties between forms are broken by code point order. Every input row counts as an occurrence, including duplicates.
    Null and empty words are dropped, and long words are not truncated. Other columns are ignored, and empty input gives
    an empty result.
    """
    if ratio <= 1 or least_length < 1:
        raise ValueError(
            "a form must be more frequent than its variant, and a word needs at least one letter"
        )
    words = occurrences.select(F.col(word_col).alias("word")).filter(
        F.length("word") >= least_length
    )
    word_counts = (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= least_count)
    )
    vocabulary = materialize(word_counts, "vocabulary")

    sort_key = F.when(
        F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rarity"), "near")
    )
    by_word = union_all(vocabulary, find_one_edit_neighbours(vocabulary)).groupBy(
        "word", "n"
    )
    best_neighbours = by_word.agg(
        F.count("near").alias("n_near"), F.min(sort_key).alias("best")
    )
    meets_ratio = -F.col("best.rarity") >= ratio * F.col("n")
    form_cols = {
        "form": F.when(meets_ratio, F.col("best.near")),
        "form_n": F.when(meets_ratio, -F.col("best.rarity")),
    }
    with_roots = _resolve_roots(
        materialize(best_neighbours.withColumns(form_cols).drop("best"), "forms")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Return one row per ``word`` and ``near`` word at edit distance 1, with their counts ``n`` and ``near_n``.

    Vocabulary words must be distinct and non-empty. A word has at most two neighbours per position and alphabet
    letter, regardless of vocabulary size.
    """
    matches_by_level = []
    frontier = _build_initial_frontier(vocabulary)
    with Scratch() as scratch:
        while not (matches_by_level and frontier.isEmpty()):
            next_states = materialize(
                _advance_frontier(frontier, _build_trie_edges(frontier)), "frontier"
            )
            matches_by_level.append(
                materialize(
                    _select_neighbours(next_states.filter("is_terminal")), "neighbours"
                )
            )
            frontier = next_states.filter("NOT is_terminal").select(frontier.columns)
            scratch.release(frontier, *matches_by_level)
    pairs = reduce(DataFrame.union, matches_by_level).distinct()
    column_orders = [pairs.columns, ["near", "near_n", "word", "n"]]
    return explode_variants(
        pairs,
        [],
        (dict(zip(pairs.columns, map(F.col, order))) for order in column_orders),
    )


def _build_initial_frontier(vocabulary: DataFrame) -> DataFrame:
    """Create forward and reversed start states for each word, positioned after its first half.

    Each word searches the tries for its own length and for one letter less, so only substitutions and deletions are
    needed. An insertion is found as a deletion from the other word.
    """
    trie_sizes = F.array(F.length("word"), F.length("word") - 1)
    states = explode_axes(
        vocabulary, is_reversed=[False, True], size=trie_sizes
    ).filter("size > 0")
    word = _reverse_if(F.col("word"), F.col("is_reversed"))
    prefix_length = F.shiftright(F.col("size") + F.col("is_reversed").cast("int"), 1)
    node = F.struct("is_reversed", "size", F.left(word, prefix_length).alias("path"))
    return states.select(
        word.alias("word"),
        "n",
        prefix_length.alias("position"),
        node.alias("node"),
        F.lit(0).alias("edits"),
    )


def _build_trie_edges(frontier: DataFrame) -> DataFrame:
    """Build the next level of edges from the states that have no edits and are in the trie for their own length.

    An edge's ``label`` is the longest common prefix of the minimum and maximum suffixes below it, which every suffix
    that sorts between them also shares.
    """
    exact_states = frontier.filter(
        (F.col("edits") == 0) & (F.length("word") == F.col("node.size"))
    )
    suffix = F.substr("word", F.col("position") + 1)
    branches = exact_states.groupBy("node", F.left(suffix, F.lit(1)).alias("letter"))
    suffix_ranges = branches.agg(
        F.min(suffix).alias("low"),
        F.max(suffix).alias("high"),
        F.max("n").alias("near_n"),
    )
    char_matches = F.zip_with(
        F.split("low", ""), F.split("high", ""), lambda low, high: low == high
    )
    common_prefix = F.left(
        "low", (F.array_position(char_matches, False) - 1).cast("int")
    )
    is_terminal = F.col("low") == F.col("high")
    label = F.when(is_terminal, F.col("low")).otherwise(common_prefix)
    return suffix_ranges.select(
        "node", label.alias("label"), is_terminal.alias("is_terminal"), "near_n"
    )


def _advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every outgoing edge that it matches with at most one edit in total.

    For two words of equal length, only the one that sorts first applies an edit, as the other would find the same pair.
    """
    label = F.col("label")
    position = F.col("position")
    length_diff = F.length("word") - F.col("node.size")
    is_exact = F.substr("word", position + 1, F.length(label)) == label
    segment = F.substr("word", position + 1, F.length(label) + length_diff)
    is_edit = (
        (F.col("edits") == 0)
        & ((length_diff == 1) | (segment < label))
        & (F.levenshtein(segment, label, 1) == 1)
    )
    # An exact match of an entire shorter word costs one edit: deleting the longer word's last letter.
    edit_cost = (
        F.when(~is_exact, 1)
        .when(F.col("is_terminal") & (F.col("edits") == 0), length_diff)
        .otherwise(0)
    )
    transitions = frontier.join(edges.hint("shuffle_hash"), "node").filter(
        is_exact | is_edit
    )
    return transitions.select(
        "word",
        "n",
        (position + F.length(label) + edit_cost * length_diff).alias("position"),
        F.col("node").withField("path", F.concat("node.path", label)).alias("node"),
        (F.col("edits") + edit_cost).alias("edits"),
        "is_terminal",
        "near_n",
    ).filter("edits = 1 OR NOT is_terminal")


def _select_neighbours(terminal_states: DataFrame) -> DataFrame:
    word, neighbour = (
        _reverse_if(F.col(name), F.col("node.is_reversed"))
        for name in ("word", "node.path")
    )
    return terminal_states.select(
        word.alias("word"), "n", neighbour.alias("near"), "near_n"
    )


def _reverse_if(word: Column, is_reversed: Column) -> Column:
    return F.when(is_reversed, F.reverse(word)).otherwise(word)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping over ``form`` links. Counts increase along a chain, so there are no cycles."""
    ancestors = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = join_dimension(
            ancestors, ancestors.toDF("root", "further"), "root", "left"
        )
        next_hops = materialize(joined, "roots")
        ancestors = next_hops.select(
            "word", F.coalesce("further", "root").alias("root")
        )
        if next_hops.filter(F.col("further").isNotNull()).isEmpty():
            return join_dimension(forms, ancestors, "word", "left").withColumn(
                "root", F.coalesce("root", "word")
            )
