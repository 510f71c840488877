"""Ordered keyword rules that map campaign themes to products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.columns import first_match
from funnelwright.operators.filters import filter_not_null
from funnelwright.operators.joins import join_dimension
from funnelwright.sources.workspace import materialize

# Maximum number of rules to inline as a single expression. Larger rule tables use a join, with the same result.
INLINE_RULES = 128

# Length of the term prefix used as a join key. A rule is evaluated only against themes that contain its prefix.
_PREFIX_LENGTH = 3


class ThemeRules:
    """Labels leads by ``first_theme``, scanning only the input rows and only once."""

    def __init__(self, theme_rules: DataFrame) -> None:
        self._table = theme_rules
        self._first = theme_rules.orderBy("rule_order", "rule_label", "family").take(
            INLINE_RULES + 1
        )

    def label(self, leads: DataFrame, rule_set: str, **columns: str) -> DataFrame:
        """Add columns with the ``rule_label`` or ``family`` of the first matching rule, or null if none matches."""
        if len(self._first) > INLINE_RULES:
            materialized_leads = materialize(leads, "themed")
            labels = find_first_matching_rules(
                materialized_leads, self._table.filter(F.col("rule_set") == rule_set)
            )
            labels = labels.select(
                "first_theme",
                *(F.col(field).alias(name) for name, field in columns.items()),
            )
            return join_dimension(
                materialized_leads,
                materialize(labels, "theme-labels"),
                "first_theme",
                "left",
            )
        active_rules = [
            rule
            for rule in self._first
            if rule.rule_set == rule_set and rule.term is not None
        ]
        conditions = [
            _contains_term(F.lit(rule.term), F.lit(rule.whole_word).cast("boolean"))
            for rule in active_rules
        ]
        values = {
            name: [F.lit(rule[field]).cast("string") for rule in active_rules]
            for name, field in columns.items()
        }
        return leads.withColumns(
            {
                name: first_match(zip(conditions, labels))
                for name, labels in values.items()
            }
        )


def _contains_term(term: Column, whole_word: Column) -> Column:
    theme = F.upper("first_theme")
    word_pattern = F.format_string(
        r"(?<!\w)%s(?!\w)", F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    )
    return theme.contains(term) & (~whole_word | F.rlike(theme, word_pattern))


def find_matching_rules(leads: DataFrame, theme_rules: DataFrame) -> DataFrame:
    """Return one row per distinct ``first_theme`` and rule whose ``term`` is a substring of the upper-cased theme.

    A ``whole_word`` term must not be adjacent to an ASCII letter, digit or underscore. Candidates come from an
    equi-join of theme n-grams to term prefixes, so this scales to any number of themes and rules.
    """
    theme = F.upper("first_theme")
    ngrams = (
        F.regexp_extract_all(theme, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(_PREFIX_LENGTH + 1)
    )
    themes = filter_not_null(leads, "first_theme").select("first_theme").distinct()
    themes = themes.withColumn(
        "opening", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    candidates = join_dimension(
        themes,
        theme_rules.withColumn("opening", F.substring("term", 1, _PREFIX_LENGTH)),
        "opening",
    )
    return candidates.filter(_contains_term(F.col("term"), F.col("whole_word"))).drop(
        "opening"
    )


def find_first_matching_rules(leads: DataFrame, theme_rules: DataFrame) -> DataFrame:
    """Return the ``rule_label`` and ``family`` of the first matching rule per ``first_theme`` and ``rule_set``."""
    first_rule = F.min(F.struct("rule_order", "rule_label", "family")).alias("rule")
    first_matches = (
        find_matching_rules(leads, theme_rules)
        .groupBy("first_theme", "rule_set")
        .agg(first_rule)
    )
    return first_matches.select(
        "first_theme", "rule_set", "rule.rule_label", "rule.family"
    )
