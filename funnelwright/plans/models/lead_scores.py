"""Score recent leads with classifiers trained on historical leads."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.functions.columns import is_true
from funnelwright.functions.pages import extract_page_locale
from funnelwright.functions.predicates import (
    conversion_lag_days,
    is_brand,
    is_qualified,
)
from funnelwright.functions.text import normalize_text
from funnelwright.months import start_of_year
from funnelwright.operators.filters import filter_by_date, filter_not_null
from funnelwright.operators.records import get_latest_rows
from funnelwright.plans.models.classifier import (
    HASH_BUCKETS,
    SCORE_BANDS,
    evaluate_scores,
    to_feature_tokens,
    train,
    with_score,
)
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.sinks import save_table
from funnelwright.sources.workspace import (
    OutputPath,
    materialize,
    resolve_output_folder,
)


def lead_conversion_scores(
    spark: SparkSession,
    data: DatasetLike,
    *,
    score_from: date | None = None,
    horizon: int = 90,
    hash_buckets: int = HASH_BUCKETS,
    score_bands: int = SCORE_BANDS,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each recent qualified lead's probability of converting within ``horizon`` days.

    This gives an early assessment of immature cohorts. Leads created on or after ``score_from`` (default: the start
    of the report year) are scored. To avoid leakage, training uses only months whose horizon had elapsed by that
    date, and only features known at lead creation. Writes ``conversion_model``, ``conversion_model_scores`` and
    ``conversion_model_quality`` under ``out``; quality is evaluated on the mature scored leads.
    Features are hashed into ``hash_buckets`` buckets, and AUC is computed over ``score_bands`` equal-width bins.
    """
    score_from = score_from or start_of_year(rules.report_month)
    train_cutoff = (score_from - timedelta(days=horizon)).replace(day=1)
    label_col = f"converted_{horizon}d"
    features = {
        **{
            name: F.col(name)
            for name in ("traffic_group", "campaign_type", "user_type", "sales_region")
        },
        **{
            name: normalize_text(name)
            for name in ("first_source", "first_theme", "country", "product")
        },
        "is_brand": is_brand("first_theme", rules),
    }
    leads = read_table(spark, data, "leads").withColumns(
        {**features, label_col: is_true(conversion_lag_days(rules) <= horizon)}
    )
    records = materialize(
        get_latest_rows(
            leads, ["created_date", label_col, *features], is_qualified(rules)
        ),
        "records",
    )

    model_path = f"{resolve_output_folder(spark, out)}/conversion_model"
    tokens = to_feature_tokens({name: F.col(name) for name in features})
    train(
        records.filter(F.col("created_date") < train_cutoff),
        list(features),
        tokens,
        label_col,
        model_path,
        hash_buckets,
    )
    is_mature = F.date_add("created_date", horizon) <= rules.as_of
    scored = with_score(
        filter_by_date(records, "created_date", start=score_from), tokens, model_path
    )
    scored = save_table(
        scored.select("lead_id", label_col, is_mature.alias("is_mature"), "score"),
        f"{model_path}_scores",
    )
    save_table(
        evaluate_scores(scored.filter("is_mature"), label_col, score_bands),
        f"{model_path}_quality",
    )
    return scored


def junk_lead_scores(
    spark: SparkSession,
    data: DatasetLike,
    *,
    score_from: date | None = None,
    hash_buckets: int = HASH_BUCKETS,
    score_bands: int = SCORE_BANDS,
    out: OutputPath = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each recent lead's probability of being junk, using only its email, country, channel and landing page.

    Leads created on or after ``score_from`` (default: the start of the report year) are scored by a model trained on
    earlier leads. Writes ``junk_model``, ``junk_model_scores`` and ``junk_model_quality`` under ``out``; quality is
    evaluated on the scored leads that are already labeled in the CRM.
    Features are hashed into ``hash_buckets`` buckets, and AUC is computed over ``score_bands`` equal-width bins.
    """
    score_from = score_from or start_of_year(rules.report_month)
    email = normalize_text("email")
    features = {
        "domain": F.when(email.contains("@"), F.substring_index(email, "@", -1)),
        "mailbox_shape": _text_shape(F.substring_index(email, "@", 1)),
        **{
            name: normalize_text(name)
            for name in ("country", "first_source", "first_theme")
        },
        "campaign_type": F.col("campaign_type"),
        "page_locale": extract_page_locale("landing_url", rules.locales),
    }
    is_junk = F.when(
        F.col("junk").isin(rules.junk_flag, rules.not_junk_flag),
        F.col("junk") == rules.junk_flag,
    )
    leads = read_table(spark, data, "leads").withColumns(
        {**features, "is_junk": is_junk}
    )
    records = materialize(
        get_latest_rows(leads, ["created_date", "is_junk", *features]), "records"
    )

    # Disposable domains are short-lived, so add the TLD and character n-grams to generalize to unseen ones.
    token_columns = {name: F.col(name) for name in features} | {
        "ending": F.substring_index("domain", ".", -1)
    }
    tokens = F.concat(
        to_feature_tokens(token_columns),
        _char_ngrams(F.regexp_replace("domain", r"\.[^.]*\z", "")),
    )
    model_path = f"{resolve_output_folder(spark, out)}/junk_model"
    training_records = filter_not_null(records, "is_junk").filter(
        F.col("created_date") < score_from
    )
    train(training_records, list(features), tokens, "is_junk", model_path, hash_buckets)
    scored = with_score(
        filter_by_date(records, "created_date", start=score_from), tokens, model_path
    )
    scored = save_table(
        scored.select("lead_id", "is_junk", "score"), f"{model_path}_scores"
    )
    save_table(evaluate_scores(scored, "is_junk", score_bands), f"{model_path}_quality")
    return scored


def _text_shape(text: Column) -> Column:
    """Replace each run of letters with ``a`` and each run of digits with ``9``."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), r"\p{N}+", "9")


def _char_ngrams(text: Column) -> Column:
    """Extract all overlapping character 4-grams."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("(?=(.{4}))"), 1)
