"""Spend response curves and the budget reallocation derived from them."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.functions.dates import month_sequence
from funnelwright.functions.numbers import clamp, coalesce_zero, safe_divide, total
from funnelwright.functions.predicates import is_converted, is_excluded_spend
from funnelwright.months import shift_month
from funnelwright.operators.filters import (
    filter_by_date,
    filter_non_brand_lead_spend,
    filter_non_brand_search_leads,
    filter_not_null,
    drop_excluded_spend,
)
from funnelwright.operators.funnel import count_distinct_people
from funnelwright.operators.joins import with_market, with_spend_market
from funnelwright.operators.reshape import densify, explode_axes
from funnelwright.operators.totals import sums
from funnelwright.rules import DEFAULT_RULES, Rules
from funnelwright.sources.dataset import DatasetLike, read_table
from funnelwright.sources.workspace import materialize

CELL_KEYS = ["market", "engine", "product"]
MIN_CURVE_POINTS = 6

# Mean and standard deviation of the prior on a cell's elasticity.
PRIOR_ELASTICITY, PRIOR_DEVIATION = 0.6, 0.2
# A cell's conversion rate is smoothed with this many pseudo-leads at its engine's overall rate.
PRIOR_LEADS = 50
# Number of marginal-return thresholds evaluated in each pass of the grid search.
THRESHOLDS_PER_PASS = 65


def _aggregate_monthly_spend(
    spark: SparkSession, data: DatasetLike, rules: Rules
) -> DataFrame:
    spend = filter_not_null(
        filter_non_brand_lead_spend(read_table(spark, data, "spend"), rules),
        "spend_month",
        "product",
    )
    spend = with_spend_market(
        spend, read_table(spark, data, "markets")
    ).withColumnRenamed("source_name", "engine")
    return spend.groupBy(*CELL_KEYS, "spend_month").agg(
        *sums("cost_usd", "credited_leads")
    )


def _fit_curves(monthly_spend: DataFrame, min_points: int, rules: Rules) -> DataFrame:
    points = drop_excluded_spend(monthly_spend, rules).filter(
        (F.col("cost_usd") > 0) & (F.col("credited_leads") > 0)
    )
    log_leads = F.ln("credited_leads")
    log_cost = F.ln("cost_usd")
    cost_varies, leads_vary = (
        F.min(name) < F.max(name) for name in ("cost_usd", "credited_leads")
    )
    slope = F.try_divide(F.covar_pop(log_leads, log_cost), F.var_pop(log_cost))
    curves = points.groupBy(*CELL_KEYS).agg(
        cost_varies.alias("cost_varies"),
        F.count("*").alias("points"),
        slope.alias("elasticity"),
        (F.avg(log_leads) - slope * F.avg(log_cost)).alias("intercept"),
        F.when(
            leads_vary,
            F.try_divide(
                slope * F.covar_pop(log_leads, log_cost), F.var_pop(log_leads)
            ),
        ).alias("r_squared"),
    )
    return curves.filter(F.col("cost_varies") & (F.col("points") >= min_points)).drop(
        "cost_varies"
    )


def spend_response_curves(
    spark: SparkSession,
    data: DatasetLike,
    *,
    min_points: int = MIN_CURVE_POINTS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit ``ln(credited leads) = intercept + elasticity * ln(cost)`` to the monthly totals of each paid-search cell.

    A cell is a combination of market, engine and product. An elasticity near 1 means extra budget yields leads at the
    current cost per lead; near 0, the cell is saturated. Months with suspect cost are excluded.
    """
    return _fit_curves(_aggregate_monthly_spend(spark, data, rules), min_points, rules)


def budget_reallocation(
    spark: SparkSession,
    data: DatasetLike,
    *,
    plan_months: int = 6,
    baseline_months: int = 12,
    max_shift: float = 0.3,
    elasticity_limits: Sequence[float] = (0.1, 0.9),
    tolerance: float = 0.01,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reallocate the upcoming non-brand budget across markets, engines and products, keeping the total fixed.

    Each cell starts from its monthly average over the baseline window, which ends with the latest period. Conversions
    are modeled as proportional to ``budget ** elasticity``. Budget is shifted until marginal returns are equal across
    cells, but no cell changes by more than ``max_shift``, because the curves extrapolate poorly beyond observed spend.
    The expected gain is a model estimate, not an experimental result.

    The model assumes diminishing returns, so elasticities are clamped to ``elasticity_limits``. The search stops once
    the log marginal return is bracketed to within ``tolerance``.
    """
    if not 0 <= max_shift < 1 or min(plan_months, baseline_months) < 1:
        raise ValueError(
            "max_shift must lie from 0 to below 1, and the numbers of months must be positive"
        )
    if not 0 < min(elasticity_limits) <= max(elasticity_limits) < 1 or tolerance < 1e-9:
        raise ValueError(
            "elasticity limits must lie between 0 and 1, and the tolerance must be 1e-9 or more"
        )
    cells = _build_budget_baseline(spark, data, plan_months, baseline_months, rules)
    cells = materialize(
        cells.withColumn("elasticity", clamp(F.col("elasticity"), *elasticity_limits)),
        "budget-cells",
    )
    budget = F.col("current_usd")
    conversions = F.col("current_conversions")
    plan = cells.withColumn("scale", _solve_budget_scale(cells, max_shift, tolerance))
    proposed_budget = budget * F.col("scale")
    expected_conversions = conversions * F.pow("scale", "elasticity")
    return plan.select(
        *CELL_KEYS,
        "elasticity",
        budget,
        proposed_budget.alias("proposed_usd"),
        (proposed_budget - budget).alias("change_usd"),
        conversions,
        expected_conversions.alias("expected_conversions"),
        (expected_conversions - conversions).alias("conversion_gain"),
    )


def _build_budget_baseline(
    spark: SparkSession,
    data: DatasetLike,
    plan_months: int,
    baseline_months: int,
    rules: Rules,
) -> DataFrame:
    """Return each funded cell's elasticity and its projected budget and conversions at the current allocation."""
    first_month = shift_month(rules.last_month, 1 - baseline_months)
    last_month = rules.last_month
    monthly_spend = materialize(
        _aggregate_monthly_spend(spark, data, rules), "monthly-cells"
    )
    is_valid = ~is_excluded_spend(rules)
    baseline = densify(
        monthly_spend, CELL_KEYS, "spend_month", month_sequence(first_month, last_month)
    ).groupBy(*CELL_KEYS)
    baseline = baseline.agg(
        (
            safe_divide(total("cost_usd", where=is_valid), F.count_if(is_valid))
            * plan_months
        ).alias("current_usd"),
        (
            safe_divide(total("credited_leads", where=is_valid), F.count_if(is_valid))
            * plan_months
        ).alias("current_leads"),
        F.greatest(total("credited_leads").cast("double"), F.lit(0.0)).alias(
            "credited_leads"
        ),
    )

    leads = filter_non_brand_search_leads(
        read_table(spark, data, "leads"), rules
    ).filter(is_converted(rules))
    leads = filter_by_date(leads, "created_month", first_month, last_month)
    leads = with_market(leads, read_table(spark, data, "country_market"))
    leads = leads.withColumns(
        {"engine": F.col("first_source"), "product": F.upper(F.trim("product"))}
    )
    conversions = count_distinct_people(
        leads, CELL_KEYS, "clean_email", {"conversions": F.lit(True)}
    )
    cells = baseline.join(conversions, CELL_KEYS, "left").join(
        _fit_curves(monthly_spend, MIN_CURVE_POINTS, rules), CELL_KEYS, "left"
    )

    engine_window = Window.partitionBy("engine")
    engine_rate = coalesce_zero(
        safe_divide(
            F.sum("conversions").over(engine_window),
            F.sum("credited_leads").over(engine_window),
        )
    )
    smoothed_rate = (coalesce_zero("conversions") + PRIOR_LEADS * engine_rate) / (
        F.col("credited_leads") + PRIOR_LEADS
    )
    return cells.select(
        *CELL_KEYS,
        "current_usd",
        (F.greatest("current_leads", F.lit(0.0)) * smoothed_rate).alias(
            "current_conversions"
        ),
        _shrunk_elasticity().alias("elasticity"),
    ).filter(F.col("current_usd") > 0)


def _shrunk_elasticity() -> Column:
    """Shrink the fitted elasticity toward the prior; the larger its standard error, the stronger the shrinkage."""
    fitted = F.col("elasticity")
    r_squared = F.col("r_squared")
    variance = F.try_divide(
        fitted * fitted * F.abs(1 - r_squared), r_squared * (F.col("points") - 2)
    )
    weight = PRIOR_DEVIATION**2 / (PRIOR_DEVIATION**2 + variance)
    return PRIOR_ELASTICITY + coalesce_zero(weight * (fitted - PRIOR_ELASTICITY))


def _solve_budget_scale(cells: DataFrame, max_shift: float, tolerance: float) -> Column:
    """Solve for the per-cell budget multiplier that equalizes marginal returns and preserves the total.

    Total spend falls as the marginal-return threshold rises. Each pass over the cells evaluates a grid of thresholds
    and narrows the bracket around the one that spends the whole budget. The allocations at the two ends of the final
    bracket are interpolated to match the total exactly.
    """
    budget = F.col("current_usd")
    elasticity = F.col("elasticity")
    # The epsilon avoids ln(0), so cells without conversions rank last instead of becoming null.
    log_return = F.ln(elasticity * F.col("current_conversions") / budget + 1e-12)

    def scale_at(threshold: Column | float) -> Column:
        return clamp(
            F.exp((log_return - threshold) / (1 - elasticity)),
            1 - max_shift,
            1 + max_shift,
        )

    low, high = cells.agg(F.min(log_return), F.max(log_return)).first()
    if low == high:
        return F.lit(1.0)
    while True:
        grid = explode_axes(
            cells, hurdle=np.linspace(low, high, THRESHOLDS_PER_PASS).tolist()
        )
        excess = sorted(
            grid.groupBy("hurdle")
            .agg(F.sum(budget * (scale_at(F.col("hurdle")) - 1)))
            .collect()
        )
        crossing_index = next(
            (i for i in range(1, len(excess)) if excess[i][1] <= 0), len(excess) - 1
        )
        (low, excess_at_low), (high, excess_at_high) = (
            excess[crossing_index - 1],
            excess[crossing_index],
        )
        if high - low <= tolerance:
            weight = (
                excess_at_low / (excess_at_low - excess_at_high)
                if excess_at_low > excess_at_high
                else 0.0
            )
            return scale_at(low) * (1 - weight) + scale_at(high) * weight
