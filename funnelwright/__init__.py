"""Marketing-funnel analytics on Spark: builds reports from CRM leads, campaign spend and ad statistics."""

from funnelwright.rules import DEFAULT_RULES, Period, Rules, SpendExclusion
from funnelwright.session import build_session
from funnelwright.sources.dataset import Dataset
from funnelwright.sources.schemas import SchemaError

__all__ = [
    "DEFAULT_RULES",
    "Dataset",
    "Period",
    "Rules",
    "SchemaError",
    "SpendExclusion",
    "build_session",
]
