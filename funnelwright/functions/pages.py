"""Landing-page URL parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelwright.functions.columns import ColumnOrName, column


def url_path(url: ColumnOrName) -> Column:
    """Return the lowercase path, stripped of query, fragment and one trailing slash; null unless site-relative."""
    path = F.lower(F.substring_index(F.substring_index(url, "?", 1), "#", 1))
    return F.when(column(url).startswith("/"), F.regexp_replace(path, r"/\z", ""))


def extract_page_locale(url: ColumnOrName, locales: Sequence[str]) -> Column:
    """Return the locale matching the URL's entire first segment, or null: ``/it/a`` matches, ``/it?x=1`` does not."""
    segment = F.lower(F.substring_index(url, "/", 2))
    return F.when(
        segment.isin([f"/{locale.lower()}" for locale in locales]),
        F.substr(segment, F.lit(2)),
    )
