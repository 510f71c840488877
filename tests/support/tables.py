"""Helpers for building small input tables. All names and email addresses in the tests are fictional."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelwright.sources.dataset import with_derived_columns
from funnelwright.sources.schemas import SCHEMAS

GOOGLE, BING = "google / cpc", "bing / cpc"

_id_counter = count(1_000_000)


def format_crm_timestamp(day: str | date) -> str:
    return f"{date.fromisoformat(str(day)):%d %b %Y} 12:00:00"


def lead(person="ann", created="2026-07-10", lag=None, **changes) -> dict:
    """Build a qualified, non-brand paid-search lead from Italy, converted after ``lag`` days if ``lag`` is set."""
    day = date.fromisoformat(str(created))
    email = f"{person}@mail.example" if person else person
    row = {
        "lead_id": next(_id_counter),
        "email": email,
        "clean_email": email,
        "created_raw": format_crm_timestamp(day),
        "status": "open" if lag is None else "converted",
        "converted_raw": (
            None if lag is None else format_crm_timestamp(day + timedelta(lag))
        ),
        "junk": "false",
        "product_line": "AD_GROUP",
        "user_type": "new",
        "email_status": "Non Junk Email",
        "sales_region": "Europe",
        "country": "Italy",
        "product": "alpha",
        "first_source": GOOGLE,
        "first_theme": "Alpha Reports",
        "campaign_type": "Search",
        "landing_url": "/products/a",
        "traffic_group": "Paid Search",
        "loaded_at": datetime(day.year, day.month, day.day, 13),
    }
    return row | changes


def spend(cost="100", leads="1", day="2026-07-10", **changes) -> dict:
    """Build a non-brand Google spend row for Italy with lead type "All Leads"."""
    row = {
        "date_raw": str(day),
        "spend_key": "Italy",
        "source_medium": GOOGLE,
        "source_medium_alt": None,
        "theme": "Alpha Reports",
        "product": "ALPHA",
        "lead_type": "All Leads",
        "campaign_name": "Campaign 1",
        "ad_group_name": "Group 1",
        "credited_leads": None if leads is None else Decimal(leads),
        "cost_usd": None if cost is None else Decimal(cost),
    }
    return row | changes


def make_ad_stat(day="2026-03-10", **changes) -> dict:
    row = {
        "stat_date": date.fromisoformat(str(day)),
        "campaign_id": 1,
        "ad_group_id": 1,
        "network": "SEARCH",
        "ad_clicks": 10,
        "impressions": 100,
        "cost_micros": 50_000_000,
        "impression_share": 0.5,
    }
    return row | changes


DEFAULT_CONFIG_TABLES = {
    "markets": [
        ("Italy", "owner_1", "Italy", 2),
        ("Rest Of Europe", "owner_1", "Region - Europe", 1),
        ("Empty", "owner_2", "Region - Empty", 3),
    ],
    "country_market": [
        ("Italy", "Italy"),
        ("Malta", "Rest Of Europe"),
        ("Norway", "Rest Of Europe"),
    ],
    "product_families": [
        ("alpha", "SIEM", "ALPHA"),
        ("gam", "SIEM", "GAM"),
        ("beta", "IDM", "BETA"),
    ],
    "theme_rules": [
        (1, "product7", "ALPHA", False, "ALPHA", None),
        (2, "product7", "BETA", False, "BETA", None),
        (3, "product7", "GAM", True, "GAM", None),
        (4, "product7", "IO+", False, "IotaPlus", None),
        (5, "product5", "ALPHA", False, "ALPHA", None),
        (6, "product5", "GAM", True, "GAM", None),
        (7, "family", "BETA", False, "BETA", "IDM"),
        (8, "family", "ALPHA", False, "ALPHA", "SIEM"),
        (9, "family", "GAM", True, "GAM/DELTA", "SIEM"),
    ],
}


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema_ddl: str, rows):
    """Create a DataFrame from tuples or dicts and a DDL schema such as ``"id long, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_table_df(spark, table_name: str, rows):
    """Create an input table's DataFrame as a job would read it, including derived columns."""
    return with_derived_columns(
        spark.createDataFrame(
            make_arrow_table(SCHEMAS[table_name], rows), SCHEMAS[table_name]
        ),
        table_name,
    )


def write_rows(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables) -> str:
    """Write every input table as Parquet. Omitted tables use their ``DEFAULT_CONFIG_TABLES`` rows or are empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, DEFAULT_CONFIG_TABLES.get(table_name, [])),
        )
    return str(folder)
