"""Declared schemas and schema validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DATE = DateType()
MONEY = DecimalType(18, 2)


class SchemaError(ValueError):
    """Raised when an input table has a missing column or an incompatible column type."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "leads": _table(
        lead_id=LONG,
        email=STRING,
        clean_email=STRING,
        created_raw=STRING,
        status=STRING,
        converted_raw=STRING,
        junk=STRING,
        product_line=STRING,
        user_type=STRING,
        email_status=STRING,
        sales_region=STRING,
        country=STRING,
        product=STRING,
        first_source=STRING,
        first_theme=STRING,
        campaign_type=STRING,
        landing_url=STRING,
        traffic_group=STRING,
        loaded_at=TimestampNTZType(),
    ),
    "spend": _table(
        date_raw=STRING,
        spend_key=STRING,
        source_medium=STRING,
        source_medium_alt=STRING,
        theme=STRING,
        product=STRING,
        lead_type=STRING,
        campaign_name=STRING,
        ad_group_name=STRING,
        credited_leads=DecimalType(18, 6),
        cost_usd=MONEY,
    ),
    "ad_stats": _table(
        stat_date=DATE,
        campaign_id=LONG,
        ad_group_id=LONG,
        network=STRING,
        ad_clicks=LONG,
        impressions=LONG,
        cost_micros=LONG,
        impression_share=DoubleType(),
    ),
    "campaigns": _table(campaign_id=LONG, campaign_name=STRING, snapshot_date=DATE),
    "ad_groups": _table(ad_group_id=LONG, ad_group_name=STRING, snapshot_date=DATE),
    "ad_group_themes": _table(ad_group_id=LONG, theme=STRING, product=STRING),
    "keyword_stats": _table(
        stat_date=DATE,
        ad_group_id=LONG,
        keyword_text=STRING,
        ad_clicks=LONG,
        impressions=LONG,
        cost_inr=MONEY,
    ),
    "search_terms": _table(
        quarter_start=DATE,
        ad_group_id=LONG,
        search_term=STRING,
        ad_clicks=LONG,
        impressions=LONG,
        cost_micros=LONG,
        form_fills=LONG,
    ),
    "markets": _table(
        market=STRING, owner=STRING, spend_key=STRING, sort_order=IntegerType()
    ),
    "country_market": _table(country=STRING, market=STRING),
    "product_families": _table(
        product_code=STRING, family=STRING, spend_product=STRING
    ),
    "theme_rules": _table(
        rule_order=LONG,
        rule_set=STRING,
        term=STRING,
        whole_word=BooleanType(),
        rule_label=STRING,
        family=STRING,
    ),
}

# Lead columns that determine the creation date, qualification status, conversion status and conversion date.
FUNNEL_COLUMNS = (
    "created_raw",
    "junk",
    "product_line",
    "user_type",
    "email_status",
    "status",
    "converted_raw",
)

# Source types that may be cast to each declared type.
_CONVERTIBLE = {
    LongType: (IntegralType,),
    IntegerType: (IntegralType,),
    DecimalType: (NumericType,),
    DoubleType: (NumericType,),
    TimestampNTZType: (TimestampType,),
}


def conform_to_schema(df: DataFrame, table: str, from_text: bool = False) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``, or raise ``SchemaError`` before any data is read.

    Column names are matched case-insensitively. ``from_text`` skips the type check, for untyped formats such as CSV.
    Undeclared columns pass through unchanged.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    errors, casts = [], {}
    for field in SCHEMAS[table]:
        actual = source_fields.get(field.name)
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif not (from_text or _is_convertible(actual.dataType, field.dataType)):
            mismatch = (
                f"{actual.dataType.simpleString()}, not {field.dataType.simpleString()}"
            )
            errors.append(f"column {field.name} is {mismatch}")
        elif (actual.name, actual.dataType) != (field.name, field.dataType):
            casts[field.name] = F.col(actual.name).cast(field.dataType)
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def _is_convertible(actual: DataType, declared: DataType) -> bool:
    return actual == declared or isinstance(
        actual, _CONVERTIBLE.get(type(declared), ())
    )
