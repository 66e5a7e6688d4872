"""The calendar, channel, customer and product dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    regexp_replace,
    struct,
    trim,
    upper,
    weekday,
    year,
)

from shelfmark.functions.columns import ColumnLike, as_column, case_when
from shelfmark.functions.dates import date_key, day_of, season, week_start, year_quarter
from shelfmark.functions.keys import surrogate_key
from shelfmark.ingest.holidays import HOME_REGION
from shelfmark.operators.grouping import union_all
from shelfmark.rules.crm import RECORD_ORDER_COLUMNS, get_latest_records
from shelfmark.sources.tables import create_literal_table

CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)
OPEN_END_DATE = date(9999, 12, 31)

# Sales channels: key, ID, name, type, fee percentage, is_direct, is_active.
CHANNELS = (
    (1, "shopify_uk", "Shopify UK Store", "DTC", "2.90", True, True),
    (2, "ebay_uk", "eBay UK", "Marketplace", "12.80", False, True),
    (3, "amazon_uk", "Amazon UK", "Marketplace", "15.45", False, True),
    (4, "store_uk", "Retail Store", "Physical", "0", True, True),
    (5, "wholesale_uk", "Wholesale", "B2B", "0", True, False),
)

CUSTOMER_ATTRIBUTES = ("postcode_area", "age_band", "gender", "acquisition_channel")

# Central London postcode areas, then regions by postcode prefix. LS must be checked before L.
CENTRAL_LONDON_POSTCODES = ("EC", "WC", "W1", "SW1", "SE1", "E1")
REGION_PREFIXES = {
    "LS": "Yorkshire",
    "L": "North West",
    "M": "Greater Manchester",
    "B": "West Midlands",
}

# Keyword regex for each product category; the first match wins.
CATEGORY_PATTERNS = {
    "Skincare": "SKIN|MOISTUR|SERUM|TONER|CLEANSER",
    "Haircare": "HAIR|SHAMPOO|CONDITIONER|DYE",
    "Bath & Body": "BATH|SHOWER|SOAP|BODY WASH",
    "Fragrance": "FRAGRANCE|PERFUME|EAU DE",
    "Vitamins & Supplements": "VITAMIN|SUPPLEMENT|MINERAL",
    "Oral Care": "ORAL|TOOTH|DENTAL|MOUTHWASH",
    "Sun Care": "SUN|SPF",
    "Colour Cosmetics": "MAKEUP|MASCARA|LIPSTICK|FOUNDATION",
}
DEFAULT_CATEGORY = "General Health & Beauty"

EXTRACT_SOURCE_SYSTEM = "extract"


def build_calendar_dimension(
    holidays_df: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day, with the public holidays of England and Wales.

    Week numbers follow the retail convention of starting on Sunday, with days before the year's first
    Sunday in week 0. ``week_start_date`` is the Monday, to match the demand tables.
    """
    holiday_names_df = (
        holidays_df.filter(col("region") == HOME_REGION)
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("uk_bank_holiday_name"))
    )
    dates_df = holidays_df.sparkSession.range(
        (end - start).days + 1, numPartitions=1
    ).select(date_add(lit(start), col("id").cast("int")).alias("full_date"))
    day = col("full_date")
    week = ((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int")
    month_and_day = month(day) * 100 + dayofmonth(day)
    return dates_df.join(holiday_names_df, day == col("holiday_date"), "left").select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month_num"),
        date_format(day, "MMMM").alias("month_name"),
        week.alias("week_of_year"),
        week_start(day).alias("week_start_date"),
        dayofweek(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        (weekday(day) >= 5).alias("is_weekend"),
        isnotnull("holiday_date").alias("is_uk_bank_holiday"),
        "uk_bank_holiday_name",
        season(day).alias("uk_season"),
        (month_and_day.between(1123, 1130) | month_and_day.between(1220, 1231)).alias(
            "is_peak_trading"
        ),
        format_string("%d-W%02d", year(day), week).alias("iso_year_week"),
        year_quarter(day).alias("year_quarter"),
    )


def build_channel_dimension(spark: SparkSession) -> DataFrame:
    """Return the five sales channels."""
    schema = """
        channel_key int, channel_id string, channel_name string, channel_type string,
        marketplace_fee_pct decimal(5,2), is_direct boolean, is_active boolean
    """
    return create_literal_table(spark, CHANNELS, schema)


def geo_region(postcode_area: ColumnLike) -> Column:
    """Map a postcode area to its sales region, without normalizing case or whitespace."""
    area = as_column(postcode_area)
    prefix_rules = [
        (area.startswith(prefix), region) for prefix, region in REGION_PREFIXES.items()
    ]
    return case_when(
        [(area.isin(*CENTRAL_LONDON_POSTCODES), "Central London"), *prefix_rules],
        "Other UK",
    )


def build_customer_dimension(crm_df: DataFrame, run_date: date) -> DataFrame:
    """Return each customer's latest record as of the run date. See ``warehouse.history`` for earlier versions."""
    records_df = crm_df.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        day_of("first_purchase_date"),
        *RECORD_ORDER_COLUMNS,
    )
    return get_latest_records(records_df).select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "first_purchase_date",
        geo_region("postcode_area").alias("geo_region"),
        *_current_validity_columns(run_date),
    )


def build_product_dimension(
    extract_df: DataFrame, catalog_df: DataFrame, variants_df: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per source system and product, with a normalized title, brand and category.

    A source may have several descriptions of a product. The first by title, then brand, then category
    is selected, so that joins from facts never fan out and the result does not depend on row order.
    """
    source_products_df = union_all(
        [
            extract_df.selectExpr(
                f"'{EXTRACT_SOURCE_SYSTEM}' AS source_system",
                "stock_code AS product_id",
                "description AS title",
                "ingested_at AS landed_at",
            ),
            catalog_df.selectExpr(
                "'catalog' AS source_system",
                "product_id",
                "product_name AS title",
                "brands AS brand",
                "categories AS category",
                "ingredients_text",
                "landed_at",
            ),
            variants_df.selectExpr(
                "'shop' AS source_system",
                "CAST(product_id AS string) AS product_id",
                "title",
                "vendor AS brand",
                "product_type AS category",
                "landed_at",
            ),
        ]
    ).filter(isnotnull("product_id"))

    # The extract repeats the description on every line, so deduplicate before normalizing the text.
    attribute_cols = ["title", "brand", "category", "ingredients_text"]
    descriptions_df = (
        source_products_df.groupBy("source_system", "product_id", *attribute_cols)
        .agg(F.min("landed_at").alias("landed_at"))
        .withColumn("title", upper(trim(regexp_replace("title", r"\s+", " "))))
    )
    nulls_last_keys = [
        sort_key
        for name in attribute_cols
        for sort_key in (isnull(name).alias(f"no_{name}"), name)
    ]
    products_df = descriptions_df.groupBy("source_system", "product_id").agg(
        F.min(struct(*nulls_last_keys)).alias("chosen"),
        day_of(F.min("landed_at")).alias("first_seen_date"),
    )
    category = upper("chosen.category")
    return products_df.select(
        surrogate_key("source_system", "product_id").alias("product_key"),
        "product_id",
        "source_system",
        expr("chosen.title AS title_clean"),
        expr("coalesce(upper(trim(chosen.brand)), 'UNKNOWN') AS brand_normalised"),
        expr(
            "coalesce(substring_index(chosen.category, ',', 1), 'Uncategorised') AS category_l1_raw"
        ),
        case_when(
            [
                (category.rlike(pattern), name)
                for name, pattern in CATEGORY_PATTERNS.items()
            ],
            DEFAULT_CATEGORY,
        ).alias("category_l1"),
        "chosen.ingredients_text",
        "first_seen_date",
        expr("if(source_system = 'catalog', product_id, NULL) AS gtin"),
        *_current_validity_columns(run_date),
    )


def _current_validity_columns(run_date: date) -> list[Column]:
    return [
        lit(run_date).alias("valid_from"),
        lit(OPEN_END_DATE).alias("valid_to"),
        lit(True).alias("is_current"),
    ]
