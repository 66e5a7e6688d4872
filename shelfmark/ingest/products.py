"""Flatten product pages from the web shop, marketplace searches and the open catalog.

Each function takes the pages of its own source, as returned by ``parse_bodies``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, try_variant_get

from shelfmark.functions.numbers import parse_number
from shelfmark.operators.grouping import first_per_key

SHOP_PRODUCT_SCHEMA = """
    id: bigint, title: string, vendor: string, product_type: string, tags: string, created_at: string,
    variants: array<struct<sku: string, price: string, compare_at_price: string,
                           inventory_quantity: bigint, grams: bigint, barcode: string>>
"""

LISTING_SCHEMA = """
    itemId: string, title: string, price: struct<value: string>, seller: struct<feedbackScore: bigint>,
    condition: string, categories: array<struct<categoryName: string>>, itemLocation: struct<city: string>,
    itemCreationDate: string, itemEndDate: string, buyingOptions: array<string>,
    shippingOptions: array<struct<shippingCost: struct<value: string>>>, bidCount: bigint
"""

CATALOG_PRODUCT_SCHEMA = """
    _id: string, product_name: string, brands: string, categories: string, categories_tags: string,
    ingredients_text: string, packaging: string, countries_tags: string, nutriscore_grade: string,
    eco_score_grade: string, states_tags: string, last_modified_t: bigint
"""

# Catalog fields that default to an empty string instead of null when missing.
_CATALOG_TEXT_FIELDS = [
    "product_name",
    "brands",
    "categories",
    "categories_tags",
    "ingredients_text",
    "packaging",
    "countries_tags",
    "states_tags",
]


def shop_variants(pages: DataFrame) -> DataFrame:
    """Return one row per web shop product variant. Products without variants are dropped."""
    products = _explode_page_items(pages, "products", SHOP_PRODUCT_SCHEMA, "product_no")
    return products.select(
        "*", posexplode("item.variants").alias("position", "variant")
    ).select(
        "page_id",
        "product_no",
        expr("position + 1 AS variant_no"),
        expr("item.id AS product_id"),
        "item.title",
        "item.vendor",
        "item.product_type",
        "item.tags",
        "item.created_at",
        "variant.sku",
        _parse_amount_or_zero("variant.price").alias("price_gbp"),
        parse_number("variant.compare_at_price", "double").alias(
            "compare_at_price_gbp"
        ),
        "variant.inventory_quantity",
        expr("variant.grams AS weight_g"),
        "variant.barcode",
        "landed_at",
    )


def market_listings(pages: DataFrame) -> DataFrame:
    """Return one row per competitor listing, with its first category and first shipping option."""
    shipping_cost = expr("get(item.shippingOptions, 0).shippingCost.value")
    return _explode_page_items(
        pages, "itemSummaries", LISTING_SCHEMA, "listing_no"
    ).select(
        "page_id",
        "listing_no",
        expr("item.itemId AS listing_id"),
        "item.title",
        _parse_amount_or_zero("item.price.value").alias("price_gbp"),
        expr("coalesce(item.seller.feedbackScore, 0) AS seller_feedback_score"),
        expr("item.condition AS item_condition"),
        expr("get(item.categories, 0).categoryName AS category"),
        expr("item.itemLocation.city AS item_location"),
        expr("item.itemCreationDate AS listing_date"),
        expr("item.itemEndDate AS end_date"),
        expr("coalesce(item.bidCount, 0) AS bids"),
        expr("item.buyingOptions <=> array('FIXED_PRICE') AS buy_it_now"),
        _parse_amount_or_zero(shipping_cost).alias("shipping_cost_gbp"),
        "landed_at",
    )


def catalog_products(pages: DataFrame) -> DataFrame:
    """Return one row per catalog product, keeping the first occurrence by page and position.

    A product without an ID gets a deterministic one derived from its page and position.
    """
    product_id = expr(
        "coalesce(nullif(item._id, ''), concat_ws('-', 'new', page_id, product_no))"
    )
    products = (
        _explode_page_items(pages, "products", CATALOG_PRODUCT_SCHEMA, "product_no")
        .select(
            product_id.alias("product_id"),
            "page_id",
            "product_no",
            "item.*",
            "landed_at",
        )
        .drop("_id")
        .fillna("", subset=_CATALOG_TEXT_FIELDS)
    )
    return first_per_key(products, ["product_id"], ["page_id", "product_no"])


def _explode_page_items(
    pages: DataFrame, array_field: str, item_schema: str, position_col: str
) -> DataFrame:
    """Explode a page's array field into one ``item`` per row, with its 1-based position."""
    items = try_variant_get(
        "document", f"$.{array_field}", f"array<struct<{item_schema}>>"
    )
    exploded = pages.select(
        "page_id", "landed_at", posexplode(items).alias(position_col, "item")
    )
    return exploded.withColumn(position_col, col(position_col) + 1)


def _parse_amount_or_zero(amount: Column | str) -> Column:
    """Parse a monetary amount, returning 0 if it is missing and null if it is not numeric."""
    return parse_number(coalesce(amount, lit("0")), "double")
