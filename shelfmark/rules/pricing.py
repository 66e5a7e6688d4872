"""Sales line revenue and SKU cost breakdowns, using exact decimal arithmetic."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from shelfmark.functions.columns import translate
from shelfmark.functions.numbers import round_money, rounded_ratio
from shelfmark.operators.joins import salted_join

# Typical gross margin of each category, as a fraction of net revenue.
CATEGORY_MARGINS = {
    "skincare": Decimal("0.55"),
    "haircare": Decimal("0.48"),
    "fragrance": Decimal("0.65"),
    "bath_body": Decimal("0.45"),
    "vitamins_supplements": Decimal("0.45"),
    "makeup": Decimal("0.58"),
    "sun_care": Decimal("0.50"),
}

# Caller-supplied margins are clamped to this range.
MIN_MARGIN = Decimal("0.10")
MAX_MARGIN = Decimal("0.80")

# Harmonized System heading of each category, and the import duty rate of each heading.
TARIFF_CODES = {
    "skincare": "3304",
    "makeup": "3304",
    "sun_care": "3304",
    "haircare": "3305",
    "fragrance": "3303",
    "bath_body": "3307",
    "vitamins_supplements": "2106",
}
DUTY_RATES = {
    "2106": Decimal("0.050"),
    "3303": Decimal("0.067"),
    "3304": Decimal("0.067"),
    "3305": Decimal("0.067"),
    "3307": Decimal("0.067"),
}

# Freight per unit in GBP: base charge, per-gram charge and cap.
FREIGHT_BASE = Decimal("0.50")
FREIGHT_PER_GRAM = Decimal("0.004")
FREIGHT_CAP = Decimal("3.00")

# Selling fees as fractions of the price. The shop's card processor also charges a fixed fee.
MARKETPLACE_FEE = Decimal("0.1545")
AUCTION_FEE = Decimal("0.128")
SHOP_FEE = Decimal("0.029")
SHOP_FIXED_FEE = Decimal("0.30")


def compute_line_revenue(
    lines_df: DataFrame,
    inventory_df: DataFrame,
    margins: Mapping[str, Decimal] = CATEGORY_MARGINS,
) -> DataFrame:
    """Compute revenue for cleaned extract lines, estimating the margin from the SKU's category.

    Each amount is rounded to pence before the next step, matching point-of-sale rounding. Ties round
    away from zero, so a return exactly offsets its sale.
    """
    clamped_margins = {
        category: min(max(margin, MIN_MARGIN), MAX_MARGIN)
        for category, margin in margins.items()
    }
    margin_rate = translate("category_l1", clamped_margins).cast("decimal(5,4)")
    margin_rates_df = inventory_df.select(
        "stock_code", margin_rate.alias("gross_margin_pct")
    )
    return (
        salted_join(lines_df, margin_rates_df, "stock_code", spread_by="row_id")
        .withColumn("is_return", expr("startswith(invoice_no, 'C') OR quantity < 0"))
        .withColumn(
            "gross_sales_gbp",
            round_money(expr("if(is_return, -1, 1) * abs(quantity) * price")),
        )
        .withColumn(
            "discount_amount_gbp",
            round_money(expr("gross_sales_gbp * coalesce(discount_pct, 0)")),
        )
        .withColumn(
            "net_revenue_gbp",
            round_money(expr("gross_sales_gbp - discount_amount_gbp")),
        )
        .select(
            "row_id",
            "stock_code",
            "is_return",
            "gross_sales_gbp",
            "discount_amount_gbp",
            "net_revenue_gbp",
            "gross_margin_pct",
            round_money(expr("net_revenue_gbp * gross_margin_pct")).alias(
                "gross_margin_gbp"
            ),
        )
    )


def compute_cost_breakdown(costs_df: DataFrame) -> DataFrame:
    """Compute each SKU's landed cost, selling costs and margin, rounding every step to 4 decimal places.

    The total assumes the most expensive channel, the marketplace. Nulls propagate to derived amounts.
    """
    price = col("unit_price_gbp")
    unit_cost = col("unit_cost_gbp")
    raw_freight = FREIGHT_BASE + FREIGHT_PER_GRAM * col("weight_grams")
    clamped_freight = when(raw_freight < FREIGHT_BASE, FREIGHT_BASE).when(
        raw_freight > FREIGHT_CAP, FREIGHT_CAP
    )
    selling_costs = expr(
        "marketplace_fee_gbp + fulfilment_cost_gbp + packaging_cost_gbp + markdown_cost_gbp"
    )
    derived_columns = {
        "import_duty_gbp": unit_cost * translate("hs_code", DUTY_RATES),
        "freight_cost_gbp": clamped_freight.otherwise(raw_freight),
        "landed_cost_gbp": unit_cost + col("import_duty_gbp") + col("freight_cost_gbp"),
        "marketplace_fee_gbp": price * MARKETPLACE_FEE,
        "auction_fee_gbp": price * AUCTION_FEE,
        "shop_fee_gbp": price * SHOP_FEE + SHOP_FIXED_FEE,
        "markdown_cost_gbp": price * col("markdown_pct"),
        "total_cost_gbp": col("landed_cost_gbp") + selling_costs,
        "gross_margin_gbp": price - col("total_cost_gbp"),
        "gross_margin_pct": when(price <= 0, 0).otherwise(
            rounded_ratio("gross_margin_gbp", price, 4)
        ),
    }
    return costs_df.drop("hs_code", *derived_columns).select(
        "stock_code",
        translate("category_l1", TARIFF_CODES).alias("hs_code"),
        *[
            _round_to_four_places(amount).alias(name)
            for name, amount in derived_columns.items()
        ],
    )


def _round_to_four_places(amount: Column) -> Column:
    return amount.cast("decimal(18,4)")
