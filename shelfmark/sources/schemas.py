"""Declared schemas of the input tables. Monetary amounts are in GBP and ``_pct`` columns are fractions."""

SCHEMAS = {
    "invoice_lines": """
        invoice_no string, line_no int, stock_code string, description string, quantity bigint,
        invoice_date timestamp_ntz, unit_price_gbp decimal(10,2), customer_id string, country string,
        category string, brand string, channel string, is_promotional boolean,
        discount_pct decimal(5,4), is_return boolean, net_revenue_gbp decimal(12,2),
        gross_margin_gbp decimal(12,2), ingested_at timestamp_ntz
    """,
    "retail_extract": """
        row_id bigint, invoice_no string, stock_code string, description string, quantity bigint,
        invoice_date string, price decimal(12,3), customer_id string, country string,
        discount_pct decimal(5,4), ingested_at timestamp_ntz
    """,
    "sku_inventory": """
        sku_id string, product_name string, category string, brand string, abc_class string,
        unit_cost_gbp decimal(10,2), unit_price_gbp decimal(10,2), avg_daily_demand decimal(10,2),
        lead_time_days bigint, demand_std decimal(12,4), safety_stock bigint, reorder_point bigint,
        stock_on_hand bigint, supplier_id string, supplier_name string
    """,
    "sku_inventory_history": """
        history_id bigint, sku_id string, snapshot_date date, abc_class string, avg_daily_demand decimal(10,2),
        lead_time_days bigint, demand_std decimal(12,4), safety_stock bigint, reorder_point bigint,
        stock_on_hand bigint, ingested_at timestamp_ntz
    """,
    "sku_costs": """
        sku_id string, category string, unit_cost_gbp decimal(10,2), unit_price_gbp decimal(10,2),
        weight_grams bigint, fulfilment_cost_gbp decimal(10,4), packaging_cost_gbp decimal(10,4),
        markdown_pct decimal(5,4)
    """,
    "stock_snapshots": """
        snapshot_id bigint, snapshot_date date, product_id string, warehouse_id string,
        stock_on_hand bigint, safety_stock bigint, reorder_point bigint, supplier_id string,
        lead_time_days bigint, avg_daily_units_sold_30d decimal(10,2), ingested_at timestamp_ntz
    """,
    "crm_customers": """
        record_id bigint, customer_id string, email string, postcode_area string, age_band string,
        gender string, acquisition_channel string, first_purchase_date timestamp_ntz,
        last_purchase_date timestamp_ntz, customer_lifetime_value_gbp decimal(12,2),
        total_orders bigint, is_active boolean, preferred_category string, updated_at timestamp_ntz
    """,
    "campaign_contacts": """
        campaign_id string, campaign_name string, campaign_type string, sent_date timestamp_ntz,
        target_segment string, customer_id string, open_flag boolean, click_flag boolean,
        conversion_flag boolean, revenue_attributed_gbp decimal(10,2)
    """,
    "product_feeds": "page_id bigint, source string, body string, landed_at timestamp_ntz",
    "market_feeds": "file_id bigint, source string, file_name string, body string, landed_at timestamp_ntz",
    "weather_feeds": """
        response_id bigint, location string,
        daily struct<time: array<string>, temperature_2m_max: array<double>,
                     temperature_2m_min: array<double>, precipitation_sum: array<double>,
                     weathercode: array<bigint>>,
        landed_at timestamp_ntz
    """,
    "holiday_feeds": "feed_id bigint, body string, landed_at timestamp_ntz",
    "run_logs": """
        run_id string, job_name string, started_at timestamp_ntz, completed_at timestamp_ntz,
        status string, steps_completed array<string>, steps_failed array<string>,
        rows_processed array<struct<step: string, row_count: bigint>>, error_message string
    """,
}
