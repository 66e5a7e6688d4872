"""Small edge-case input tables with ties, nulls, duplicates, skewed keys and boundary values.

All data is synthetic, including the email addresses and the corrupted payloads.
Values are sampled from short lists, so that ties and exact boundary values occur often.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.tables import table_path
from tests.support import Record, make_arrow_table

NOW = datetime(2024, 9, 1)

SKUS = [
    "HOT",
    "",
    "a",
    "A",
    "A ",
    "é",
    "😀",
    "￿",
    "7001",
    *[f"S{i}" for i in range(25)],
]
CUSTOMERS = ["BIG", "", "c", "C", "😀", "￿", *[f"C{i}" for i in range(110)]]
CATEGORIES = [
    "skincare",
    "Skincare",
    "makeup ",
    "vitamins_supplements",
    "fragrance",
    "active",
    "",
    "a=b",
]
TEXTS = [
    "",
    " Rose\tWater  ",
    "rose water",
    "Süß, 50ml",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf\r",
    "a\\b",
    "None",
    "#1",
]
PRICES = ["0", "1", "4.5", "5", "9", "10", "10", "20", "50", "500", "500.01", "-2"]
AMOUNT_TEXTS = ["1.50", "0", "-3", "", "on request", "1e3", ".5", "5.", " 5", "5\n"]
BAD_DATES = [
    "",
    "n/a",
    "2023-02-29",
    "2024-13-01",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "05/01/2024",
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write all input tables to ``data_dir``; any table missing from ``tables`` is written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def generate_all_tables(seed: int, num_invoices: int = 450) -> dict[str, list[Record]]:
    rng = _RandomDataGenerator(seed)
    return {
        "invoice_lines": _generate_invoice_lines(rng, num_invoices),
        "retail_extract": _generate_retail_extract(rng),
        "sku_inventory": _generate_sku_inventory(rng),
        "sku_costs": _generate_sku_costs(rng),
        "stock_snapshots": _generate_stock_snapshots(rng),
        "crm_customers": _generate_crm_customers(rng),
        "campaign_contacts": _generate_campaign_contacts(rng),
        "product_feeds": _generate_product_feeds(rng),
        "market_feeds": _generate_market_feeds(rng),
        "weather_feeds": _generate_weather_feeds(rng),
        "holiday_feeds": _generate_holiday_feeds(rng),
        "run_logs": _generate_run_logs(rng),
        "sku_inventory_history": _generate_sku_inventory_history(rng),
    }


class _RandomDataGenerator(Random):
    def maybe(self, options: Sequence[Any], null_rate: float = 0.08) -> Any:
        return None if self.random() < null_rate else self.choice(options)

    def skewed(self, options: Sequence[Any]) -> Any:
        """Pick the first option a third of the time; otherwise sample with a bias towards earlier options."""
        return (
            options[0]
            if self.random() < 1 / 3
            else self.maybe(options[: self.randint(1, len(options))])
        )

    def moment(self, max_days: int) -> datetime:
        return NOW - timedelta(
            days=self.randint(1, max_days),
            seconds=-self.choice([0, 0, 1, 5400, 43200, 86399]),
        )

    def fields(self, **options: Sequence[Any]) -> Record:
        """Return a record whose fields are each missing, null or one of their options."""
        return {
            name: self.maybe(values)
            for name, values in options.items()
            if self.random() > 0.03
        }

    def some(self, factory: Any, max_size: int) -> list[Any]:
        """Return up to ``max_size`` records, occasionally replacing one with a null or a scalar."""
        size = self.randint(0, max_size)
        return [
            factory() if self.random() > 0.05 else self.choice([None, 7, "text"])
            for _ in range(size)
        ]

    def damaged(self, body: str) -> str | None:
        corrupt_bodies = [
            None,
            "",
            body[: len(body) // 2],
            body[:-1],
            body + " trailing",
            body + "," + body,
            "<html>",
            "7",
        ]
        return self.choice(corrupt_bodies) if self.random() < 0.2 else body


def _generate_invoice_lines(
    rng: _RandomDataGenerator, num_invoices: int
) -> list[Record]:
    lines = []
    for invoice_no in range(num_invoices):
        customer_id = rng.skewed(CUSTOMERS)
        invoice_time = rng.moment(rng.choice([120, 400, 800]))
        for line_no in range(1, rng.randint(1, 4) + 1):
            line = rng.fields(
                quantity=[1, 1, 2, 3, 4, 0, -1, -2, 10],
                unit_price_gbp=PRICES,
                category=CATEGORIES,
                brand=["x", "X", "y"],
                channel=["web", "shop", "Web", ""],
                discount_pct=["0", "0.25", "1", "1.5"],
                is_return=[False, False, False, True],
                net_revenue_gbp=["10", "10", "25", "50", "-10", "0", "0.05"],
                gross_margin_gbp=["1", "-1", "0.01"],
                invoice_date=[invoice_time] * 9 + [rng.moment(200)],
                customer_id=[customer_id] * 19 + CUSTOMERS[:1],
            )
            ingested_at = invoice_time + timedelta(hours=rng.choice([1, 24, 25, 900]))
            line |= {
                "invoice_no": f"I{invoice_no}",
                "line_no": line_no,
                "ingested_at": ingested_at,
            }
            lines += [line | {"stock_code": rng.skewed(SKUS)}] * rng.choice(
                [1] * 12 + [2, 5]
            )
    rng.shuffle(lines)
    return lines


def _generate_retail_extract(rng: _RandomDataGenerator) -> list[Record]:
    # The first timestamp falls in the Europe/London DST gap; the next two are the same instant in different formats.
    timestamps = [
        "2024-03-31 01:30:00",
        "2023-12-31",
        "2023-12-31T00:00:00",
        "2024-02-29T23:59:59",
        "2019-06-01",
    ]
    bad_timestamps = [
        *BAD_DATES,
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05T10:00:00Z",
    ]
    return [
        rng.fields(
            invoice_no=["1", "1-S1", "C2", "c3", ""],
            stock_code=["HOT", "HOT", "S1", "S1-S1", "7001", "CARRIAGE", ""],
            description=TEXTS,
            quantity=[1, 1, 3, 7, 0, -1, 10_000, -10_000, 10_001],
            invoice_date=timestamps * 6 + bad_timestamps,
            price=[
                "0",
                "0.005",
                "1.115",
                "2.675",
                "9.999",
                "10000",
                "10000.001",
                "-0.001",
            ],
            customer_id=[*CUSTOMERS[:8], "stranger"],
            country=["United Kingdom", "united kingdom", "France"],
            discount_pct=["0", "0.5", "0.3333"],
        )
        | {"row_id": row_id, "ingested_at": rng.moment(6)}
        for row_id in range(400)
    ]


def _generate_sku_inventory(rng: _RandomDataGenerator) -> list[Record]:
    return [
        rng.fields(
            category=CATEGORIES,
            abc_class=["A", "B", "other"],
            unit_price_gbp=PRICES,
            avg_daily_demand=["0", "0.1", "0.5", "1.5", "2.5", "0.07", "-1"],
            lead_time_days=[0, 1, 4, 9, 30, -1],
            demand_std=["0", "2", "0.5", "-1"],
            safety_stock=[0, 5],
            reorder_point=[0, 10, 20],
            stock_on_hand=[0, 3, 7, 9, 21, 45, -4, 100_000],
        )
        | {"sku_id": sku}
        for sku in [*rng.sample(SKUS, 28), *[f"unsold{i}" for i in range(40)]]
    ]


def _generate_sku_costs(rng: _RandomDataGenerator) -> list[Record]:
    return [
        rng.fields(
            category=CATEGORIES,
            unit_cost_gbp=["0.05", "1.25", "3"],
            unit_price_gbp=[*PRICES, "0.01", "0.1"],
            weight_grams=[-5, 0, 100, 625, 9_000],
            fulfilment_cost_gbp=["0.6001"],
            packaging_cost_gbp=["0.0805"],
            markdown_pct=["0", "0.0005", "1", "1.0001"],
        )
        | {"sku_id": sku}
        for sku in rng.sample(SKUS, 28)
    ]


def _generate_stock_snapshots(rng: _RandomDataGenerator) -> list[Record]:
    return [
        rng.fields(
            product_id=[
                "HOT",
                "HOT",
                "7001",
                "7002",
                "S1",
                "stranger",
                "",
                *SKUS[10:16],
            ],
            stock_on_hand=[0, 0, -1, 1, 5, 15, 16],
            safety_stock=[2],
            reorder_point=[5, 0],
            lead_time_days=[3],
            avg_daily_units_sold_30d=["0", "4", "0.8", "20", "-3"],
        )
        | {
            "snapshot_id": snapshot_id,
            "snapshot_date": date(2024, 7, 28) + timedelta(days=rng.randint(0, 7)),
            "warehouse_id": rng.choice(["north", "North"]),
            "ingested_at": rng.moment(2),
        }
        for snapshot_id in range(300)
    ]


def _generate_crm_customers(rng: _RandomDataGenerator) -> list[Record]:
    return [
        rng.fields(
            email=["made.up@example.invalid", " Made.Up@example.invalid", ""],
            postcode_area=["LS6"] * 9 + ["L1", "ls6", "EC", "EC1", "M", "BA2", ""],
            age_band=["26-35"] * 9 + ["Unknown"],
            gender=["F"] * 9 + ["X"],
            acquisition_channel=["direct"],
            first_purchase_date=[rng.moment(900)],
            last_purchase_date=[
                NOW - timedelta(days=days, seconds=1) for days in (-9, 179, 180, 400)
            ],
            customer_lifetime_value_gbp=["-1", "49.99", "50", "150", "349.99", "350"],
            total_orders=[0, 1, 2, 50],
            is_active=[True, True, False],
            preferred_category=CATEGORIES,
        )
        | {"record_id": record_id, "updated_at": rng.moment(40)}
        | {"customer_id": rng.choice([rng.skewed(CUSTOMERS), rng.choice(CUSTOMERS)])}
        for record_id in range(400)
    ]


def _generate_campaign_contacts(rng: _RandomDataGenerator) -> list[Record]:
    flags = [True, False]
    segments = ["all", "active", "Gold+", "skincare", "nobody", "ALL", ""]
    return [
        rng.fields(
            target_segment=segments,
            open_flag=flags,
            click_flag=flags,
            conversion_flag=[None],
        )
        | {"campaign_id": rng.choice("XYZ"), "customer_id": rng.skewed(CUSTOMERS)}
        | {"sent_date": NOW - timedelta(hours=rng.choice([0, 191, 383, 900]))}
        for _ in range(250)
    ]


def _generate_product_feeds(rng: _RandomDataGenerator) -> list[Record]:
    product_types = [
        "Sun serum, face",
        "hair dye",
        "eau de toilette",
        "body wash",
        ",",
        "",
        "spf",
        "other",
    ]

    def make_variant() -> Record:
        barcodes = [
            "12345678",
            "123456789012",
            "1234567890123",
            "123456789",
            "12345678\n",
            "١٢٣٤٥٦٧٨",
        ]
        return rng.fields(
            sku=SKUS,
            price=AMOUNT_TEXTS,
            compare_at_price=AMOUNT_TEXTS,
            grams=[5],
            barcode=barcodes,
        )

    def make_shop_product() -> Record:
        return rng.fields(
            id=range(7001, 7012),
            title=TEXTS,
            vendor=TEXTS,
            product_type=product_types,
            variants=[rng.some(make_variant, 3)],
        )

    def make_listing() -> Record:
        return rng.fields(
            itemId=["1", "2"],
            price=[{}, {"value": rng.maybe(AMOUNT_TEXTS)}],
            seller=[{"feedbackScore": 5}, {"feedbackScore": None}, "anonymous"],
            categories=[
                [],
                [None, {"categoryName": "b"}],
                [{"categoryName": "a"}, {"categoryName": "b"}],
            ],
            buyingOptions=[[], [None], ["FIXED_PRICE"], ["FIXED_PRICE", "AUCTION"]],
            shippingOptions=[
                [],
                [{}],
                [{"shippingCost": {"value": rng.maybe(AMOUNT_TEXTS)}}],
            ],
            bidCount=[0, 3],
        )

    def make_catalog_product() -> Record:
        ids = ["", "7001", "HOT", *"defghijk"]
        return rng.fields(
            _id=ids,
            product_name=TEXTS,
            brands=TEXTS,
            categories=product_types,
            ingredients_text=TEXTS,
        )

    page_specs = {
        "shop": ("products", make_shop_product),
        "listings": ("itemSummaries", make_listing),
    }
    page_specs |= {
        "catalog": ("products", make_catalog_product),
        "Shop": ("products", make_shop_product),
    }
    return [
        {"page_id": page_id, "source": source, "landed_at": rng.moment(3)}
        | {"body": rng.damaged(json.dumps({field: rng.some(factory, 6)}))}
        for page_id, (source, (field, factory)) in enumerate(
            rng.choices(list(page_specs.items()), k=70)
        )
    ]


def _generate_market_feeds(rng: _RandomDataGenerator) -> list[Record]:
    def make_weekly_trend() -> Record:
        values = [0, 100, 12.25, 0.05, 0.15, -0.25, "7", True, [1]]
        keywords = {
            name: values
            for name in rng.sample(["spf", "SPF", "a.b", "é ", "", "source", "`"], 2)
        }
        dates = ["2024-01-07", "2024-01-14", "2024-02-04"] * 6 + BAD_DATES
        return rng.fields(date=dates, isPartial=[True, 1], flat=[5], **keywords)

    def make_observation() -> Record:
        periods = [
            "2023-01",
            "2023-02",
            "2023-12",
            "2024-01",
            "2024-02",
            "2024-04",
            "2024-13",
            "2024-Q1",
            "2024-1",
        ]
        dimensions = {
            "time": {"id": rng.maybe(periods)},
            "series": {"label": rng.maybe(["all", "All"])},
        }
        values = ["100", "160", "100.00005", "80.5", *AMOUNT_TEXTS, ".."]
        return rng.fields(
            dimensions=[dimensions], observation=values, metadata=[{"marking": "p"}, {}]
        )

    def make_trade_record() -> Record:
        canonical_fields = {
            "period": ["2024-01"],
            "hs_code": ["3304"],
            "flow": ["import"],
            "trade_value_gbp": [1.5, "1.5", 7],
        }
        source_fields = {
            "MonthId": [202401],
            "CommodityId": [3304],
            "Value": [2.25, True],
            "value": [9],
            "NetMass": [1e-3],
        }
        extra_fields = {
            "Port": [{"Code": "x", "Quay": {"No": 1}}],
            "hs_description": TEXTS,
        }
        return rng.fields(
            **rng.choice(
                [canonical_fields, source_fields, canonical_fields | source_fields]
            ),
            **extra_fields,
        )

    def make_trade_file() -> str:
        rows = rng.some(make_trade_record, 4)
        payloads = [
            rows,
            {"items": [{}], "results": "none", "data": rows},
            {"z": rows, "m": {"k": None}, "a": rows, "n": None},
        ]
        jsonl_bodies = [
            separator.join(map(json.dumps, rows)) for separator in ("\n", "\r\n \r\n")
        ]
        return rng.choice(
            [
                *jsonl_bodies,
                *[
                    json.dumps(payload, indent=rng.choice([1, 1, None]))
                    for payload in payloads
                ],
            ]
        )

    body_factories = {
        "trends": lambda: json.dumps(rng.some(make_weekly_trend, 8), indent=1),
        "retail_index": lambda: json.dumps(
            {"unit": "index", "observations": rng.some(make_observation, 20)}, indent=1
        ),
        "internet_index": lambda: json.dumps(
            {"observations": rng.some(make_observation, 20)}, indent=1
        ),
        "trade": make_trade_file,
    }
    return [
        {
            "file_id": file_id,
            "source": source,
            "file_name": f"{source}.json",
            "landed_at": rng.moment(2),
        }
        | {"body": rng.damaged(body_factories[source]())}
        for file_id, source in enumerate(rng.choices([*body_factories, "trade"], k=90))
    ]


def _generate_weather_feeds(rng: _RandomDataGenerator) -> list[Record]:
    dates = [
        (NOW - timedelta(days=days_ago)).date().isoformat() for days_ago in range(1, 70)
    ] + ["2019-12-31", *BAD_DATES]
    temperatures = [
        20.0,
        19.99,
        0.1,
        0.2,
        16.05,
        25.3,
        30.0,
        -0.05,
        2.675,
        float("nan"),
        float("inf"),
    ]

    def make_readings(options: Sequence[Any]) -> list[list[Any]]:
        return [[rng.maybe(options) for _ in range(rng.choice([0, 30, 40, 40]))]]

    def make_daily_weather() -> Record:
        return rng.fields(
            time=make_readings(dates),
            temperature_2m_max=make_readings(temperatures),
            temperature_2m_min=make_readings(temperatures),
            precipitation_sum=make_readings([0.0, 5.0, 5.005, 9.0, float("-inf")]),
            weathercode=make_readings([0, 3, 4, 51, 67, 68, 77, 82, 99, -1]),
        )

    return [
        {
            "response_id": response_id,
            "landed_at": rng.moment(2),
            "daily": rng.maybe([make_daily_weather()]),
        }
        | {"location": rng.choice(["Leeds", "LEEDS", "leeds ", "", "a/b=c%", "007"])}
        for response_id in range(20)
    ] + [{"response_id": 20, "landed_at": NOW, "location": "nowhere"}]


def _generate_holiday_feeds(rng: _RandomDataGenerator) -> list[Record]:
    dates = [
        "2024-01-01",
        "2024-03-31",
        "2024-04-01",
        "2024-08-26",
        "2023-12-25",
        "2040-01-01",
    ] * 3 + BAD_DATES

    def make_calendar_json() -> str:
        events = [
            rng.fields(title=["Kite Day", "kite day"], date=dates) for _ in range(25)
        ]
        return json.dumps(
            {
                "england-and-wales": {"events": events},
                "a.b": {"events": events[:4]},
                "none": {},
                "n": 1,
            }
        )

    bodies = [
        make_calendar_json(),
        make_calendar_json(),
        make_calendar_json()[:-1],
        "[]",
        None,
    ]
    return [
        {"feed_id": feed_id, "body": body, "landed_at": NOW}
        for feed_id, body in enumerate(bodies)
    ]


def _generate_run_logs(rng: _RandomDataGenerator) -> list[Record]:
    def make_run_log(run_no: int) -> Record:
        started_at = NOW - timedelta(
            hours=rng.choice([26, 26, 100, 168, 169]), seconds=rng.choice([0, 0, 18])
        )
        steps = [
            {"step": "load", "row_count": 5},
            {"step": "load", "row_count": None},
            None,
        ]
        return rng.fields(
            completed_at=[
                started_at + timedelta(seconds=seconds)
                for seconds in (0, 0.25, 90, -30)
            ],
            status=["completed", "Completed", "failed"],
            steps_completed=[[], ["load", None]],
            steps_failed=[[], ["train"]],
            rows_processed=[[], steps, steps[:1] * 2],
        ) | {
            "run_id": f"r{run_no}",
            "job_name": rng.choice(["daily"] * 9 + ["all", "Daily", ""]),
            "started_at": started_at,
        }

    return [make_run_log(run_no) for run_no in range(50)]


def _generate_sku_inventory_history(rng: _RandomDataGenerator) -> list[Record]:
    return [
        {
            "history_id": history_id,
            "sku_id": rng.choice([*SKUS[:12], "never sold"]),
            "snapshot_date": NOW.date() - timedelta(days=1 + 7 * rng.randrange(20)),
            "ingested_at": rng.moment(2),
        }
        | rng.fields(
            avg_daily_demand=["0", "1", "2.5"],
            lead_time_days=[-1, 0, 6, 7, 8, 14, 15, 30, 10**12],
            demand_std=["0", "0.5", "3"],
            stock_on_hand=[-2, 0, 1, 7, 14, 35, 100, 10**9],
        )
        for history_id in range(400)
    ]
