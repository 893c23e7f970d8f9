"""Tests for the pricing models, using synthetic histories with known parameters."""

import math
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadbay.operators import pricing
from tests.comparing import to_multiset

PRICE_HISTORY_SCHEMA = (
    "store_code string, sku string, price_month date, price decimal(8,2), units_sold int, "
    "on_promo boolean"
)
ELASTICITIES = {"tea": -0.5, "cake": -1.5}


def generate_constant_elasticity_sales(season=0.0):
    rng = random.Random(8)
    for sku, elasticity in ELASTICITIES.items():
        for store, base_demand in [("small", 1e5), ("large", 9e5)]:
            for year in (2020, 2021, 2022):
                for month in range(1, 13):
                    price = Decimal(rng.randint(300, 900)) / 100
                    seasonal_factor = math.exp(season * math.sin(month * math.pi / 6))
                    units = round(
                        base_demand * float(price) ** elasticity * seasonal_factor
                    )
                    yield store, sku, date(year, month, 1), price, units, None


def test_elasticity_ignores_store_size_and_requires_price_variation(frame):
    fixed_price_rows = [
        (s, "water", date(2020, 1, 1), Decimal(p), 5, None)
        for s, p in ["a1", "a1", "b2"]
    ]
    result_df = pricing.estimate_price_elasticities(
        frame(
            [*generate_constant_elasticity_sales(), *fixed_price_rows],
            PRICE_HISTORY_SCHEMA,
        )
    )
    elasticities = {row.sku: row.elasticity for row in result_df.collect()}
    assert elasticities == pytest.approx(ELASTICITIES | {"water": None}, abs=1e-3)


def test_demand_model_trains_on_prior_years_only(frame):
    sales_df = frame(
        generate_constant_elasticity_sales(season=0.3), PRICE_HISTORY_SCHEMA
    ).withColumn("true_units", col("units_sold"))
    masked_units = when(F.year("price_month") == 2022, 1).otherwise(col("units_sold"))
    predictions_df = pricing.simulate_price_change(
        sales_df.withColumn("units_sold", masked_units), 1.05
    )
    assert predictions_df.count() == 48
    for row in predictions_df.collect():
        assert row.predicted_units == pytest.approx(row.true_units, rel=0.01)
        demand_ratio = row.changed_units / row.predicted_units
        assert demand_ratio == pytest.approx(1.05 ** ELASTICITIES[row.sku], rel=0.001)


def test_price_increase_never_increases_predicted_demand(frame):
    days = [date(year, 1, day) for year in (2021, 2022) for day in (1, 2)]
    sales_df = frame(
        [("a", "tea", day, Decimal(day.day), day.day * 9, None) for day in days],
        PRICE_HISTORY_SCHEMA,
    )
    predictions = pricing.simulate_price_change(sales_df, 1.05).collect()
    assert [row.changed_units / row.predicted_units for row in predictions] == [1, 1]


def test_backtest_holds_out_last_year(frame):
    prices = [
        ("a", "tea", 2020, "1.00", None),
        ("a", "tea", 2021, "2.00", False),
        ("a", "tea", 2021, "0.10", True),
        ("a", "tea", 2022, "1.00", None),
        ("a", "tea", 2022, "2.00", None),
        ("a", "tea", 2022, "0.00", None),
        ("a", "young", 2021, "5.00", None),
        ("a", "young", 2022, "5.00", None),
        ("b", "young", 2022, "7.00", None),
        ("a", "ended", 2021, "9.00", None),
    ]
    history = [
        (s, p, date(y, 1, 1), Decimal(price), 1, promo)
        for s, p, y, price, promo in prices
    ]
    forecast_df = pricing.forecast_prices(frame(history, PRICE_HISTORY_SCHEMA)).drop(
        "forecast_price"
    )
    assert to_multiset(forecast_df) == to_multiset(
        [
            ("a", "tea", 1.5, 4.0, 2023),
            ("a", "young", 5.0, 10.0, 2023),
            ("b", "young", 7.0, None, 2023),
        ]
    )
