"""Jobs that consolidate a retail chain's price history and model prices and demand from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline, lit, trim, upper

from loadbay.frames import ObservedMetrics, to_struct_type, spread, union_all
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.tables import read_table
from loadbay.operators import pricing
from loadbay.operators.records import RecordLayout, read_json_objects
from loadbay.operators.rules import holds

FEED_SCHEMA = "store_code string, sku string, seen_at timestamp_ntz, price decimal(8,2)"

# Higher prices are assumed to have a misplaced decimal point.
MAX_PLAUSIBLE_PRICE = 100


def unify_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union prices from the monthly table, the JSON feed and the receipts into one clean table."""
    sandbox = Sandbox(spark, data_dir)
    metrics = ObservedMetrics()
    layout = RecordLayout(to_struct_type(FEED_SCHEMA))
    feed = read_json_objects(spread(sandbox.table("price_feed")), layout, metrics)
    line_items = sandbox.table("receipt_docs").select(
        "store_code", "sold_at", inline("line_items")
    )
    sources = {
        "table": (sandbox.table("price_history"), "price_month", "price"),
        "feed": (feed, "seen_at", "price"),
        "receipt": (line_items, "sold_at", "unit_price"),
    }
    observations = union_all(
        [_observations(name, *args) for name, args in sources.items()]
    )
    is_valid = holds(
        (col("store_code") != "")
        & (col("sku") != "")
        & col("observed_on").isNotNull()
        & (col("price") > 0)
    )
    rejected_counts = {
        name: count_if((col("origin") == name) & ~is_valid) for name in sources
    }
    valid_df = metrics.watch(observations, **rejected_counts).filter(is_valid)
    return sandbox.store_and_log(
        "unify_price_history", valid_df, sandbox.files("prices"), metrics
    )


def price_forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write next year's price forecast for each product and store, along with backtest results."""
    sandbox = Sandbox(spark, data_dir)
    forecasts = pricing.forecast_prices(sandbox.table("price_history"))
    return sandbox.store(forecasts, sandbox.files("forecasts", mode="replace"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's percentage change in units sold for a 1% price increase."""
    return pricing.estimate_price_elasticities(_read_plausible_sales(spark, data_dir))


def demand_at_raised_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict last year's monthly sales from earlier years, at actual and 5% higher prices."""
    demand = pricing.simulate_price_change(
        _read_plausible_sales(spark, data_dir), factor=1.05
    )
    raised_units = col("changed_units").alias("raised_units")
    return demand.select(
        "price_id", "units_sold", "baseline_units", "predicted_units", raised_units
    )


def _observations(origin: str, df: DataFrame, time: str, price_col: str) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        *(upper(trim(key_col)).alias(key_col) for key_col in ("store_code", "sku")),
        col(time).cast("date").alias("observed_on"),
        col(price_col).alias("price"),
    )


def _read_plausible_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    price = col("price")
    is_plausible = (
        (col("units_sold") > 0) & (price > 0) & (price <= MAX_PLAUSIBLE_PRICE)
    )
    return read_table(spark, data_dir, "price_history").filter(is_plausible)
