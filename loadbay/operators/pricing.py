"""Price and demand models built on a loaded price history.

The history has ``store_code``, ``sku``, ``price_month``, ``price``, ``units_sold`` and
``on_promo``; a series is one product in one store. All models are fitted from distributed
aggregates, so a product's rows are never collected in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_prepend,
    avg,
    cos,
    count,
    exp,
    least,
    lit,
    log,
    month,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    sin,
    when,
)

from loadbay.operators.quantiles import compute_medians
from loadbay.storage import materialize

SERIES_KEY = ["store_code", "sku"]

SEASON_HARMONICS = 2
# Shrinks coefficients towards zero for products with little data and keeps the system non-singular.
RIDGE_PENALTY = 0.01


def detect_price_jumps(prices_df: DataFrame, min_percent: int) -> DataFrame:
    """Return month-over-month price changes of at least ``min_percent`` percent.

    Expects one price per store, product and month.
    """
    price = F.col("price")
    previous_price = F.col("previous_price")
    previous_month_df = prices_df.select(
        *SERIES_KEY,
        add_months("price_month", 1).alias("price_month"),
        price.alias("previous_price"),
    )
    direction = when(price > previous_price, "up").otherwise("down").alias("direction")
    return (
        prices_df.join(previous_month_df, [*SERIES_KEY, "price_month"])
        .filter(F.abs(price - previous_price) * 100 >= previous_price * min_percent)
        .select(*SERIES_KEY, "price_month", previous_price, price, direction)
    )


def forecast_prices(history_df: DataFrame) -> DataFrame:
    """Forecast next year's price for each active series, with a backtest on the latest year.

    The yearly price is the median non-promotional price. The forecast applies the product's median
    year-over-year growth rate across stores, falling back to the median rate of all products.
    """
    regular_df = history_df.filter(
        (F.col("price") > 0) & ~F.col("on_promo").eqNullSafe(True)
    )
    with_year_df = regular_df.withColumn("year", F.year("price_month"))
    yearly_df = materialize(
        compute_medians(with_year_df, [*SERIES_KEY, "year"], "price")
    )
    latest_year = yearly_df.agg(F.max("year")).first()[0]
    previous_year_df = yearly_df.select(
        *SERIES_KEY,
        (F.col("year") + 1).alias("year"),
        F.col("median").alias("previous"),
    )
    yoy_df = yearly_df.join(previous_year_df, [*SERIES_KEY, "year"], "left")

    growth = F.col("median") / F.col("previous")
    rates_df = materialize(
        yoy_df.groupBy("sku").agg(
            percentile_approx(growth, 0.5).alias("rate"),
            percentile_approx(when(F.col("year") < latest_year, growth), 0.5).alias(
                "old_rate"
            ),
        )
    )
    overall_df = rates_df.agg(
        *(percentile_approx(r, 0.5).alias(r) for r in ("rate", "old_rate"))
    )
    latest_df = yoy_df.filter(F.col("year") == latest_year).join(rates_df, "sku")
    fallback_rates = {
        name: rate or 1.0 for name, rate in overall_df.first().asDict().items()
    }
    return latest_df.fillna(fallback_rates).select(
        *SERIES_KEY,
        F.col("median").alias("last_price"),
        (F.col("previous") * F.col("old_rate")).alias("backtest_price"),
        (F.col("year") + 1).alias("forecast_year"),
        (F.col("median") * F.col("rate")).alias("forecast_price"),
    )


def estimate_price_elasticities(sales_df: DataFrame) -> DataFrame:
    """Estimate each product's price elasticity by log-log regression with store fixed effects."""
    log_units = log("units_sold")
    log_price = log("price")
    price_varies = F.min("price") < F.max("price")
    series_stats_df = sales_df.groupBy(*SERIES_KEY).agg(
        count("*").alias("observations"),
        when(price_varies, regr_sxy(log_units, log_price)).alias("covariation"),
        when(price_varies, regr_sxx(log_units, log_price)).alias("variation"),
    )
    return series_stats_df.groupBy("sku").agg(
        F.sum("observations").alias("observations"),
        count("*").alias("stores"),
        (F.sum("covariation") / F.sum("variation")).alias("elasticity"),
    )


def fit_demand(sales_df: DataFrame) -> DataFrame:
    """Fit log units with per-series intercepts (``level``) and per-product slopes (``effects``).

    The coefficients for log price, promotion and seasonality are fitted by within-store least
    squares. A positive price coefficient is treated as noise and clipped to zero.
    """
    features = _demand_features(F.col("price"))
    num_features = len(features)
    col_names = [f"v{i}" for i in range(num_features + 1)]
    training_df = sales_df.select(*SERIES_KEY, *features, log("units_sold")).toDF(
        *SERIES_KEY, *col_names
    )
    matrix_indices = [
        (row, col)
        for row in range(num_features)
        for col in range(row, num_features + 1)
    ]

    def sum_centred_products(x_col: str, y_col: str) -> Column:
        return F.sum(F.col(x_col) * F.col(y_col)) - F.sum(x_col) * F.sum(y_col) / count(
            "*"
        )

    series_stats_df = materialize(
        training_df.groupBy(*SERIES_KEY).agg(
            *(avg(name).alias(name) for name in col_names),
            *(
                sum_centred_products(col_names[r], col_names[c]).alias(
                    _matrix_column_name(r, c)
                )
                for r, c in matrix_indices
            ),
        )
    )
    normal_equations_df = series_stats_df.groupBy("sku").agg(
        *(
            (F.sum(_matrix_column_name(r, c)) + (RIDGE_PENALTY if r == c else 0)).alias(
                _matrix_column_name(r, c)
            )
            for r, c in matrix_indices
        )
    )
    price_coef = least(F.col("effects")[0], lit(0.0))
    clipped_coefs = array_prepend(
        F.slice("effects", 2, num_features - 1), price_coef
    ).alias("effects")
    coefs_df = materialize(
        _solve_symmetric(normal_equations_df, num_features).select("sku", clipped_coefs)
    )
    intercept = F.col(col_names[num_features]) - _linear_predictor(
        [F.col(name) for name in col_names[:num_features]]
    )
    return series_stats_df.join(coefs_df, "sku").select(
        *SERIES_KEY, intercept.alias("level"), "effects"
    )


def predict_units(price: Column) -> Column:
    """Predict units sold at ``price`` for sales rows joined with the output of ``fit_demand``."""
    return exp(F.col("level") + _linear_predictor(_demand_features(price)))


def simulate_price_change(sales_df: DataFrame, factor: float) -> DataFrame:
    """Predict the latest year's sales at the actual price and at that price times ``factor``.

    The model is trained on earlier years. Only series that also had sales in the previous year are
    included; ``baseline_units`` is their mean units sold in that year.
    """
    year = F.year("price_month")
    latest_year = lit(sales_df.agg(F.max(year)).first()[0]).cast("int")
    baseline_df = (
        sales_df.filter(year == latest_year - 1)
        .groupBy(*SERIES_KEY)
        .agg(avg("units_sold").alias("baseline_units"))
    )
    model_df = materialize(
        fit_demand(sales_df.filter(year < latest_year)).join(baseline_df, SERIES_KEY)
    )
    price = F.col("price").cast("double")
    return (
        sales_df.filter(year == latest_year)
        .join(model_df, SERIES_KEY)
        .select(
            *sales_df.columns,
            "baseline_units",
            predict_units(price).alias("predicted_units"),
            predict_units(price * factor).alias("changed_units"),
        )
    )


def _demand_features(price: Column) -> list[Column]:
    angle = month("price_month") * (2 * math.pi / 12)
    harmonics = range(1, SEASON_HARMONICS + 1)
    fourier_terms = [
        trig_fn(angle * harmonic) for harmonic in harmonics for trig_fn in (sin, cos)
    ]
    return [
        log(price),
        F.col("on_promo").eqNullSafe(True).cast("double"),
        *fourier_terms,
    ]


def _linear_predictor(features: list[Column]) -> Column:
    return sum(F.col("effects")[i] * feature for i, feature in enumerate(features))


def _matrix_column_name(row: int, col: int) -> str:
    return f"a{row}_{col}"


def _solve_symmetric(equations_df: DataFrame, size: int) -> DataFrame:
    """Solve each row's positive definite system by Gaussian elimination, adding ``effects``.

    Each row holds the upper triangle of its matrix, with the right-hand side as column ``size``.
    """

    def entry(row: int, col: int) -> Column:
        return F.col(_matrix_column_name(row, col))

    for pivot in range(size - 1):
        equations_df = equations_df.withColumns(
            {
                _matrix_column_name(r, c): entry(r, c)
                - entry(pivot, r) * entry(pivot, c) / entry(pivot, pivot)
                for r in range(pivot + 1, size)
                for c in range(r, size + 1)
            }
        )
    for row in reversed(range(size)):
        known_terms = sum(
            entry(row, col) * entry(col, size) for col in range(row + 1, size)
        )
        solution = (entry(row, size) - known_terms) / entry(row, row)
        equations_df = equations_df.withColumn(_matrix_column_name(row, size), solution)
    return equations_df.withColumn(
        "effects", array(*(entry(row, size) for row in range(size)))
    )
