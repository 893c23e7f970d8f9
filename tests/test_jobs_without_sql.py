"""Invariant checks for built-in jobs that have no single exact expected result."""

import json
from bisect import bisect_left
from collections import Counter
from decimal import Decimal
from statistics import median

from loadbay.jobs import conversions, discovery, prices, transfers
from loadbay.jobs.tables_sql import FEED_RECORDS, INFERRED_CRASHES
from tests.comparing import to_multiset, is_approx_quantile, fetch_sql_rows


def without_null_members(value):
    if isinstance(value, dict):
        return {
            key: without_null_members(v) for key, v in value.items() if v is not None
        }
    return list(map(without_null_members, value)) if isinstance(value, list) else value


def test_row_limit_jobs_return_subset_of_source_records(spark, data_dir):
    rows = to_multiset(conversions.csv_to_csv_row_limit(spark, data_dir))
    assert rows.total() == 100 and rows <= to_multiset(
        fetch_sql_rows(data_dir, INFERRED_CRASHES)
    )
    rows = to_multiset(conversions.csv_to_csv_rows_and_columns(spark, data_dir))
    projection_sql = f"SELECT county, case_no, crash_date FROM ({INFERRED_CRASHES})"
    assert rows.total() == 50 and rows <= to_multiset(
        fetch_sql_rows(data_dir, projection_sql)
    )


def test_exported_json_columns_match_source_documents(spark, data_dir):
    nested_columns = ["guest", "line_items", "tags"]
    exported_df = transfers.mongodb_to_csv(spark, data_dir)
    flattened_sql = """SELECT * EXCLUDE (guest, line_items, tags), guest.address.city, len(line_items),
                     len(tags), line_items[1].sku FROM receipt_docs"""
    assert to_multiset(exported_df.drop(*nested_columns)) == to_multiset(
        fetch_sql_rows(data_dir, flattened_sql)
    )
    parsed_rows = [
        [text and json.loads(text, parse_float=Decimal) for text in row]
        for row in exported_df.orderBy("doc_id").select(*nested_columns).collect()
    ]
    source_rows = fetch_sql_rows(
        data_dir,
        f"SELECT {', '.join(nested_columns)} FROM receipt_docs ORDER BY doc_id",
    )
    assert parsed_rows == [without_null_members(list(row)) for row in source_rows]


def test_audit_detects_known_type_losses(spark, data_dir, on_derby):
    rows = transfers.connector_type_loss_audit(spark, data_dir).collect()
    rows_by_key = {
        (row.source_table, row.target_system, row.column_name): row for row in rows
    }
    assert len(rows_by_key) == len(rows) == 6 * (16 + 12 + 9)
    assert {row.verdict for row in rows if row.target_system == "parquet"} == {"kept"}
    assert rows_by_key["taxi_trips", "csv", "total_amount"].verdict == "retyped"
    assert rows_by_key["receipt_docs", "derby", "tags"].verdict == "refused"
    assert rows_by_key["receipt_docs", "derby", "remark"].verdict == "kept"


def test_distinct_estimates(spark, larger_data_dir):
    reference_sql = """
        SELECT name, coalesce(month, 'all'), count(value), count(DISTINCT value)
        FROM (SELECT strftime(recorded_at, '%Y-%m') AS month,
                     COLUMNS('^(trip_id|driver_id|pickup_.*)$')::VARCHAR FROM taxi_trips)
        UNPIVOT (value FOR name IN (trip_id, driver_id, pickup_zone_id, pickup_at))
        GROUP BY name, ROLLUP (month)"""
    rows = discovery.approx_distinct_profile(spark, larger_data_dir).collect()
    for row, expected in zip(
        sorted(rows),
        sorted(fetch_sql_rows(larger_data_dir, reference_sql)),
        strict=True,
    ):
        assert row[:3] == expected[:3] and abs(row[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


def test_quantile_estimates(spark, larger_data_dir):
    reference_sql = """
        SELECT month, name, list(value ORDER BY value)
        FROM (SELECT date_trunc('month', recorded_at)::DATE AS month,
                     COLUMNS('distance|fare|tip|total')::DOUBLE FROM taxi_trips)
        UNPIVOT (value FOR name IN (trip_distance, fare_amount, tip_amount, total_amount))
        GROUP BY ALL"""
    values_by_group = {
        (month, column): values
        for month, column, values in fetch_sql_rows(larger_data_dir, reference_sql)
    }
    rows = discovery.approx_quantile_profile(spark, larger_data_dir).collect()
    assert len(rows) == 6 * len(values_by_group)
    for month, column, percentile, non_null_count, estimate in rows:
        assert non_null_count == len(values_by_group[month, column])
        assert is_approx_quantile(
            values_by_group[month, column], estimate, percentile / 100
        )


def test_frequent_keys(spark, larger_data_dir):
    reference_sql = """
        SELECT name, value, count(*) / (SELECT count(*) FROM taxi_trips) FROM taxi_trips
        UNPIVOT (value FOR name IN (driver_id, pickup_zone_id, dropoff_zone_id)) GROUP BY 1, 2"""
    exact_shares = {
        (column, value): share
        for column, value, share in fetch_sql_rows(larger_data_dir, reference_sql)
    }
    rows = discovery.frequent_key_values(spark, larger_data_dir).collect()
    estimated_shares = {
        (column, value): estimate / total for column, value, estimate, total in rows
    }
    assert {key for key, share in exact_shares.items() if share >= 0.01} <= set(
        estimated_shares
    )
    assert all(
        exact_shares[key] >= 0.005 >= abs(exact_shares[key] - share)
        for key, share in estimated_shares.items()
    )


def test_balanced_ranges(spark, larger_data_dir):
    timestamps = [
        ts
        for (ts,) in fetch_sql_rows(larger_data_dir, "SELECT pickup_at FROM taxi_trips")
    ]
    non_null_timestamps = sorted(ts for ts in timestamps if ts)
    ranges = sorted(discovery.balanced_extract_ranges(spark, larger_data_dir).collect())
    bounds = [row.upper_bound for row in ranges[:-1]]
    assert all(
        is_approx_quantile(non_null_timestamps, bound, i / 16)
        for i, bound in enumerate(bounds, start=1)
    )
    counts = Counter(bisect_left(bounds, ts) if ts else 0 for ts in timestamps)
    assert [row.row_count for row in ranges] == [counts[i] for i in range(16)]


def test_sampled_schema(spark, larger_data_dir):
    docs = fetch_sql_rows(
        larger_data_dir, f"SELECT doc FROM {FEED_RECORDS} WHERE doc IS NOT NULL"
    )
    counts = Counter(key for (doc,) in docs for key in json.loads(doc))
    rows = discovery.sampled_document_schema(spark, larger_data_dir).collect()
    assert {key for key, n in counts.items() if n >= 0.02 * len(docs)} <= {
        r[0] for r in rows
    }
    for key, sample_size, share in rows:
        assert sample_size == min(2000, len(docs))
        assert counts[key] and abs(share - counts[key] / len(docs)) <= 0.05


def test_price_forecast_outperforms_naive_baseline(spark, larger_data_dir):
    yearly_price_sql = """
        SELECT (store_code, sku, year(price_month)), median(price::DOUBLE) FROM price_history
        WHERE price > 0 AND on_promo IS NOT TRUE GROUP BY ALL"""
    median_prices = dict(fetch_sql_rows(larger_data_dir, yearly_price_sql))
    latest_year = max(key[2] for key in median_prices)
    rows = prices.price_forecast_next_year(spark, larger_data_dir).collect()
    assert {(*row[:2], latest_year) for row in rows} == {
        key for key in median_prices if key[2] == latest_year
    }
    errors, naive_errors = [], []
    for store, sku, latest_price, backtest, forecast_year, forecast in rows:
        prior_price = median_prices.get((store, sku, latest_year - 1))
        assert abs(latest_price - median_prices[store, sku, latest_year]) < 1e-9 and (
            backtest is None
        ) == (prior_price is None)
        assert forecast_year == latest_year + 1 and forecast > 0
        if prior_price:
            errors.append(abs(backtest / latest_price - 1))
            naive_errors.append(abs(prior_price / latest_price - 1))
    assert median(errors) <= 0.6 * median(naive_errors)


def test_demand_model_outperforms_prior_year_mean(spark, larger_data_dir):
    rows = prices.demand_at_raised_price(spark, larger_data_dir).collect()
    total_abs_error = sum(abs(row.predicted_units - row.units_sold) for row in rows)
    assert (
        0
        < total_abs_error
        <= 0.8 * sum(abs(row.baseline_units - row.units_sold) for row in rows)
    )
    assert sum(row.raised_units for row in rows) < sum(
        row.predicted_units for row in rows
    )
