"""Analyses over the given tables against their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from larder import jobs
from larder.plans.reference import standalone_sql
from tests import oracle

ANALYSES = [
    "core_row_counts",
    "daily_city_kpis",
    "store_monthly_pnl",
    "item_fill_rate",
    "hourly_demand_heatmap",
    "order_replacement_flags",
    "user_order_summary",
    "payment_mix_pivot",
    "order_funnel_daily",
    "item_pair_counts",
    "cancellation_reason_breakdown",
    "top_items_by_city_month",
    "store_profit_rank",
    "top_users_per_store",
    "store_month_to_date",
    "mart_reconciliation",
    "replacement_pairs",
    "courier_daily_performance",
    "delivery_duration_by_city",
    "category_turnover_rollup",
    "turnover_cube",
    "items_mart_key_clashes",
    "store_item_rolling_7d",
    "rfm_scores",
    "weekly_cohort_retention",
    "stage_durations",
    "courier_shifts",
    "order_restatements",
    "feed_file_profile",
    "duplicate_feed_rows",
    "resent_files",
    "order_anomalies",
    "check_numeric_range",
    "item_price_history",
    "number_order_lines",
    "user_phone_history",
    "shared_phone_users",
    "peak_deliveries",
    "courier_overlaps",
    "reorder_survival",
    "cascade_delete_items_couriers",
    "store_city_mismatch",
    "cascade_delete_orders",
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    con = oracle.connect(folder)
    oracle.assert_same(getattr(jobs, name)(spark, folder), con, standalone_sql(name))
