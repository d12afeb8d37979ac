"""Trade jobs against their reference SQL at sf0.01 and on the odd-row copy."""

from __future__ import annotations

import os

import pytest

from strata.plans import trades as T
from tests.compare import assert_same

CASES = [
    (T.trade_silver_load, T.TRADE_SILVER_SQL, False, ("_processed_at",)),
    (T.trade_error_load, T.TRADE_ERRORS_SQL, False, ()),
    (T.trade_error_counts, T.TRADE_ERROR_COUNTS_SQL, False, ()),
    (T.symbol_window_metrics, T.SYMBOL_WINDOW_METRICS_SQL, False, ()),
    (T.window_metrics_sorted, T.WINDOW_METRICS_SORTED_SQL, True, ()),
    (T.dashboard_rollup_publish, T.DASHBOARD_ROLLUP_SQL, False, ()),
    (T.market_totals, T.MARKET_TOTALS_SQL, False, ()),
    (T.activity_by_minute, T.ACTIVITY_BY_MINUTE_SQL, False, ()),
    (T.window_symbol_table, T.WINDOW_SYMBOL_TABLE_SQL, False, ()),
    (T.filter_facets, T.FILTER_FACETS_SQL, False, ()),
    (T.top_symbols_by_count, T.TOP_SYMBOLS_BY_COUNT_SQL, True, ()),
    (T.top_symbols_by_value, T.TOP_SYMBOLS_BY_VALUE_SQL, True, ()),
    (T.buy_sell_union, T.BUY_SELL_UNION_SQL, False, ()),
    (T.trade_summary, T.TRADE_SUMMARY_SQL, False, ()),
    (T.trades_by_symbol, T.TRADES_BY_SYMBOL_SQL, True, ()),
    (T.trades_by_side, T.TRADES_BY_SIDE_SQL, False, ()),
    (T.reconcile_values, T.RECONCILE_VALUES_SQL, False, ()),
    (T.layer_counts, T.LAYER_COUNTS_SQL, False, ()),
    (T.duplicate_keys, T.DUPLICATE_KEYS_SQL, False, ()),
    (T.drop_duplicates, T.DROP_DUPLICATES_SQL, False, ()),
    (T.key_skew_profile, T.KEY_SKEW_PROFILE_SQL, True, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered, ignore):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered, ignore=ignore)
