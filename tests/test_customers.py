"""Customer dimension, snapshot and sales-fact jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from strata.plans import customers as C
from tests.compare import assert_same

CASES = [
    (C.change_hash, C.CHANGE_HASH_SQL, False),
    (C.customer_dimension_load, C.CUSTOMER_DIMENSION_SQL, False),
    (C.customer_dimension_outcomes, C.CUSTOMER_DIMENSION_OUTCOMES_SQL, False),
    (C.scd2_history, C.SCD2_HISTORY_SQL, True),
    (C.join_missing_keys, C.JOIN_MISSING_KEYS_SQL, False),
    (C.region_row_filter, C.REGION_ROW_FILTER_SQL, False),
    (C.merge_update, C.MERGE_UPDATE_SQL, False),
    (C.customer_snapshot_build, C.CUSTOMER_SNAPSHOT_BUILD_SQL, False),
    (C.snapshot_as_of, C.SNAPSHOT_AS_OF_SQL, False),
    (C.snapshot_history, C.SNAPSHOT_HISTORY_SQL, True),
    (C.change_feed, C.CHANGE_FEED_SQL, False),
    (C.snapshot_except, C.SNAPSHOT_EXCEPT_SQL, False),
    (C.update_where, C.UPDATE_WHERE_SQL, False),
    (C.sales_fact_load, C.SALES_FACT_SQL, False),
    (C.join_as_of, C.JOIN_AS_OF_SQL, False),
    (C.fact_check_rowcount, C.FACT_CHECK_ROWCOUNT_SQL, False),
    (C.join_fact_current_dim, C.JOIN_FACT_CURRENT_DIM_SQL, False),
    (C.regional_sales_report, C.REGIONAL_SALES_SQL, False),
    (C.merge_upsert, C.MERGE_UPSERT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)
