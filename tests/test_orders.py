"""Order jobs against their reference SQL at sf0.01 and on the odd-row copy."""

from __future__ import annotations

import os

import pytest

from strata.plans import orders as P
from tests.compare import assert_same

CASES = [
    (P.apply_quality, P.APPLY_QUALITY_SQL, False, ()),
    (P.dedupe_latest, P.DEDUPE_LATEST_SQL, False, ()),
    (P.find_bad_rows, P.FIND_BAD_ROWS_SQL, False, ()),
    (P.quality_report, P.QUALITY_REPORT_SQL, False, ()),
    (P.partition_profile, P.PARTITION_PROFILE_SQL, True, ()),
    (P.order_silver_load, P.ORDER_SILVER_SQL, False, ("_processed_at",)),
    (P.count_by, P.COUNT_BY_SQL, False, ()),
    (P.order_load_reconcile, P.ORDER_LOAD_RECONCILE_SQL, False, ()),
    (P.quarantine_summary, P.QUARANTINE_SUMMARY_SQL, False, ()),
    (P.late_arriving_orders, P.LATE_ARRIVING_ORDERS_SQL, False, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered, ignore):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered, ignore=ignore)
