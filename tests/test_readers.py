"""Landing CSV reader and contact conforming on rows the tests write (made-up values)."""

from __future__ import annotations

import os
from strata.sources.landing import read_landing


def test_read_landing_keeps_every_value_as_text(spark, tmp_path):
    folder = tmp_path / "orders" / "load_date=2024-04-01"
    os.makedirs(folder)
    # made-up order lines, including bad values that must survive as text
    (folder / "orders.csv").write_text(
        "order_id,customer_id,product_id,quantity,unit_price,order_ts,status,updated_at\n"
        "O1,C1,P1,2,10.50,2024-04-01T10:00:00Z,placed,2024-04-01T10:00:00Z\n"
        " O2 ,,P2,N/A,$9.99,not-a-time,PENDING,\n"
    )
    df = read_landing(spark, str(tmp_path / "orders"))
    rows = sorted(df.collect(), key=lambda r: r.order_id)
    assert [f.dataType.simpleString() for f in df.schema.fields][:8] == ["string"] * 8
    assert rows[0].order_id == " O2 " and rows[0].quantity == "N/A" and rows[0].customer_id is None
    assert rows[1].unit_price == "10.50" and str(rows[1].load_date) == "2024-04-01"
    assert rows[1].source_file.endswith("orders.csv")
