"""Streams on small landing folders built by the tests (made-up trades), against batch equivalents."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from strata.operators.tables import move_into_place

T0 = datetime(2024, 3, 5, 10, 0, 0)


def _trade(eid, minute, file_no, side="BUY", qty=1.0, price=10.0, symbol="AAA"):
    ts = (T0 + timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return (eid, ts, "T1", "AC1", symbol, side, qty, price, "USD", "TRADE", f"f{file_no:03d}.json",
            T0 + timedelta(hours=1, seconds=file_no))


# made-up deliveries: a redelivery in a later file, a late trade, an invalid side and a blank id
FILES = [
    [_trade("e1", 0, 0), _trade("e2", 1, 0, "SELL")],
    [_trade("e3", 12, 1), _trade("e1", 0, 1)],
    [_trade("e4", 30, 2, symbol="BBB")],
    [_trade("e5", 2, 3), _trade("e6", 31, 3, "HOLD"), _trade(" ", 31, 3), _trade("e7", 45, 3, "SELL", 2.0, 5.0)],
    [_trade("e8", 50, 4), _trade("e4", 30, 4, symbol="BBB")],
]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_folder_moved_into_place_replaces_none(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / name).touch()
        move_into_place(spark, str(tmp_path / name), str(tmp_path / "table" / "part"))
    assert [f.name for f in (tmp_path / "table" / "part").iterdir()] == ["first"]
