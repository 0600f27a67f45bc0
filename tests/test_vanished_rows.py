"""Silver after landed files are removed or emptied: as if they had never been there."""

import os

import pandas as pd
import pytest
from rows import customer, order, product, write_daily_file

from retaillake.plans.lake import (
    Lake, read_audit, read_quarantine, read_silver, rebuild_history, resume_rebuild, store_raw_of,
)
from retaillake.plans.landing import load_landing

NAMES = ("customers", "products", "orders")
DAYS = [f"2024-01-0{d}" for d in (1, 2, 3)]


def _state(spark, lake):
    tables = [read_silver(spark, lake, n) for n in NAMES] + [read_quarantine(spark, lake), read_audit(spark, lake, NAMES)]
    return [sorted(map(str, t.collect())) for t in tables]


@pytest.mark.parametrize("day, job", [(1, resume_rebuild), (2, rebuild_history)])
def test_silver_follows_files_that_go(spark, scratch, day, job):
    root = scratch + "/landing"

    def land(name, at, rows):
        write_daily_file(f"{root}/shop/{name}", name, f"{DAYS[at]}.parquet", rows)

    # Customer c2 and product p1 come twice; their orders lean on the first copy.
    land("customers", 0, [customer("c1")])
    land("customers", day, [customer("c2"), customer("c4", email="none")])
    land("products", 0, [product("p1")])
    land("products", day, [product("p2")])
    for at in range(3):
        land("orders", at, [order(f"o{at}", "c1", "p1"), order(f"q{at}", "c2", "p2"), order(None, "c1", "p1")])
    lake, fresh = Lake(scratch + "/lake"), Lake(scratch + "/fresh")
    load_landing(spark, root, lake, NAMES)
    rebuild_history(spark, store_raw_of(spark, lake), lake)

    os.remove(f"{root}/shop/customers/{DAYS[day]}.parquet")
    pd.DataFrame().to_parquet(f"{root}/shop/orders/{DAYS[day]}.parquet")
    if day == 1:
        land("customers", 2, [customer("c2")])
    for each in (lake, fresh):
        load_landing(spark, root, each, NAMES)
    job(spark, store_raw_of(spark, lake), lake)
    rebuild_history(spark, store_raw_of(spark, fresh), fresh)
    got = _state(spark, lake)
    assert got == _state(spark, fresh) and got[0]
    resume_rebuild(spark, store_raw_of(spark, lake), lake)
    assert got == _state(spark, lake)
