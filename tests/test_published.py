"""Published register changes against registers built from scratch after each delivery."""

import pytest
from conftest import duck, rows_of

from ridgeline.jobs import fleet

COLUMNS = ["vehicle_id", "changed_at", "vendor_id", "base_name", "vehicle_status", "seat_count", "wheelchair_ok", "plate", "note"]


def registers(data_dir):
    """The register after each delivery, by vehicle."""
    con = duck(data_dir)
    con.execute(f"CREATE TABLE every AS SELECT * FROM '{data_dir}/fleet_changes.parquet'")
    for (delivery,) in con.execute("SELECT DISTINCT delivery FROM every ORDER BY 1").fetchall():
        con.execute(f"CREATE OR REPLACE VIEW fleet_changes AS SELECT * FROM every WHERE delivery <= {delivery}")
        frame = con.execute(fleet.VEHICLES_FULL_FEED_SQL).df()[COLUMNS]
        yield delivery, {row[0]: row for row in rows_of(frame)}


def expected(data_dir):
    before = {}
    for delivery, after in registers(data_dir):
        for vehicle in before.keys() | after.keys():
            old, new = before.get(vehicle), after.get(vehicle)
            if old != new:
                yield (delivery, "insert" if old is None else "delete" if new is None else "update", *(new or old))
        before = after


def check(spark, data_dir):
    published = fleet.register_changes(spark, data_dir)
    assert published.columns == ["delivery", "change_type", *COLUMNS]
    got, want = rows_of(published.toPandas()), sorted(expected(data_dir), key=repr)
    assert len(got) == len(want)
    assert got == want
    assert {"insert", "update", "delete"} <= {row[1] for row in got}


def test_each_delivery_publishes_the_rows_it_changed(spark, sf0001):
    check(spark, sf0001)


def test_odd_rows(spark, data_root):
    check(spark, f"{data_root}/odd")
