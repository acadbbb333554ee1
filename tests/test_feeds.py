"""The loader of landed JSON feeds, and the audit of deliveries."""

from __future__ import annotations

import datetime as dt
import json
import os

from conftest import assert_same_rows

from ridgeline.jobs import fleet


def land(folder, name: str, rows: list) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join((r if isinstance(r, str) else json.dumps(r, ensure_ascii=False)) + "\n" for r in rows))


def table_rows(spark, name: str) -> list[tuple]:
    return sorted(map(tuple, spark.table(name).collect()), key=repr)


def test_delivery_audit_matches_sql(spark, sf0001):
    assert assert_same_rows(fleet.delivery_audit(spark, sf0001), fleet.DELIVERY_AUDIT_SQL, sf0001) > 50
