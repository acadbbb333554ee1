"""Dates taken from instants are UTC dates whatever the session time zone."""

from conftest import duck

from ridgeline.jobs import fleet, rides


def test_utc_dates_under_another_session_zone(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted(tuple(r) for r in rides.late_landings(spark, sf0001).collect())
        declared = sorted((r.vehicle_id or 0, r.change_date) for r in fleet.declared_register(spark, sf0001).collect())
        as_of = fleet.register_as_of(spark, sf0001).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    con = duck(sf0001)
    assert got == sorted(tuple(r) for r in con.execute(rides.LATE_LANDINGS_SQL).fetchall())
    assert declared == sorted((r[0] or 0, r[3]) for r in con.execute(fleet.DECLARED_REGISTER_SQL).fetchall())
    assert as_of == con.execute(f"SELECT count(*) FROM ({fleet.VEHICLES_AS_OF_SQL})").fetchone()[0]
