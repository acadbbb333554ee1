"""Leaving columns out of ride tables."""

import pytest
from ridgeline.jobs.rides import bronze_without_audit, bronze_without_audit_strict


@pytest.fixture(scope="module")
def fares(spark):
    return spark.createDataFrame([(2, 12.5, 3.0)], "VendorID int, fare_amount float, `tip amount` float")


def test_bronze_without_its_audit_columns(spark, sf0001):
    rides = bronze_without_audit(spark, sf0001)
    assert rides.columns[0] == "pep_pickup_date_txt" and len(rides.columns) == 19
    assert not [c for c in rides.columns if c.startswith("_")]
    assert rides.count() == spark.read.parquet(f"{sf0001}/trip_loads.parquet").count()
    assert bronze_without_audit_strict(spark, sf0001).columns == rides.columns
