"""Landing ingestion: parsing, rescued data, the load log and restarts."""

import datetime as dt
import re

from conftest import assert_same_rows
from pyspark.sql import functions as F
from ridgeline.sources.landing import ArchivedLanding, parse_ride_lines

LINE_SCHEMA = "file_path string, file_modified timestamp, landed_run int, line_no int, line string"
T0 = dt.datetime(2025, 1, 2, 3, 4, 5)
PATH = "landing/pep_pickup_date_txt=2025-01-01/a b.json"


def lines(spark, texts, path=PATH, modified=T0, run=1):
    return spark.createDataFrame([(path, modified, run, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_field_parsing_and_rescue(spark):
    # Made-up landed lines: a clean one, a bad number, an unknown field, a cut-off line, a quoted object.
    texts = [
        '{"VendorID":2,"trip_distance":"1.5","tpep_pickup_datetime":"2025-01-01T10:00:00"}',
        '{"VendorID":"2.5","fare_amount":"N/A","passenger_count":"3"}',
        '{"vendorid":2,"airport_fee":1.75}',
        '{"VendorID": 2, "PULoc',
        '"{\'VendorID\': 1}"',
        "",
    ]
    archive = ArchivedLanding(lines(spark, texts))
    out = parse_ride_lines(archive.lines(archive.versions()), rescued=True).orderBy("file_path").collect()
    assert len(out) == 5
    by_vendor = {r._rescued_data: r for r in out}
    clean = [r for r in out if r._rescued_data is None]
    assert len(clean) == 1 and clean[0].VendorID == 2 and abs(clean[0].trip_distance - 1.5) < 1e-6
    assert clean[0].tpep_pickup_datetime == dt.datetime(2025, 1, 1, 10, 0)
    assert clean[0].pep_pickup_date_txt == "2025-01-01" and clean[0]._file_name == "a%20b.json"
    import json

    rescued = [json.loads(k) for k in by_vendor if k]
    assert {"VendorID": "2.5", "fare_amount": "N/A"} in rescued
    assert {"vendorid": "2", "airport_fee": "1.75"} in rescued
    assert sum("_raw" in r for r in rescued) == 2
    bad = [r for r in out if r._rescued_data and "N/A" in r._rescued_data][0]
    assert bad.VendorID is None and bad.fare_amount is None and bad.passenger_count == 3


def test_line_parser_is_compiled(spark, capsys):
    parse_ride_lines(lines(spark, ['{"VendorID":1}']).withColumn("_file_name", F.lit("a.json"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM leaves longer methods uncompiled
