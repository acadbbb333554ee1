"""ridgeline: incremental table pipelines on Apache Spark.

Landed JSON files become an audited raw (bronze) table, which is refined into
an enriched (silver) table, checked by data-quality rules, and folded into
current-state (SCD type 1) and history (SCD type 2) tables from change feeds.
Everything is expressed with DataFrames, Spark SQL and Parquet folders.
"""

__all__ = ["functions", "sources", "operators", "tables", "streaming", "plans", "jobs"]
