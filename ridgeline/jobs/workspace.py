"""A job's own catalog schema and folder, so repeated runs never collide."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ridgeline.tables.catalog import ensure_schema
from ridgeline.workspace import work_root


@dataclass(frozen=True)
class JobSpace:
    spark: SparkSession
    folder: str
    schema: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"


def job_space(spark: SparkSession, job: str) -> JobSpace:
    """A new folder under the work root and a catalog schema located in it."""
    tag = uuid.uuid4().hex[:10]
    folder = f"{work_root(spark)}/{job}-{tag}"
    schema = f"{job}_{tag}"
    ensure_schema(spark, schema, f"{folder}/catalog")
    return JobSpace(spark, folder, schema)
