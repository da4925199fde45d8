"""Registering input files as typed catalog tables that SQL can use by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def register_external_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                            fmt: str = "parquet") -> DataFrame:
    """Create ``name`` over the file(s) at ``path`` with a declared schema, without copying.

    Creating it again with the same location leaves the catalog unchanged; a
    different location under the same name is an error rather than a silent
    switch of what the name means.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if spark.catalog.tableExists(name):
        location = _location(spark, name)
        if location is not None and location.rstrip("/") != _qualify(spark, path).rstrip("/"):
            raise ValueError(f"table {name} already points at {location}, not {path}")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def _qualify(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            return row[1]
    return None
