"""Readers for the input tables.

The jobs read a folder holding one Parquet table per input
(``<folder>/<name>.parquet``). Files in the formats the ratings service
receives them in (JSON lines, CSV with a header, raw text lines, bzip2 or not)
are read with the same declared schemas by ``scan_json``, ``scan_csv`` and
``scan_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratewise import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(folder, name))


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; the codec follows the file extension (``.bz2`` is splittable).

    Without a schema Spark infers one, with alphabetically ordered columns and
    every integer as bigint; passing the schema saves the inference pass.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             line_breaks: bool = False) -> DataFrame:
    """CSV with a header row. Quoted fields may hold commas and doubled quotes.

    With ``line_breaks`` they may hold line breaks too; each file is then read by one task.
    Without a schema every column is a string, as the file states it.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines as one ``value`` column, read directly from ``.bz2`` if compressed."""
    return spark.read.text(path)
