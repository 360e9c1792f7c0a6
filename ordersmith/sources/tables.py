"""Landed tables, one Parquet dataset per table name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import GRID_FORMS_SCHEMA, PO_FORMS_SCHEMA

#: Tables with a declared schema are read with it, so form cells stay text and
#: nothing is inferred from the data.
DECLARED = {"po_forms": PO_FORMS_SCHEMA, "grid_forms": GRID_FORMS_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    """Where the landed table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; raises when it is missing or unreadable."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
