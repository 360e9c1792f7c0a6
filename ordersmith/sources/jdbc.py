"""Reading ERP tables from the operational database.

:func:`read_jdbc` is a partitioned keyed read: Spark splits the key range into
``num_partitions`` ranges read in parallel, and filters written on the result
are pushed into the database query.  :func:`ordersmith.operators.merge.refresh_copy`
keeps a stored copy in line with what it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A table (or ``(SELECT ...) alias``) from a JDBC source; credentials come from ``properties``."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
