"""Writing derived tables, and names by which other jobs find the newest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table; it is an error if ``path`` exists already."""
    df.write.parquet(path, partitionBy=partition_by)


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Let ``name`` in the catalog stand for the Parquet table at ``path``.

    The name is a view, so the next run replaces what readers see in one step,
    and queries that still read the table before it are not disturbed: its files
    stay.  A table of that name is never replaced but gives an error.
    """
    source = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{source}`")
