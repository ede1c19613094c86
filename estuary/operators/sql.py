"""SQL text over named inputs, with values passed as parameters, never spliced in."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from estuary.operators import tables


def run_sql(spark: SparkSession, query: str, *, views: dict[str, DataFrame] | None = None, args: dict[str, Any] | None = None) -> DataFrame:
    """Run `query`, in which `{name}` stands for the DataFrame `views[name]` and `:name` for the value `args[name]`.

    No temporary view of the caller is touched. Names of tables can be
    parameters too, through `IDENTIFIER(:name)`.
    """
    result = spark.sql(query, args=args or {}, **(views or {}))
    return result.select("*")  # builds on the resolved plan, so that it can be stored later


def create_table_as_select(
    spark: SparkSession,
    query: str,
    name: str,
    *,
    views: dict[str, DataFrame] | None = None,
    args: dict[str, Any] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Store the result of a SQL query as the new table `name`; fail if it exists."""
    if tables.table_exists(spark, name):
        raise tables.TableExistsError(f"table {name} already exists")
    return tables.create_table(run_sql(spark, query, views=views, args=args), name, location=location)
