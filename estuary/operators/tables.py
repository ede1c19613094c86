"""Catalog-table changes: create, append with a wider schema, add a column, update.

Tables default to the Parquet provider of the session catalog, which cannot
append through `writeTo(...).append()`, merge schemas on write or run UPDATE.
The functions here reach the same end states with DDL plus DataFrame writes:

* a wider append adds the new nullable columns first, then appends by name;
* an update writes the changed table to a new folder and only then moves the
  table's location there, so a failed update leaves the table as it was.

This assumes one writer per table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableExistsError(RuntimeError):
    pass


def quote_name(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def resolve_name(spark: SparkSession, name: str) -> str:
    """The name to use for `name` in this session.

    A three-part `catalog.namespace.table` is kept when that catalog is
    configured (or is the session catalog); otherwise it becomes
    `catalog__namespace.table` in the session catalog, which supports only
    one namespace level.
    """
    parts = name.split(".")
    if len(parts) != 3:
        return name
    catalog = parts[0]
    if catalog == "spark_catalog" or spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        return name
    return f"{catalog}__{parts[1]}.{parts[2]}"


def ensure_namespace(spark: SparkSession, name: str) -> None:
    parts = name.split(".")
    if len(parts) >= 2:
        ns = ".".join(parts[:-1])
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(ns)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    name = resolve_name(spark, name)
    return spark.catalog.tableExists(name)


def create_table(df: DataFrame, name: str, *, provider: str = "parquet", location: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Store `df` as the new table `name`; raise if it already exists.

    Returns the table as a DataFrame read from the catalog.
    """
    spark = df.sparkSession
    name = resolve_name(spark, name)
    if table_exists(spark, name):
        raise TableExistsError(f"table {name} already exists")
    ensure_namespace(spark, name)
    writer = df.writeTo(name).using(provider)
    if location:
        writer = writer.option("path", location)
    if partition_by:
        writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
    writer.create()
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    name = resolve_name(spark, name)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"table {name} has no location")
    return rows[0]["data_type"]


def add_column(spark: SparkSession, name: str, column: str, dtype: str | T.DataType, *, if_missing: bool = False) -> bool:
    """Add a nullable column; old rows read NULL in it. Nothing is rewritten.

    With `if_missing`, a column already present with the same type is kept and
    False is returned; a same-named column of another type is always an error.
    """
    name = resolve_name(spark, name)
    want = T._parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
    for field in spark.table(name).schema.fields:
        if field.name.lower() == column.lower():
            if field.dataType != want:
                raise TypeError(f"{name}.{field.name} exists as {field.dataType.simpleString()}, not {want.simpleString()}")
            if if_missing:
                return False
            raise ValueError(f"column {field.name} already exists in {name}")
    spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS (`{column}` {want.simpleString()})")
    spark.catalog.refreshTable(name)
    return True


def append(df: DataFrame, name: str, *, evolve: bool = False) -> None:
    """Append rows to a table, matching columns by name.

    With `evolve`, columns of `df` that the table lacks are added first as
    nullable columns. Table columns absent from `df` receive NULL. A type
    conflict on a shared column is rejected before anything changes.
    """
    spark = df.sparkSession
    name = resolve_name(spark, name)
    table_fields = {f.name.lower(): f for f in spark.table(name).schema.fields}
    extra = []
    for field in df.schema.fields:
        have = table_fields.get(field.name.lower())
        if have is None:
            extra.append(field)
        elif have.dataType != field.dataType and not isinstance(field.dataType, T.NullType):
            raise TypeError(f"{name}.{have.name} is {have.dataType.simpleString()}, rows carry {field.dataType.simpleString()}")
    if extra and not evolve:
        raise ValueError(f"rows carry columns {[f.name for f in extra]} that {name} lacks")
    for field in extra:
        add_column(spark, name, field.name, field.dataType)
    target = spark.table(name).schema.fields
    present = {f.name.lower(): f.name for f in df.schema.fields}
    ordered = [
        (F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target
    ]
    df.select(*ordered).write.insertInto(name)
    spark.catalog.refreshTable(name)


def update(spark: SparkSession, name: str, assignments: dict[str, Column]) -> str:
    """Set columns of every row to expressions of the same (old) row.

    All assignments are applied in one projection, cast to the columns'
    declared types. The new contents go to a fresh sibling folder; the table
    moves there only after the write succeeds. Returns the previous location,
    which earlier DataFrames may still read; its owner can reclaim it.
    """
    name = resolve_name(spark, name)
    table = spark.table(name)
    fields = {f.name.lower(): f for f in table.schema.fields}
    unknown = [c for c in assignments if c.lower() not in fields]
    if unknown:
        raise ValueError(f"unknown columns {unknown} in {name}")
    changed = table.withColumns(
        {fields[c.lower()].name: expr.cast(fields[c.lower()].dataType) for c, expr in assignments.items()}
    )
    return replace_contents(spark, name, changed)


def fill_column(spark: SparkSession, name: str, column: str, dtype: str, value: Column) -> str:
    """Set `column` of every row to `value`, adding it as nullable if the table lacks it.

    The new contents are written before the table changes at all: if that
    fails, the table keeps its columns and rows. Returns the previous location.
    """
    name = resolve_name(spark, name)
    have = {f.name.lower(): f.dataType.simpleString() for f in spark.table(name).schema.fields}.get(column.lower())
    if have not in (None, dtype):
        raise TypeError(f"{name}.{column} exists as {have}, not {dtype}")
    filled = spark.table(name).withColumn(column, value.cast(dtype))
    new = _write_generation(spark, name, filled)
    add_column(spark, name, column, dtype, if_missing=True)
    return _move_to(spark, name, new)


def _detail(spark: SparkSession, name: str, label: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where(F.col("col_name") == label).collect()
    return rows[-1]["data_type"] if rows else ""


def _write_generation(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Write `df` in the table's own format to a fresh sibling folder of its location."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} is partitioned; its rows can't be replaced as a whole")
    new = f"{table_location(spark, name).rstrip('/')}-g{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(_detail(spark, name, "Provider") or "parquet").save(new)
    return new


def _move_to(spark: SparkSession, name: str, new: str) -> str:
    old = table_location(spark, name)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {_sql_text(new)}")
    spark.catalog.refreshTable(name)
    return old


def replace_contents(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Make `df` (which may read the table itself) the table's new contents.

    `df` is written, in the table's format, to a fresh sibling folder of its
    location; only after that write succeeds does the table point there.
    Returns the previous location. A partitioned table is refused unchanged.
    """
    name = resolve_name(spark, name)
    return _move_to(spark, name, _write_generation(spark, name, df.select(*spark.table(name).columns)))


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    """A table property's value, or None when unset."""
    name = resolve_name(spark, name)
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").where(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    name = resolve_name(spark, name)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ({_sql_text(key)} = {_sql_text(value)})")


def table_schema(spark: SparkSession, name: str) -> DataFrame:
    """One row per column: 1-based position, name as stored, SQL type, nullability."""
    name = resolve_name(spark, name)
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower(), bool(f.nullable))
        for i, f in enumerate(spark.table(name).schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def free_table_name(spark: SparkSession, name: str) -> str:
    """`name` if no such table exists yet, else the same table in a new namespace.

    Lets a job that must create its table run again in the same session without
    touching what an earlier run created (and may still be reading).
    """
    if not table_exists(spark, name):
        return name
    parts = name.split(".")
    ns = parts[-2] if len(parts) >= 2 else "default"
    return f"{ns}_{uuid.uuid4().hex[:8]}.{parts[-1]}"
