"""Delimited-text and Parquet readers and writers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    *,
    schema: T.StructType | str | None = None,
    header: bool = False,
    infer: bool = False,
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """Read delimited text.

    With `schema`, fields bind by position to it and nothing is inferred. Without
    one, names come from the header (or are `_c0.._cN`) and `infer` asks Spark to
    derive types, which costs an extra pass over the input. Quoting options
    (`quote`, `escape`, `multiLine`, `encoding`) pass straight through. Gzip and
    other codecs are recognized by file suffix.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, *, header: bool = False, sep: str = ",", mode: str = "overwrite", **options: str) -> None:
    """Write delimited text that `read_delimited` reads back value for value.

    Values holding the separator, quotes or line breaks are quoted with quotes
    doubled, and no surrounding white space is trimmed.
    """
    writer = (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)


# Read options matching `write_delimited`: doubled quotes, values spanning lines.
QUOTED_TEXT = {"quote": '"', "escape": '"', "multiLine": "true"}


def read_parquet(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def write_parquet(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by: list[str] | None = None, **options: str) -> None:
    """Write Parquet, replacing what `path` held by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)


def from_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """Bind a small list of local rows to a declared schema, by position.

    A value of the wrong type for its position is an error, not a conversion.
    Meant for small, hand-made inputs; large data should come from a reader.
    """
    return spark.createDataFrame(rows, schema=schema, verifySchema=True)


def bind_schema(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Bind a DataFrame's columns by position to a declared schema.

    The stored types must already equal the declared ones; a mismatch raises
    instead of converting, so values reach the result unchanged.
    """
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if len(declared.fields) != len(df.schema.fields):
        raise ValueError(f"expected {len(declared.fields)} columns, found {len(df.schema.fields)}")
    for want, have in zip(declared.fields, df.schema.fields):
        if want.dataType != have.dataType:
            raise TypeError(f"column {want.name!r}: declared {want.dataType.simpleString()}, found {have.dataType.simpleString()} ({have.name!r})")
    return df.toDF(*[f.name for f in declared.fields])
