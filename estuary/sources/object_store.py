"""S3-compatible object stores: credentials from a caller's file, options per operation.

Keys are handed to Spark as Hadoop options of the one read or write that
needs them (`fs.s3a.*` reader/writer options), never set on the session, so
they are not kept in the session's configuration. Spark redacts option values
whose names match `spark.redaction.regex` (access keys, secrets) in plans and
logs; this module never prints them. The S3A connector jar (hadoop-aws) must
be on the classpath for `s3a://` URIs; any other Hadoop URI works as is.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class StoreCredentials:
    access_key: str = field(repr=False)
    secret_key: str = field(repr=False)
    endpoint: str

    def __repr__(self) -> str:  # keys stay out of reprs and tracebacks
        return f"StoreCredentials(endpoint={self.endpoint!r})"


def load_credentials(path: str, endpoint: str) -> StoreCredentials:
    """Read {"accessKey": ..., "secretKey": ...} from the caller's JSON file."""
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    return StoreCredentials(access_key=data["accessKey"], secret_key=data["secretKey"], endpoint=endpoint)


def store_options(creds: StoreCredentials, *, path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A options for one operation against the store."""
    return {
        "fs.s3a.access.key": creds.access_key,
        "fs.s3a.secret.key": creds.secret_key,
        "fs.s3a.endpoint": creds.endpoint,
        "fs.s3a.path.style.access": "true" if path_style else "false",
        "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }


def write_parquet_to_store(df: DataFrame, uri: str, creds: StoreCredentials) -> None:
    """Write `df` as Parquet under `uri`, replacing what was there."""
    writer = df.write.mode("overwrite")
    for key, value in store_options(creds).items():
        writer = writer.option(key, value)
    writer.parquet(uri)


def read_parquet_from_store(spark: SparkSession, uri: str, creds: StoreCredentials) -> DataFrame:
    reader = spark.read
    for key, value in store_options(creds).items():
        reader = reader.option(key, value)
    return reader.parquet(uri)


def round_trip(df: DataFrame, uri: str, credentials_path: str, endpoint: str) -> DataFrame:
    """Write `df` to the store as Parquet and return what reads back."""
    creds = load_credentials(credentials_path, endpoint)
    write_parquet_to_store(df, uri, creds)
    return read_parquet_from_store(df.sparkSession, uri, creds)
