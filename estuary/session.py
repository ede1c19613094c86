"""Session construction and the shared folder jobs write their scratch data to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Defaults a batch job of this package wants; the deployment may override any.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "estuary", master: str | None = None, **conf: str) -> SparkSession:
    """Start (or join) a session with the package defaults plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Every file a job writes for itself (tables, quarantine output, stream
    checkpoints) goes below it, so that all executors see it and it survives
    the loss of any one of them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Connect sessions have no SparkContext
            root = None
    if not root:
        # Without a checkpoint folder, use the warehouse: the other location
        # every executor shares, and where catalog tables already live.
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_estuary_scratch"
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared root, named after `label`."""
    return f"{shared_root(spark)}/estuary/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as a table below the shared root and read it back: cuts the lineage, survives lost executors."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class ScratchTables:
    """Stores intermediate results like `stored`, and removes them when they are no longer needed."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def __call__(self, df: DataFrame, label: str) -> DataFrame:
        path = fresh_path(self.spark, label)
        self.paths[path] = None
        df.write.parquet(path)
        table = self.spark.read.parquet(path)
        self.paths[path] = table
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove these tables; nothing that still has to run may read them."""
        for path in [p for p, table in self.paths.items() if any(table is t for t in tables)]:
            self._remove(path)

    def close(self) -> None:
        for path in list(self.paths):
            self._remove(path)

    def _remove(self, path: str) -> None:
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        del self.paths[path]


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    """A `ScratchTables` for one job. What the job returns must not read its tables: write it with `stored` before the end."""
    tables = ScratchTables(spark)
    try:
        yield tables
    finally:
        tables.close()
