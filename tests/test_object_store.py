"""Object-store access: keys come from the caller's file and stay out of reprs, conf and output."""

import json

from pyspark.sql import functions as F

from estuary.sources import object_store


def write_creds(tmp_path):
    # Made-up keys for the test.
    path = tmp_path / "credentials.json"
    path.write_text(json.dumps({"accessKey": "made-up-access", "secretKey": "made-up-secret"}))
    return str(path)


def test_credentials_and_options(tmp_path):
    creds = object_store.load_credentials(write_creds(tmp_path), "http://store.example:9000")
    assert "made-up" not in repr(creds)
    opts = object_store.store_options(creds)
    assert opts["fs.s3a.access.key"] == "made-up-access"
    assert opts["fs.s3a.secret.key"] == "made-up-secret"
    assert opts["fs.s3a.endpoint"] == "http://store.example:9000"


def test_round_trip_keeps_values_and_leaves_no_keys_behind(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, float("nan"), "a\tb", None, None), (2, -0.0, "é", None, None)], "a long, b double, c string, d date, e timestamp"
    )
    uri = f"file://{tmp_path}/store/rows.parquet"
    out = object_store.round_trip(df, uri, write_creds(tmp_path), "http://store.example:9000")
    got = sorted((r["a"], str(r["b"]), r["c"]) for r in out.select("a", F.col("b").cast("string").alias("b"), "c").collect())
    assert got == [(1, "NaN", "a\tb"), (2, "-0.0", "é")]
    assert all("made-up" not in str(v) for _, v in spark.sparkContext.getConf().getAll())
    assert spark.conf.get("fs.s3a.secret.key", None) is None
    for f in (tmp_path / "store").rglob("*"):
        if f.is_file():
            assert b"made-up" not in f.read_bytes()
