"""Activities that companies of the registry carry on together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.plans.common import load
from estuary.session import stored

# A combination is reported if at least this share of the companies has it, in percent.
LEAST_PERCENT = 1


def activity_combinations(df: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Sets of two or more activity codes that at least `percent` of the companies have: (activities, size, companies).

    A company's codes are the main and secondary ones of all its rows; only
    seven-digit items count. Frequent sets are grown by Spark's FP-growth,
    which splits the companies by their rarest codes over the tasks.
    """
    codes = F.split(F.concat_ws(",", "CNAE_FISCAL_PRINCIPAL", "CNAE_FISCAL_SECUNDARIO"), ",")
    each = df.where("CNPJ_BASICO IS NOT NULL").select("CNPJ_BASICO", F.explode(codes).alias("code")).withColumn("code", F.trim("code"))
    companies = each.where(F.col("code").rlike(r"^[0-9]{7}\z")).groupBy("CNPJ_BASICO").agg(F.collect_set("code").alias("items"))
    companies = stored(companies.select("items"), "company-activities")
    total = companies.count()
    if not total:
        return df.sparkSession.createDataFrame([], "activities string, size int, companies long")
    needed = -(-percent * total // 100)
    # Half a company less, so that rounding can't ask for one more than needed.
    found = FPGrowth(minSupport=(needed - 0.5) / total, numPartitions=df.sparkSession.sparkContext.defaultParallelism).fit(companies).freqItemsets
    return found.where("size(items) > 1").select(
        F.array_join(F.array_sort("items"), ",").alias("activities"), F.size("items").alias("size"), F.col("freq").alias("companies")
    )


def registry_activity_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of activities that at least 1% of the registry's companies have."""
    return activity_combinations(load(spark, data_dir, "establishments"))
