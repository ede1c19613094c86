"""How the registry changes: status histories, differences between releases, and survival of establishments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.functions.dates import usable_date
from estuary.operators import tables
from estuary.plans.common import load
from estuary.plans.registry import CLOSED, _duck_date
from estuary.schemas import REGISTRY_COLUMNS, REGISTRY_ID
from estuary.session import fresh_path, stored

COMPLETE_ID = " AND ".join(f"{c} IS NOT NULL" for c in REGISTRY_ID)


def status_history(versions: DataFrame) -> DataFrame:
    """Periods of equal status per establishment, without gaps: id, status, valid_from, valid_to.

    `versions` holds any number of dated rows per establishment, in any order.
    Rows with an incomplete id or without a usable status date don't count. If
    rows of one date disagree, the greatest status holds. Successive dates with
    the same status, NULL included, are one period; the last one is open. Rows
    are first reduced to one per id and date, so a window holds dates, not rows.
    """
    dated = versions.where(COMPLETE_ID).select(*REGISTRY_ID, F.col("SITUACAO_CADASTRAL").alias("status"), usable_date("DATA_SITUACAO_CADASTRAL").alias("valid_from"))
    dates = dated.where("valid_from IS NOT NULL").groupBy(*REGISTRY_ID, "valid_from").agg(F.max("status").alias("status"))
    order = Window.partitionBy(*REGISTRY_ID).orderBy("valid_from")
    starts = dates.withColumns({"first": F.row_number().over(order) == 1, "before": F.lag("status").over(order)})
    starts = starts.where("first OR NOT status <=> before")
    return starts.select(*REGISTRY_ID, "status", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def registry_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status history of every establishment."""
    return status_history(load(spark, data_dir, "establishments"))


REGISTRY_STATUS_HISTORY_SQL = f"""
WITH d AS (SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, {_duck_date('DATA_SITUACAO_CADASTRAL')} AS valid_from, max(SITUACAO_CADASTRAL) AS status
           FROM establishments WHERE {COMPLETE_ID} GROUP BY ALL),
s AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
      FROM d WHERE valid_from IS NOT NULL WINDOW w AS (PARTITION BY CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV ORDER BY valid_from))
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, status, valid_from,
       lead(valid_from) OVER (PARTITION BY CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV ORDER BY valid_from) AS valid_to
FROM s WHERE starts
"""


# ---------------------------------------------------------------- two releases


def release_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Establishments that were inserted, removed or changed between two releases, with the columns that changed.

    An establishment changed if its set of distinct rows did; rows_before and
    rows_after count repeats too. A column changed if its set of distinct values
    over the establishment's rows did, NULL being a value. Rows with an
    incomplete id are left out, see `incomplete_rows`. Both releases are
    aggregated together; only rows of changed establishments are then taken
    apart into values, which are again counted, never collected.
    """
    sides = [df.where(COMPLETE_ID).select(*REGISTRY_COLUMNS, F.lit(side).alias("newer")) for side, df in ((False, older), (True, newer))]
    counts = {"before": F.count_if(~F.col("newer")), "after": F.count_if(F.col("newer"))}
    rows = sides[0].unionByName(sides[1]).groupBy(*REGISTRY_COLUMNS).agg(*[n.alias(c) for c, n in counts.items()])
    rows = stored(rows, "release-rows")
    ids = rows.groupBy(*REGISTRY_ID).agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.bool_or(F.expr("before = 0 OR after = 0")).alias("differs")
    )
    change = F.when(F.col("rows_before") == 0, "inserted").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    ids = stored(ids.where("differs").select(*REGISTRY_ID, change.alias("change"), "rows_before", "rows_after"), "changed-ids")
    others = [c for c in REGISTRY_COLUMNS if c not in REGISTRY_ID]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(others)]))
    changed = rows.join(ids.where("change = 'changed'").select(*REGISTRY_ID), REGISTRY_ID, "left_semi")
    held = changed.select(*REGISTRY_ID, values.alias("v"), F.expr("before > 0").alias("before"), F.expr("after > 0").alias("after"))
    held = held.groupBy(*REGISTRY_ID, "v.column", "v.value").agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
    columns = held.where("before <> after").groupBy(*REGISTRY_ID).agg(F.array_sort(F.collect_set("column")).alias("columns"))
    names = F.array(*[F.lit(c) for c in others])
    listed = F.transform(F.coalesce("columns", F.array().cast("array<int>")), lambda i: F.get(names, i))
    return ids.join(columns, REGISTRY_ID, "left").select(*REGISTRY_ID, "change", "rows_before", "rows_after", listed.alias("changed_columns"))


def incomplete_rows(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows of both releases that can't be compared, as their id is incomplete, with the release they are from."""
    sides = [df.where(f"NOT ({COMPLETE_ID})").select(F.lit(side).alias("release"), *REGISTRY_COLUMNS) for side, df in (("older", older), ("newer", newer))]
    return sides[0].unionByName(sides[1])


def registry_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored release with the next one; rows with an incomplete id go to a quarantine table."""
    older, newer = load(spark, data_dir, "establishments"), load(spark, data_dir, "establishments_next")
    name = tables.free_table_name(spark, "quarantine.incomplete_establishments")
    tables.create_table(incomplete_rows(older, newer), name, location=fresh_path(spark, "incomplete-ids"))
    return release_changes(older, newer)


_OTHERS = [c for c in REGISTRY_COLUMNS if c not in REGISTRY_ID]
_ID_LIST = ", ".join(REGISTRY_ID)
REGISTRY_RELEASE_CHANGES_SQL = f"""
WITH r AS (SELECT *, false AS newer FROM establishments UNION ALL SELECT *, true FROM establishments_next),
g AS (SELECT {_ID_LIST}, count(*) FILTER (WHERE NOT newer) AS rows_before, count(*) FILTER (WHERE newer) AS rows_after,
        list_sort(list(DISTINCT ({", ".join(_OTHERS)})) FILTER (WHERE NOT newer)) AS old, list_sort(list(DISTINCT ({", ".join(_OTHERS)})) FILTER (WHERE newer)) AS new,
        [{", ".join(f"CASE WHEN list_sort(list(DISTINCT ({c},)) FILTER (WHERE newer)) IS DISTINCT FROM list_sort(list(DISTINCT ({c},)) FILTER (WHERE NOT newer)) THEN '{c}' END" for c in _OTHERS)}] AS names
      FROM r WHERE {COMPLETE_ID} GROUP BY {_ID_LIST})
SELECT {_ID_LIST}, CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change, rows_before, rows_after,
       CASE WHEN rows_before > 0 AND rows_after > 0 THEN list_filter(names, lambda x: x IS NOT NULL) ELSE [] END AS changed_columns
FROM g WHERE old IS DISTINCT FROM new
"""


# ---------------------------------------------------------------- survival

LAST_YEAR = 2023  # the last full year before the release


def survival_by_start_year(df: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Per start year and age in years: establishments opened, and those still open at that age.

    An establishment starts on the earliest usable start date of its rows and
    closes on the earliest usable status date of its closed ones. Left out are
    establishments without a start, closed ones without a usable closing date,
    and those closed before their start.
    """
    number = lambda c: F.date_format(c, "yyyyMMdd").cast("int")
    closed = F.col("SITUACAO_CADASTRAL") == CLOSED
    each = df.where(COMPLETE_ID).groupBy(*REGISTRY_ID).agg(
        F.min(usable_date("DATA_INICIO_ATIVIDADE")).alias("start"),
        F.min(F.when(closed, usable_date("DATA_SITUACAO_CADASTRAL"))).alias("end"),
        F.coalesce(F.bool_or(closed), F.lit(False)).alias("closed"),
    )
    each = each.where("start IS NOT NULL AND closed = (end IS NOT NULL) AND (end IS NULL OR end >= start)")
    age = F.floor((number("end") - number("start")) / 10000).cast("int")
    ages = each.groupBy(F.year("start").alias("start_year"), age.alias("closing_age")).agg(F.count("*").alias("n"))
    years = ages.where(F.col("start_year") < last_year).groupBy("start_year").agg(F.sum("n").alias("opened"))
    years = years.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(last_year) - F.col("start_year"))))
    gone = ages.where("closing_age IS NOT NULL").withColumnRenamed("start_year", "year")
    out = years.join(gone, F.expr("start_year = year AND closing_age < age"), "left").groupBy("start_year", "age", "opened").agg(F.sum("n").alias("gone"))
    surviving = F.col("opened") - F.coalesce("gone", F.lit(0))
    return out.select("start_year", "age", "opened", surviving.alias("surviving"), (surviving / F.col("opened")).alias("survival"))


def registry_survival_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many establishments of each year are still open one, two and more years later."""
    return survival_by_start_year(load(spark, data_dir, "establishments"))


REGISTRY_SURVIVAL_BY_START_YEAR_SQL = f"""
WITH e AS (SELECT min({_duck_date('DATA_INICIO_ATIVIDADE')}) AS s, min({_duck_date('DATA_SITUACAO_CADASTRAL')}) FILTER (WHERE SITUACAO_CADASTRAL = '08') AS c,
                  count(*) FILTER (WHERE SITUACAO_CADASTRAL = '08') > 0 AS closed
           FROM establishments WHERE {COMPLETE_ID} GROUP BY {_ID_LIST}),
a AS (SELECT year(s) AS y, (strftime(c, '%Y%m%d')::INTEGER - strftime(s, '%Y%m%d')::INTEGER) // 10000 AS closing_age
      FROM e WHERE s IS NOT NULL AND closed = (c IS NOT NULL) AND (c IS NULL OR c >= s)),
o AS (SELECT y, unnest(range(1, {LAST_YEAR} - y + 1)) AS age FROM (SELECT DISTINCT y FROM a))
SELECT y::INTEGER AS start_year, age::INTEGER AS age, count(*) AS opened, count(*) FILTER (WHERE closing_age IS NULL OR closing_age >= age) AS surviving,
       count(*) FILTER (WHERE closing_age IS NULL OR closing_age >= age) / count(*) AS survival
FROM o JOIN a USING (y) GROUP BY 1, 2
"""
