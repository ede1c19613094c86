"""Jobs over the business-registry establishments table.

Every job reads the raw table (all text, dirty) and aggregates it with the
DataFrame API. Counting jobs rely on partial (map-side) aggregation, so a hot
key such as the state holding a third of all rows never lands whole on one
task: each task pre-aggregates, and only one small row per key and task is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.functions.dates import usable_date
from estuary.functions.text import searchable, fold_text_value, trim_ws
from estuary.operators import tables, upkeep
from estuary.plans.common import load
from estuary.schemas import REGISTRY_COLUMNS, REGISTRY_ID, REGISTRY_SCHEMA, TYPED_STATUS_DATE
from estuary.session import fresh_path
from estuary.sources.files import read_delimited

ACTIVE = "02"  # registration status code of an active establishment


def establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw establishments table (all text) stored in `data_dir`."""
    return load(spark, data_dir, "establishments")


def read_registry_file(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read headerless ';'-separated registry text under the fixed 30-column schema.

    Fields bind by position; nothing is inferred, so codes keep leading zeros.
    Gzip-compressed files are read the same way (the codec follows the suffix).
    """
    opts = {"quote": '"', "escape": '"', **options}
    return read_delimited(spark, path, schema=REGISTRY_SCHEMA, sep=";", **opts)


def _is_active():
    return F.col("SITUACAO_CADASTRAL") == ACTIVE


# ---------------------------------------------------------------- counting


def state_counts(df: DataFrame, state: str = "SP") -> DataFrame:
    """Establishments with a company id in one state (0 or 1 rows)."""
    return (
        df.where(F.col("UF") == state)
        .select("UF", "CNPJ_BASICO")
        .groupBy("UF")
        .agg(F.count("CNPJ_BASICO").alias("cnpj_count"))
    )


REGISTRY_STATE_COUNTS_SQL = """
SELECT UF, count(CNPJ_BASICO) AS cnpj_count
FROM establishments WHERE UF = 'SP' GROUP BY UF
"""


def state_status_counts(df: DataFrame) -> DataFrame:
    """Rows and rows with a company id per (state, registration status)."""
    return df.groupBy("UF", "SITUACAO_CADASTRAL").agg(
        F.count(F.lit(1)).alias("rows"), F.count("CNPJ_BASICO").alias("cnpj_count")
    )


def registry_state_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with a company id per (state, registration status)."""
    return state_status_counts(establishments(spark, data_dir))


REGISTRY_STATE_STATUS_COUNTS_SQL = """
SELECT UF, SITUACAO_CADASTRAL, count(*) AS rows, count(CNPJ_BASICO) AS cnpj_count
FROM establishments GROUP BY UF, SITUACAO_CADASTRAL
"""


def registry_municipality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and active rows per (state, municipality)."""
    df = establishments(spark, data_dir)
    return df.groupBy("UF", "MUNICIPIO").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_is_active()).alias("active_rows")
    )


REGISTRY_MUNICIPALITY_COUNTS_SQL = """
SELECT UF, MUNICIPIO, count(*) AS rows,
       count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') AS active_rows
FROM establishments GROUP BY UF, MUNICIPIO
"""


def registry_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, active rows and distinct states per main activity code."""
    df = establishments(spark, data_dir)
    return df.groupBy("CNAE_FISCAL_PRINCIPAL").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_is_active()).alias("active_rows"),
        F.count_distinct("UF").alias("states"),
    )


REGISTRY_ACTIVITY_COUNTS_SQL = """
SELECT CNAE_FISCAL_PRINCIPAL, count(*) AS rows,
       count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') AS active_rows,
       count(DISTINCT UF) AS states
FROM establishments GROUP BY CNAE_FISCAL_PRINCIPAL
"""


def secondary_activity_counts(df: DataFrame) -> DataFrame:
    """Per secondary activity code: listing rows (once per row) and all mentions.

    A mention counts its row if it is the code's first one in the list.
    """
    items = F.filter(F.transform(F.split("CNAE_FISCAL_SECUNDARIO", ","), lambda x: trim_ws(x)), lambda x: x != "")
    listed = df.select(items.alias("items")).select("items", F.posexplode("items").alias("pos", "activity_code"))
    first = F.array_position("items", F.col("activity_code")) == F.col("pos") + 1
    return listed.groupBy("activity_code").agg(F.count_if(first).alias("rows"), F.count(F.lit(1)).alias("mentions"))


def registry_secondary_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows listing each secondary activity code, and all mentions of it."""
    return secondary_activity_counts(establishments(spark, data_dir))


REGISTRY_SECONDARY_ACTIVITY_COUNTS_SQL = """
WITH items AS (
  SELECT rid, trim(item) AS code
  FROM (SELECT row_number() OVER () AS rid, CNAE_FISCAL_SECUNDARIO AS l FROM establishments) t,
       unnest(string_split(l, ',')) AS u(item)
)
SELECT code AS activity_code, count(DISTINCT rid) AS rows, count(*) AS mentions
FROM items WHERE code <> '' GROUP BY code
"""


def registry_head_office_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head offices, branches and other markers per state, with the head-office share."""
    df = establishments(spark, data_dir)
    marker = F.col("IDENTIFICADOR_MATRIZ_FILIAL")
    out = df.groupBy("UF").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(marker == "1").alias("head_offices"),
        F.count_if(marker == "2").alias("branches"),
    )
    return out.select(
        "UF",
        "rows",
        "head_offices",
        "branches",
        (F.col("rows") - F.col("head_offices") - F.col("branches")).alias("other_marker"),
        (F.col("head_offices") / F.col("rows")).cast("double").alias("head_office_share"),
    )


REGISTRY_HEAD_OFFICE_SHARE_SQL = """
SELECT UF, count(*) AS rows,
       count(*) FILTER (WHERE IDENTIFICADOR_MATRIZ_FILIAL = '1') AS head_offices,
       count(*) FILTER (WHERE IDENTIFICADOR_MATRIZ_FILIAL = '2') AS branches,
       count(*) FILTER (WHERE IDENTIFICADOR_MATRIZ_FILIAL IS DISTINCT FROM '1'
                          AND IDENTIFICADOR_MATRIZ_FILIAL IS DISTINCT FROM '2') AS other_marker,
       (count(*) FILTER (WHERE IDENTIFICADOR_MATRIZ_FILIAL = '1'))::DOUBLE / count(*) AS head_office_share
FROM establishments GROUP BY UF
"""


def registry_opening_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and active rows per year activity started; unusable dates form a NULL year."""
    df = establishments(spark, data_dir)
    year = F.year(usable_date("DATA_INICIO_ATIVIDADE")).cast("int").alias("start_year")
    return df.groupBy(year).agg(F.count(F.lit(1)).alias("rows"), F.count_if(_is_active()).alias("active_rows"))


# A yyyyMMdd text that names a real date, as DuckDB sees it.
_DUCK_DATE = "(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END)"


def _duck_date(c: str) -> str:
    return _DUCK_DATE.format(c=c)


REGISTRY_OPENING_YEAR_COUNTS_SQL = f"""
SELECT CAST(year({_duck_date('DATA_INICIO_ATIVIDADE')}) AS INTEGER) AS start_year, count(*) AS rows,
       count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') AS active_rows
FROM establishments GROUP BY 1
"""


def registry_status_changes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes per (month of the status date, status), usable dates only."""
    df = establishments(spark, data_dir)
    d = usable_date("DATA_SITUACAO_CADASTRAL")
    return (
        df.select(F.trunc(d, "month").alias("month"), "SITUACAO_CADASTRAL")
        .where(F.col("month").isNotNull())
        .groupBy("month", "SITUACAO_CADASTRAL")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


REGISTRY_STATUS_CHANGES_PER_MONTH_SQL = f"""
SELECT date_trunc('month', {_duck_date('DATA_SITUACAO_CADASTRAL')})::DATE AS month,
       SITUACAO_CADASTRAL, count(*) AS changes
FROM establishments WHERE {_duck_date('DATA_SITUACAO_CADASTRAL')} IS NOT NULL
GROUP BY 1, 2
"""


def registry_distinct_companies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct companies and establishments per state."""
    df = establishments(spark, data_dir)
    return df.groupBy("UF").agg(
        F.count_distinct("CNPJ_BASICO").alias("companies"),
        F.count_distinct(*REGISTRY_ID).alias("establishments"),
    )


REGISTRY_DISTINCT_COMPANIES_BY_STATE_SQL = """
SELECT UF, count(DISTINCT CNPJ_BASICO) AS companies,
       count(DISTINCT CASE WHEN CNPJ_BASICO IS NOT NULL AND CNPJ_ORDEM IS NOT NULL AND CNPJ_DV IS NOT NULL
                           THEN (CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV) END) AS establishments
FROM establishments GROUP BY UF
"""

# HyperLogLog++ relative standard deviation used for the estimate; the allowed
# error (5%) is five standard deviations.
APPROX_RSD = 0.01


def registry_approx_distinct_companies_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct companies per state from a fixed-size HyperLogLog++ sketch per state.

    Sketches merge map-side, so the cost is one pass and a few KB per state and
    task regardless of how many rows or repeats there are.
    """
    df = establishments(spark, data_dir)
    return df.groupBy("UF").agg(
        F.approx_count_distinct("CNPJ_BASICO", rsd=APPROX_RSD).cast("double").alias("companies_estimate")
    )


def registry_largest_companies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k companies with the most distinct establishments."""
    df = establishments(spark, data_dir).where(
        F.col("CNPJ_BASICO").isNotNull() & F.col("CNPJ_ORDEM").isNotNull() & F.col("CNPJ_DV").isNotNull()
    )
    per_company = df.groupBy("CNPJ_BASICO").agg(
        F.count_distinct("CNPJ_ORDEM", "CNPJ_DV").alias("establishments"),
        F.count_distinct(F.when(_is_active(), F.struct("CNPJ_ORDEM", "CNPJ_DV"))).alias("active"),
        F.count_distinct("UF").alias("states"),
    )
    order = [F.col("establishments").desc(), F.col("CNPJ_BASICO").asc()]
    top = per_company.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "CNPJ_BASICO",
        "establishments",
        "active",
        "states",
    )


REGISTRY_LARGEST_COMPANIES_SQL = """
WITH e AS (SELECT * FROM establishments
           WHERE CNPJ_BASICO IS NOT NULL AND CNPJ_ORDEM IS NOT NULL AND CNPJ_DV IS NOT NULL),
c AS (
  SELECT CNPJ_BASICO, count(DISTINCT (CNPJ_ORDEM, CNPJ_DV)) AS establishments,
         count(DISTINCT CASE WHEN SITUACAO_CADASTRAL = '02' THEN (CNPJ_ORDEM, CNPJ_DV) END) AS active,
         count(DISTINCT UF) AS states
  FROM e GROUP BY CNPJ_BASICO)
SELECT CAST(row_number() OVER (ORDER BY establishments DESC, CNPJ_BASICO) AS INTEGER) AS rank,
       CNPJ_BASICO, establishments, active, states
FROM c ORDER BY establishments DESC, CNPJ_BASICO LIMIT 20
"""


def registry_top_municipalities_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per state, the k municipalities with most rows.

    The window runs over the (state, municipality) counts, not over raw rows, so
    its largest partition is one state's municipality list.
    """
    df = establishments(spark, data_dir).where(F.col("UF").isNotNull() & F.col("MUNICIPIO").isNotNull())
    counts = df.groupBy("UF", "MUNICIPIO").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("UF").orderBy(F.col("rows").desc(), F.col("MUNICIPIO").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("UF", "rank", "MUNICIPIO", "rows")


REGISTRY_TOP_MUNICIPALITIES_PER_STATE_SQL = """
SELECT UF, rank, MUNICIPIO, rows FROM (
  SELECT UF, MUNICIPIO, rows,
         CAST(row_number() OVER (PARTITION BY UF ORDER BY rows DESC, MUNICIPIO) AS INTEGER) AS rank
  FROM (SELECT UF, MUNICIPIO, count(*) AS rows FROM establishments
        WHERE UF IS NOT NULL AND MUNICIPIO IS NOT NULL GROUP BY UF, MUNICIPIO) c) r
WHERE rank <= 5
"""


# ---------------------------------------------------------------- validation


def registry_municipality_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes that occur under more than one state, with the rows per state.

    A municipality code belongs to one state, so a code seen under several
    states marks rows with a wrong state or municipality. Counts are taken
    per (municipality, state) first; the window then runs over those pairs,
    at most one per state for each code.
    """
    df = establishments(spark, data_dir).where(F.col("MUNICIPIO").isNotNull() & F.col("UF").isNotNull())
    pairs = df.groupBy("MUNICIPIO", "UF").agg(F.count(F.lit(1)).alias("rows"))
    states = F.count(F.lit(1)).over(Window.partitionBy("MUNICIPIO"))
    return pairs.withColumn("states", states).where(F.col("states") > 1).select("MUNICIPIO", "UF", "rows", "states")


REGISTRY_MUNICIPALITY_STATE_CONFLICTS_SQL = """
WITH p AS (SELECT MUNICIPIO, UF, count(*) AS rows FROM establishments
           WHERE MUNICIPIO IS NOT NULL AND UF IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, count(*) OVER (PARTITION BY MUNICIPIO) AS states FROM p)
SELECT MUNICIPIO, UF, rows, states FROM s WHERE states > 1
"""


DATE_COLUMNS = ["DATA_SITUACAO_CADASTRAL", "DATA_INICIO_ATIVIDADE", "DATA_DA_SITUACAO_ESPECIAL"]


def registry_date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, usable and unusable counts for each of the three date columns, in one pass."""
    df = establishments(spark, data_dir)
    aggs = []
    for c in DATE_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(usable_date(c).isNotNull()).alias(f"{c}__usable"),
            F.count(F.lit(1)).alias(f"{c}__rows"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_rows"),
                    F.col(f"{c}__usable").alias("usable_rows"),
                    (F.col(f"{c}__rows") - F.col(f"{c}__null") - F.col(f"{c}__usable")).alias("unusable_rows"),
                )
                for c in DATE_COLUMNS
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


REGISTRY_DATE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {_duck_date(c)} IS NOT NULL) AS usable_rows,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {_duck_date(c)} IS NULL) AS unusable_rows
FROM establishments"""
    for c in DATE_COLUMNS
)


def registry_status_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose usable status date lies before their usable start date."""
    df = establishments(spark, data_dir)
    status = usable_date("DATA_SITUACAO_CADASTRAL")
    start = usable_date("DATA_INICIO_ATIVIDADE")
    return df.where(status < start).select(
        *REGISTRY_ID,
        "SITUACAO_CADASTRAL",
        "DATA_SITUACAO_CADASTRAL",
        "DATA_INICIO_ATIVIDADE",
        F.datediff(start, status).cast("int").alias("days_before"),
    )


REGISTRY_STATUS_BEFORE_START_SQL = f"""
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, SITUACAO_CADASTRAL, DATA_SITUACAO_CADASTRAL, DATA_INICIO_ATIVIDADE,
       CAST({_duck_date('DATA_INICIO_ATIVIDADE')} - {_duck_date('DATA_SITUACAO_CADASTRAL')} AS INTEGER) AS days_before
FROM establishments
WHERE {_duck_date('DATA_SITUACAO_CADASTRAL')} < {_duck_date('DATA_INICIO_ATIVIDADE')}
"""

# Expected width of each id part: company root, establishment number, check digits.
ID_WIDTHS = {"CNPJ_BASICO": 8, "CNPJ_ORDEM": 4, "CNPJ_DV": 2}


def id_problems(df: DataFrame) -> DataFrame:
    """Rows whose id parts are missing or not zero-padded ASCII digits of the right width."""
    bad = {c: F.coalesce(~F.col(c).rlike(rf"^[0-9]{{{n}}}\z"), F.lit(True)) for c, n in ID_WIDTHS.items()}
    problem = F.concat_ws(",", *[F.when(b, F.lit(c)) for c, b in bad.items()])
    any_bad = bad["CNPJ_BASICO"] | bad["CNPJ_ORDEM"] | bad["CNPJ_DV"]
    return df.where(any_bad).select(*REGISTRY_ID, "UF", problem.alias("problem"))


# Two-letter state codes of the registry: the 26 states, the federal district,
# and EX for addresses abroad.
STATE_CODES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO", "EX",
]


def registry_address_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose postcode, state or municipality code is missing or malformed.

    A postcode is 8 ASCII digits, a municipality code 4, and the state one of
    `STATE_CODES`; problem names the failing columns in the order CEP, UF,
    MUNICIPIO, joined by ','.
    """
    df = establishments(spark, data_dir)
    bad = {
        "CEP": F.coalesce(~F.col("CEP").rlike(r"^[0-9]{8}\z"), F.lit(True)),
        "UF": F.coalesce(~F.col("UF").isin(*STATE_CODES), F.lit(True)),
        "MUNICIPIO": F.coalesce(~F.col("MUNICIPIO").rlike(r"^[0-9]{4}\z"), F.lit(True)),
    }
    problem = F.concat_ws(",", *[F.when(b, F.lit(c)) for c, b in bad.items()])
    return df.where(bad["CEP"] | bad["UF"] | bad["MUNICIPIO"]).select(
        *REGISTRY_ID, "CEP", "UF", "MUNICIPIO", problem.alias("problem")
    )


REGISTRY_ADDRESS_QUALITY_SQL = """
WITH b AS (
  SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, CEP, UF, MUNICIPIO,
         coalesce(NOT regexp_full_match(CEP, '[0-9]{{8}}'), true) AS b1,
         coalesce(UF NOT IN ({states}), true) AS b2,
         coalesce(NOT regexp_full_match(MUNICIPIO, '[0-9]{{4}}'), true) AS b3
  FROM establishments)
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, CEP, UF, MUNICIPIO,
       concat_ws(',', CASE WHEN b1 THEN 'CEP' END, CASE WHEN b2 THEN 'UF' END, CASE WHEN b3 THEN 'MUNICIPIO' END) AS problem
FROM b WHERE b1 OR b2 OR b3
""".format(states=", ".join(f"'{c}'" for c in STATE_CODES))


def registry_malformed_id_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows with malformed ids to a quarantine table and return it."""
    out = id_problems(establishments(spark, data_dir))
    name = tables.free_table_name(spark, "quarantine.establishment_ids")
    return tables.create_table(out, name, location=fresh_path(spark, "quarantine-ids"))


REGISTRY_MALFORMED_ID_QUARANTINE_SQL = """
WITH b AS (
  SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, UF,
         coalesce(NOT regexp_full_match(CNPJ_BASICO, '[0-9]{8}'), true) AS b1,
         coalesce(NOT regexp_full_match(CNPJ_ORDEM, '[0-9]{4}'), true) AS b2,
         coalesce(NOT regexp_full_match(CNPJ_DV, '[0-9]{2}'), true) AS b3
  FROM establishments)
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, UF,
       concat_ws(',', CASE WHEN b1 THEN 'CNPJ_BASICO' END, CASE WHEN b2 THEN 'CNPJ_ORDEM' END,
                      CASE WHEN b3 THEN 'CNPJ_DV' END) AS problem
FROM b WHERE b1 OR b2 OR b3
"""


def split_bad_status_dates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with the typed status date, quarantined rows) of a registry frame."""
    text = F.col("DATA_SITUACAO_CADASTRAL")
    parsed = usable_date(text)
    bad = text.isNotNull() & parsed.isNull()
    quarantined = df.where(bad).select(*REGISTRY_COLUMNS)
    clean = df.where(~bad).select(*REGISTRY_COLUMNS, parsed.alias(TYPED_STATUS_DATE))
    return clean, quarantined


def registry_bad_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean rows with a typed date; write unusable status dates to quarantine."""
    clean, quarantined = split_bad_status_dates(establishments(spark, data_dir))
    tables.create_table(clean, tables.free_table_name(spark, "raw.establishments_clean"), location=fresh_path(spark, "estab-clean"))
    name = tables.free_table_name(spark, "quarantine.establishment_dates")
    return tables.create_table(quarantined, name, location=fresh_path(spark, "quarantine-dates"))


REGISTRY_BAD_DATE_QUARANTINE_SQL = f"""
SELECT * FROM establishments
WHERE DATA_SITUACAO_CADASTRAL IS NOT NULL AND {_duck_date('DATA_SITUACAO_CADASTRAL')} IS NULL
"""


def column_profile(df: DataFrame) -> DataFrame:
    """Filled rows, distinct values and longest value of every column.

    Rows are unpivoted to (column, value) pairs and counted per pair first; the
    per-column totals then read that much smaller set. Pairs with a hot value
    collapse in the map-side partial aggregation.
    """
    spark = df.sparkSession
    names = df.columns
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in names])).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    # One row per column even when the input is empty: the column list is the
    # table's schema, a fixed handful of names.
    columns = spark.createDataFrame([(c,) for c in names], "column_name string")
    return columns.join(F.broadcast(per_column), "column_name", "left").select(
        "column_name",
        F.coalesce("non_null_rows", F.lit(0)).cast("bigint").alias("non_null_rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "max_length",
    )


def registry_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows, distinct values and longest value of each of the 30 columns."""
    return column_profile(establishments(spark, data_dir))


REGISTRY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null_rows, count(DISTINCT {c}) AS distinct_values, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM establishments"
    for c in REGISTRY_COLUMNS
)


# ---------------------------------------------------------------- row selection


def registry_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct registry row once (NULL equal to NULL, text compared exactly)."""
    return establishments(spark, data_dir).select(*REGISTRY_COLUMNS).distinct()


REGISTRY_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM establishments"


def latest_per_establishment(df: DataFrame) -> DataFrame:
    """One row per establishment id: the latest usable status date wins.

    A single hash aggregate with `max` over a struct whose first fields are the
    ordering keys (usable date present, the date) followed by the 30 columns as
    the final tie-break; NULL sorts lowest. No sort or window is needed, and
    the aggregate is partial, so each id's versions combine map-side.
    """
    parsed = usable_date("DATA_SITUACAO_CADASTRAL")
    keyed = df.where(F.col("CNPJ_BASICO").isNotNull() & F.col("CNPJ_ORDEM").isNotNull() & F.col("CNPJ_DV").isNotNull())
    best = keyed.groupBy(*REGISTRY_ID).agg(
        F.max(F.struct(parsed.isNotNull().alias("_usable"), parsed.alias("status_date"), *[F.col(c) for c in REGISTRY_COLUMNS])).alias("b")
    )
    return best.select(*[F.col(f"b.{c}").alias(c) for c in REGISTRY_COLUMNS], F.col("b.status_date").alias("status_date"))


def registry_latest_per_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every establishment id (latest usable status date)."""
    return latest_per_establishment(establishments(spark, data_dir))


REGISTRY_LATEST_PER_ESTABLISHMENT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, {_duck_date('DATA_SITUACAO_CADASTRAL')} AS status_date,
         row_number() OVER (PARTITION BY CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV
           ORDER BY {_duck_date('DATA_SITUACAO_CADASTRAL')} DESC NULLS LAST,
                    {', '.join(f'{c} COLLATE "C" DESC NULLS LAST' for c in REGISTRY_COLUMNS)}) AS rn
  FROM establishments
  WHERE CNPJ_BASICO IS NOT NULL AND CNPJ_ORDEM IS NOT NULL AND CNPJ_DV IS NOT NULL) t
WHERE rn = 1
"""


CLOSED = "08"  # registration status code of a closed establishment


def registry_company_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies whose current establishments are partly active and partly closed.

    Each establishment counts with its current row (`latest_per_establishment`),
    so an establishment re-listed with a newer status counts once, as it is now.
    """
    current = latest_per_establishment(establishments(spark, data_dir))
    status = F.col("SITUACAO_CADASTRAL")
    per_company = current.groupBy("CNPJ_BASICO").agg(
        F.count(F.lit(1)).alias("establishments"),
        F.count_if(status == ACTIVE).alias("active"),
        F.count_if(status == CLOSED).alias("closed"),
    )
    return per_company.where((F.col("active") > 0) & (F.col("closed") > 0))


REGISTRY_COMPANY_STATUS_MIX_SQL = f"""
WITH cur AS ({REGISTRY_LATEST_PER_ESTABLISHMENT_SQL})
SELECT CNPJ_BASICO, count(*) AS establishments,
       count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') AS active,
       count(*) FILTER (WHERE SITUACAO_CADASTRAL = '08') AS closed
FROM cur GROUP BY CNPJ_BASICO
HAVING count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') > 0 AND count(*) FILTER (WHERE SITUACAO_CADASTRAL = '08') > 0
"""


def trade_name_search(df: DataFrame, term: str) -> DataFrame:
    """Rows whose trade name contains `term`, ignoring case, accents and spacing."""
    needle = fold_text_value(term) or ""
    hit = F.contains(searchable("Nome_Fantasia"), F.lit(needle))
    return df.where(F.col("Nome_Fantasia").isNotNull() & hit).select(*REGISTRY_ID, "Nome_Fantasia", "UF", "MUNICIPIO")


def registry_trade_name_search(spark: SparkSession, data_dir: str, term: str = "sao bentinho") -> DataFrame:
    """Establishments whose trade name contains `term`, ignoring case, accents and spacing."""
    return trade_name_search(establishments(spark, data_dir), term)


# DuckDB approximation of the search folding (lower case instead of full case
# folding); it agrees with `fold_text` on text without characters such as 'ß'.
REGISTRY_TRADE_NAME_SEARCH_SQL = """
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, Nome_Fantasia, UF, MUNICIPIO
FROM establishments
WHERE Nome_Fantasia IS NOT NULL
  AND contains(trim(regexp_replace(lower(strip_accents(nfc_normalize(Nome_Fantasia))), '\\s+', ' ', 'g')), 'sao bentinho')
"""


def create_typed_registry(df: DataFrame, table: str = "raw.establishments_typed") -> DataFrame:
    """Store a typed copy as the new table `table`: all text kept, the three date columns parsed; fail if it exists."""
    typed = df.select(
        *REGISTRY_COLUMNS,
        usable_date("DATA_SITUACAO_CADASTRAL").alias("status_date"),
        usable_date("DATA_INICIO_ATIVIDADE").alias("start_date"),
        usable_date("DATA_DA_SITUACAO_ESPECIAL").alias("special_date"),
    )
    return tables.create_table(typed, table, location=fresh_path(df.sparkSession, "estab-typed"))


def registry_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed copy of the registry with its three dates parsed."""
    return create_typed_registry(establishments(spark, data_dir), tables.free_table_name(spark, "raw.establishments_typed"))


REGISTRY_TYPED_TABLE_SQL = f"""
SELECT *, {_duck_date('DATA_SITUACAO_CADASTRAL')} AS status_date,
       {_duck_date('DATA_INICIO_ATIVIDADE')} AS start_date,
       {_duck_date('DATA_DA_SITUACAO_ESPECIAL')} AS special_date
FROM establishments
"""


def partitioned_write_counts(df: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by state folder, replacing `path`, then count each partition read back.

    Folders are named after a key derived from the state, as an empty and a NULL
    state would share a folder otherwise; UF itself stays a column. The
    rebalance hint lets adaptive execution size the tasks and split the state
    that holds a third of all rows.
    """
    key = F.coalesce(F.concat(F.lit("uf-"), F.col("UF")), F.lit("none"))
    laid_out = df.select(*REGISTRY_COLUMNS, key.alias("state_key")).hint("rebalance", "state_key")
    laid_out.write.mode("overwrite").partitionBy("state_key").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.groupBy("state_key").agg(F.first("UF").alias("UF"), F.count(F.lit(1)).alias("rows")).drop("state_key")


def registry_state_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry partitioned by state into a fresh folder and count each partition read back."""
    return partitioned_write_counts(establishments(spark, data_dir), fresh_path(spark, "estab-by-state"))


REGISTRY_STATE_PARTITIONED_WRITE_SQL = "SELECT UF, count(*) AS rows FROM establishments GROUP BY UF"


# ---------------------------------------------------------------- stored table


def csv_to_table(spark: SparkSession, path: str | list[str], table: str = "raw.establishments") -> DataFrame:
    """Load registry text files (plain or gzip) into the new table `table`.

    Fields bind by position to the 30 text columns. Fails, changing nothing,
    when the table already exists.
    """
    if tables.table_exists(spark, table):
        raise tables.TableExistsError(f"table {table} already exists")
    return tables.create_table(read_registry_file(spark, path), table, location=fresh_path(spark, "establishments"))


def headerless_infer_load(spark: SparkSession, path: str | list[str], table: str = "raw.estab") -> DataFrame:
    """Load registry text with positional names (_c0.._c29) and inferred types.

    Inference reads the input twice and turns codes such as '007' into numbers;
    `csv_to_table` is the lossless load. Fails if the table exists.
    """
    if tables.table_exists(spark, table):
        raise tables.TableExistsError(f"table {table} already exists")
    df = read_delimited(spark, path, infer=True, sep=";", quote='"', escape='"')
    return tables.create_table(df, table, location=fresh_path(spark, "estab-inferred"))


def store_registry(df: DataFrame, table: str = "raw.establishments") -> DataFrame:
    """Create the registry table from rows bound to the 30-column text schema."""
    spark = df.sparkSession
    return tables.create_table(df.select(*REGISTRY_COLUMNS), table, location=fresh_path(spark, "establishments"))


def state_rows(spark: SparkSession, table: str, state: str = "RS", show: bool = True) -> DataFrame:
    """Every stored row of one state, all columns; prints the first 20 untruncated."""
    rows = spark.table(table).where(F.col("UF") == state)
    if show:
        rows.show(20, truncate=False)
    return rows


def registry_state_rows(spark: SparkSession, data_dir: str, state: str = "RS") -> DataFrame:
    """Store the registry as raw.establishments, then list one state's rows from it."""
    name = tables.free_table_name(spark, "raw.establishments")
    store_registry(establishments(spark, data_dir), name)
    return state_rows(spark, name, state)


REGISTRY_STATE_ROWS_SQL = "SELECT * FROM establishments WHERE UF = 'RS'"


def backfill_status_date(spark: SparkSession, table: str) -> DataFrame:
    """Add (if missing) and fill the typed status-date column of a stored registry table.

    Safe to run again: an existing date column is reused and refilled, one of
    another type is refused, and the fill writes a new generation of the table
    before switching to it, so a failed fill leaves the table as it was.
    Returns three columns of the filled table.
    """
    tables.fill_column(spark, table, TYPED_STATUS_DATE, "date", usable_date("DATA_SITUACAO_CADASTRAL"))
    return spark.table(table).select("CNPJ_BASICO", "DATA_INICIO_ATIVIDADE", TYPED_STATUS_DATE)


def registry_status_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry, print its schema, add and fill the typed status date."""
    name = tables.free_table_name(spark, "raw.establishments")
    store_registry(establishments(spark, data_dir), name)
    spark.table(name).printSchema()
    return backfill_status_date(spark, name)


REGISTRY_STATUS_DATE_BACKFILL_SQL = f"""
SELECT CNPJ_BASICO, DATA_INICIO_ATIVIDADE, {_duck_date('DATA_SITUACAO_CADASTRAL')} AS DATA_SITUACAO_CADASTRAL_TIPADA
FROM establishments
"""

REGISTRY_BACKFILLED_TABLE_SQL = f"""
SELECT *, {_duck_date('DATA_SITUACAO_CADASTRAL')} AS DATA_SITUACAO_CADASTRAL_TIPADA FROM establishments
"""


def registry_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the stored registry table: position, name, type, nullability."""
    name = tables.free_table_name(spark, "raw.establishments")
    store_registry(establishments(spark, data_dir), name)
    return tables.table_schema(spark, name)


REGISTRY_TABLE_SCHEMA_SQL = "SELECT * FROM (VALUES {}) AS t(position, column_name, data_type, nullable)".format(
    ", ".join(f"({i + 1}::INTEGER, '{c}', 'string', true)" for i, c in enumerate(REGISTRY_COLUMNS))
)


def append_release(spark: SparkSession, table: str, release: DataFrame) -> DataFrame:
    """Append a further registry release to the stored, backfilled table.

    The new rows carry their typed status date, so nothing already stored is
    rewritten. Returns the whole table.
    """
    fields = {f.name for f in spark.table(table).schema.fields}
    if TYPED_STATUS_DATE not in fields:
        raise ValueError(f"{table} has no {TYPED_STATUS_DATE}; run the backfill first")
    typed = release.select(*REGISTRY_COLUMNS, usable_date("DATA_SITUACAO_CADASTRAL").alias(TYPED_STATUS_DATE))
    tables.append(typed, table)
    return spark.table(table)


def upsert_release(spark: SparkSession, table: str, release: DataFrame) -> DataFrame:
    """Merge a newer release into the stored table by establishment id.

    Per id, the release's current row (latest usable status date, see
    `latest_per_establishment`) replaces every stored row of that id; ids the
    release does not carry keep their stored rows; new ids are inserted. Rows
    with an incomplete id cannot match: those stored are kept, and of the
    release those are added that the table doesn't hold yet as often, so
    merging a release again changes nothing. The merged table is written as a
    new generation and switched to only when the write succeeded. Returns the
    merged table.
    """
    stored = spark.table(table)
    typed = TYPED_STATUS_DATE in stored.columns
    incoming = latest_per_establishment(release).drop("status_date")
    complete = F.col("CNPJ_BASICO").isNotNull() & F.col("CNPJ_ORDEM").isNotNull() & F.col("CNPJ_DV").isNotNull()
    # Rows with an incomplete id can never match; they skip the join, so NULL
    # keys (however many) are not shuffled into one partition.
    kept = stored.where(complete).join(incoming.select(*REGISTRY_ID), REGISTRY_ID, "left_anti")
    kept = kept.unionByName(stored.where(~complete))
    unmatched = release.where(~complete).select(*REGISTRY_COLUMNS)
    incoming = incoming.select(*REGISTRY_COLUMNS).unionByName(unmatched.exceptAll(stored.where(~complete).select(*REGISTRY_COLUMNS)))
    if typed:
        incoming = incoming.withColumn(TYPED_STATUS_DATE, usable_date("DATA_SITUACAO_CADASTRAL"))
    merged = kept.select(*stored.columns).unionByName(incoming.select(*stored.columns))
    tables.replace_contents(spark, table, merged)
    return spark.table(table)



# A release is refused if it has fewer rows than this share of the stored table, or a larger share of incomplete ids.
LEAST_SHARE, MOST_INCOMPLETE = 0.9, 0.01


def publish_release(spark: SparkSession, table: str, release: DataFrame) -> str | None:
    """Replace the stored registry by a newer release of it, if the whole release passes its checks.

    The release is stored apart from the table and checked there. A delivery
    cut short or with too many incomplete ids is refused: the table stays as it
    is, and the reason is returned. Readers see all old or all new rows.
    """
    before = spark.table(table).count()

    def problem(stored: DataFrame) -> str | None:
        incomplete = F.col("CNPJ_BASICO").isNull() | F.col("CNPJ_ORDEM").isNull() | F.col("CNPJ_DV").isNull()
        rows, bad = stored.agg(F.count(F.lit(1)), F.count_if(incomplete)).first()
        if rows < LEAST_SHARE * before:
            return f"the release has {rows} rows, the table {before}"
        if bad > MOST_INCOMPLETE * rows:
            return f"{bad} of {rows} rows have an incomplete id"
        return None

    return upkeep.switch_if(spark, table, release, problem)
