"""Fixed schemas of the inputs the jobs receive."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the business-registry "establishments" file. The file has no
# header, so fields bind to these names by position; every field is text so
# that codes keep their leading zeros.
REGISTRY_COLUMNS = [
    "CNPJ_BASICO",
    "CNPJ_ORDEM",
    "CNPJ_DV",
    "IDENTIFICADOR_MATRIZ_FILIAL",
    "Nome_Fantasia",
    "SITUACAO_CADASTRAL",
    "DATA_SITUACAO_CADASTRAL",
    "MOTIVO_SITUACAO_CADASTRAL",
    "NOME_DA_CIDADE_NO_EXTERIOR",
    "PAIS",
    "DATA_INICIO_ATIVIDADE",
    "CNAE_FISCAL_PRINCIPAL",
    "CNAE_FISCAL_SECUNDARIO",
    "TIPO_DE_LOGRADOURO",
    "LOGRADOURO",
    "NUMERO",
    "COMPLEMENTO",
    "BAIRRO",
    "CEP",
    "UF",
    "MUNICIPIO",
    "DDD1",
    "TELEFONE1",
    "DDD2",
    "TELEFONE2",
    "DDD_DO_FAX",
    "FAX",
    "CORREIO_ELETRONICO",
    "SITUACAO_ESPECIAL",
    "DATA_DA_SITUACAO_ESPECIAL",
]

REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTRY_COLUMNS])

# Identity of one establishment: company root, establishment number, check digits.
REGISTRY_ID = ["CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV"]

# Name of the typed status-date column the backfill adds to the stored registry.
TYPED_STATUS_DATE = "DATA_SITUACAO_CADASTRAL_TIPADA"

# Columns of the product-listing export, in file order.
LISTING_COLUMNS = [
    "uniq_id",
    "product_name",
    "manufacturer",
    "price",
    "number_available_in_stock",
    "number_of_reviews",
    "average_review_rating",
    "amazon_category_and_sub_category",
    "description",
    "sellers",
]

LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS])

# The eight listing columns the products table keeps, in table order.
PRODUCT_COLUMNS = [
    "uniq_id",
    "product_name",
    "manufacturer",
    "price",
    "number_available_in_stock",
    "amazon_category_and_sub_category",
    "description",
    "sellers",
]

# Columns a listing needs before either product load takes it (price aside).
PRODUCT_REQUIRED = ["uniq_id", "description", "number_available_in_stock"]

# Declared schema of the typed records.
TYPED_ROWS_DDL = "a long, b double, c string, d date, e timestamp"
