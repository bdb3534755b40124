"""Explicit schemas of the loyalty tables and a lazy table loader.

Schemas are declared, never inferred, so a malformed file fails at read time
instead of silently changing a column type.  ``Tables`` reads each table at
most once per instance and lets Catalyst prune columns and push filters into
the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_I = T.IntegerType()
_L = T.LongType()
_MONEY = T.DecimalType(18, 2)
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "retail_lines": _schema(
        ("transaction_id", _S), ("line_num", _I), ("transaction_date", _D),
        ("member_id", _S), ("customer_id", _S), ("area_id", _S), ("item_id", _S),
        ("qty", _MONEY), ("net", _MONEY), ("discount", _MONEY), ("promo_name", _S),
        ("store_id", _S), ("sales_pool", _S), ("loaded_at", _TS),
    ),
    "pos_header": _schema(
        ("transaction_id", _S), ("area_id", _S), ("trans_date", _D), ("trans_time", _I),
        ("created_at", _TS), ("receipt_id", _S), ("cust_account", _S), ("description", _S),
        ("store_id", _S), ("type", _I), ("entry_status", _I), ("comment", _S),
    ),
    "pos_line": _schema(
        ("transaction_id", _S), ("area_id", _S), ("line_num", _I), ("item_id", _S),
        ("qty", _MONEY), ("net_amount", _MONEY), ("trans_date", _D), ("receipt_id", _S),
        ("store_id", _S), ("transaction_status", _I),
    ),
    "member_accounts": _schema(
        ("customer_id", _S), ("area_id", _S), ("member_id", _S), ("customer_name", _S),
        ("phone", _S), ("email", _S), ("profession", _S), ("gender", _S), ("cust_group", _S),
    ),
    "catalog": _schema(
        ("item_id", _S), ("area_id", _S), ("item_desc", _S), ("div_name", _S),
        ("group_name", _S), ("dept_name", _S), ("class_name", _S), ("subclass_name", _S),
        ("prod_owner", _S), ("list_price", _MONEY),
    ),
    "outlets": _schema(
        ("store_id", _S), ("area_id", _S), ("store_name", _S), ("region_id", _S),
        ("region_name", _S), ("area", _S), ("city", _S), ("province", _S),
        ("latitude", _DBL), ("longitude", _DBL),
    ),
    "partner_list": _schema(("partner_name", _S), ("email", _S)),
    "member_signups": _schema(
        ("member_id", _S), ("referral_from", _S), ("signup_date", _D), ("birthdate", _D),
    ),
    "survey_answers": _schema(
        ("response_id", _L), ("products_bought", _S), ("purchase_motives", _S),
        ("hobbies", _S), ("interests", _S), ("shop_channel", _S), ("statement_1", _S),
        ("statement_2", _S), ("statement_3", _S), ("statement_4", _S),
    ),
    "marketplace_listings": _schema(
        ("listing_id", _L), ("product", _S), ("category", _S), ("revenue", _S),
        ("sales", _S), ("shop_name", _S),
    ),
    "labelled_names": _schema(("customer_name", _S), ("gender", _S)),
    "account_changes": _schema(
        ("change_id", _L), ("customer_id", _S), ("area_id", _S), ("member_id", _S),
        ("customer_name", _S), ("gender", _S), ("modified_at", _TS),
    ),
    "export_lines": _schema(("file_name", _S), ("line_num", _L), ("line", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a table folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the loyalty tables of one folder: ``Tables(spark, d).retail_lines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
