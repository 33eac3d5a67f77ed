"""Fixed schemas of the stored tables and page logs, and how to read them.

Every reader passes an explicit schema, so a scan never infers types and a
column that drifted in a file fails loudly instead of changing a result.
Parquet scans keep Catalyst's column pruning and filter pushdown: callers
select and filter after `read_table` and the scan only reads what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(), "DOUBLE": T.DoubleType(),
}


def _fields(spec: str) -> T.StructType:
    """Schema from `name TYPE, ...` text of flat columns (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_RESULTS_8 = ", ".join(f"result_{i} STRING" for i in range(1, 9))
_RESULTS_20 = ", ".join(f"result_{i} STRING" for i in range(1, 21))
_BALLS = ", ".join(f"ball_{i} STRING" for i in range(1, 7))

SCHEMAS: dict[str, T.StructType] = {
    "power_draws": _fields(f"draw_id BIGINT, draw_date DATE, {_BALLS}, ball_special STRING"),
    "mega_draws": _fields(f"draw_id BIGINT, draw_date DATE, {_BALLS}"),
    "power_prizes": _fields(
        "prize STRING, number_of_prizes INT, prize_value BIGINT, draw_id BIGINT, "
        "draw_date DATE, winning_condition STRING"
    ),
    "mega_prizes": _fields(
        "prize STRING, number_of_prizes INT, prize_value BIGINT, draw_id BIGINT, "
        "draw_date DATE, winning_condition STRING"
    ),
    "max3d_prizes": _fields(
        "draw_id BIGINT, draw_date DATE, prize STRING, number_of_prizes INT, prize_value BIGINT, "
        f"{_RESULTS_8}, winning_condition STRING"
    ),
    "max3dplus_prizes": _fields(
        "draw_id BIGINT, draw_date DATE, prize STRING, number_of_prizes INT, prize_value BIGINT, "
        f"{_RESULTS_20}, winning_condition STRING"
    ),
    "max3dpro_prizes": _fields(
        "draw_id BIGINT, draw_date DATE, prize STRING, number_of_prizes INT, prize_value BIGINT, "
        f"{_RESULTS_20}, winning_condition STRING"
    ),
    "detail_pages": _fields(
        "fetch_id BIGINT, family STRING, draw_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, "
        "http_status INT, html STRING"
    ),
    "listing_pages": _fields(
        "fetch_id BIGINT, family STRING, url STRING, fetched_at TIMESTAMP_NTZ, "
        "http_status INT, html STRING"
    ),
    "newest_draws": _fields(
        f"draw_id BIGINT, draw_date DATE, {_BALLS}, ball_special STRING, fetch_id BIGINT, fetched_at TIMESTAMP_NTZ"
    ),
}

_PRIZE = _fields("row_pos INT, prize STRING, number_of_prizes STRING, prize_value STRING").add("results", T.ArrayType(T.StringType()))
#: What a valid result page says; amounts are still text.
PAGE_CONTENT = (
    _fields("draw_date DATE").add("balls", T.ArrayType(T.StringType())).add("ball_special", T.StringType())
    .add("prizes", T.ArrayType(_PRIZE))
)
SCHEMAS["parsed_pages"] = _fields(
    "fetch_id BIGINT, family STRING, draw_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, "
    "http_status INT, reason STRING, html STRING"
).add("content", PAGE_CONTENT)

STORED_TABLES = (
    "power_draws", "power_prizes", "mega_draws", "mega_prizes",
    "max3d_prizes", "max3dplus_prizes", "max3dpro_prizes",
)


def table_path(base: str, table: str) -> str:
    """Location of `table` under a folder of tables, one Parquet file or folder each."""
    return os.path.join(base, f"{table}.parquet") if "://" not in base else f"{base.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Whole-table read with the table's fixed schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base, table))


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast `df`'s columns into `table`'s column order and types.

    A missing column is an error; extra columns are dropped.
    """
    schema, columns = SCHEMAS[table], set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields])
