"""Required raw columns, mart schemas and checks against them.

Raw tables may carry more columns than listed here; operators ignore them.  A
missing required column, or one whose type differs, is an error raised before
any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()

# Columns each raw table must provide to build the marts and reports.
RAW_REQUIRED: dict[str, dict[str, T.DataType]] = {
    "circuits": {"circuitId": LONG, "circuitRef": STRING},
    "constructors": {"constructorId": LONG, "constructorRef": STRING, "nationality": STRING},
    "statuses": {"statusId": LONG, "status": STRING},
    "drivers": {"driverId": LONG, "driverRef": STRING, "nationality": STRING},
    "races": {"raceId": LONG, "year": INT, "circuitId": LONG, "name": STRING},
    "results": {
        "raceId": LONG,
        "driverId": LONG,
        "constructorId": LONG,
        "statusId": LONG,
        "position": INT,
        "points": DOUBLE,
    },
    "lap_times": {"raceId": LONG, "driverId": LONG, "time": STRING, "milliseconds": INT},
}

GP_RESULTS = T.StructType(
    [
        T.StructField("season", INT),
        T.StructField("grand_prix", STRING),
        T.StructField("pos_num", INT),
        T.StructField("points", DOUBLE),
        T.StructField("driver", STRING),
        T.StructField("driver_nation", STRING),
        T.StructField("constructor", STRING),
        T.StructField("constructor_nation", STRING),
        T.StructField("status", STRING),
    ]
)

CIRCUITS_LAPS = T.StructType(
    [
        T.StructField("circuit", STRING),
        T.StructField("season", INT),
        T.StructField("driver", STRING),
        T.StructField("time_str", STRING),
        T.StructField("time_ms", INT),
    ]
)

MART_SCHEMAS = {"gp_results": GP_RESULTS, "circuits_laps": CIRCUITS_LAPS}

# Stored mart tables declare bounded text, as the warehouse DDL does.
MAX_TEXT_LENGTH = 255


class SchemaError(ValueError):
    """A table lacks a required column or carries it with the wrong type."""


def check_columns(df: DataFrame, required: dict[str, T.DataType], name: str) -> DataFrame:
    """Raise ``SchemaError`` unless ``df`` has every required column and type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in actual]
    if missing:
        raise SchemaError(f"{name}: missing required columns {missing}")
    wrong = {c: (actual[c].simpleString(), t.simpleString()) for c, t in required.items() if actual[c] != t}
    if wrong:
        raise SchemaError(f"{name}: wrong column types (found, expected) {wrong}")
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def ddl(schema: T.StructType, text_length: int | None = None) -> str:
    """Column list for ``CREATE TABLE``; strings become ``VARCHAR(n)`` when a length is given."""
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType) and text_length:
            cols.append(f"`{f.name}` VARCHAR({text_length})")
        else:
            cols.append(f"`{f.name}` {f.dataType.simpleString().upper()}")
    return ", ".join(cols)
