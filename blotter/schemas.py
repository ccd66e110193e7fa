"""Schemas of the input and result tables, and helpers to validate and enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

Schema = Mapping[str, str]

REPORTS: Schema = {
    "id": "bigint",
    "latitude": "decimal(10,8)",
    "longitude": "decimal(11,8)",
    "created_at": "timestamp_ntz",
    "report_status": "string",
    "updated_at": "timestamp_ntz",
    "description": "string",
}
REPORT_ANALYSIS: Schema = {
    "report_id": "bigint",
    "category": "string",
    "severity": "int",
    "analyzed_at": "timestamp_ntz",
}
REPORT_CHANGES: Schema = {
    "change_id": "bigint",
    "report_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "latitude": "decimal(10,8)",
    "longitude": "decimal(11,8)",
    "created_at": "timestamp_ntz",
    "report_status": "string",
}
ANALYSIS_MESSAGES: Schema = {
    "message_id": "bigint",
    "report_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

# The three published tables. Downstream consumers depend on these column names, types and ordering.
HOTSPOT_ANALYSIS: Schema = {
    "id": "int",
    "hotspot_id": "int",
    "center_lat": "decimal(10,8)",
    "center_lng": "decimal(11,8)",
    "incident_count": "int",
    "avg_severity": "decimal(5,2)",
    "max_severity": "int",
    "primary_category": "string",
    "radius_km": "decimal(5,2)",
    "last_updated": "timestamp_ntz",
}
TEMPORAL_PATTERNS: Schema = {
    "id": "int",
    "day_of_week": "int",
    "hour_of_day": "int",
    "category": "string",
    "incident_count": "int",
    "avg_severity": "decimal(5,2)",
    "risk_level": "string",
    "last_updated": "timestamp_ntz",
}
CRIME_CORRELATIONS: Schema = {
    "id": "int",
    "cluster_id": "string",
    "category": "string",
    "incident_count": "int",
    "center_lat": "decimal(10,8)",
    "center_lng": "decimal(11,8)",
    "avg_severity": "decimal(5,2)",
    "time_span_days": "int",
    "most_common_day": "int",
    "most_common_hour": "int",
    "is_likely_organized": "boolean",
    "confidence_score": "decimal(3,2)",
    "last_updated": "timestamp_ntz",
}

_KEY_TYPES = (IntegralType, DecimalType, StringType)
_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
_ACCEPTED_TYPES = {
    "id": _KEY_TYPES,
    "report_id": _KEY_TYPES,
    "latitude": NumericType,
    "longitude": NumericType,
    "created_at": _TIMESTAMP_TYPES,
    "updated_at": _TIMESTAMP_TYPES,
    "analyzed_at": _TIMESTAMP_TYPES,
    "report_status": StringType,
    "description": StringType,
    "category": StringType,
    "severity": IntegralType,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


def to_ddl(schema: Schema) -> str:
    """Convert `schema` to a DDL string accepted by Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return the named fields of `schema`, in the given order."""
    return {name: schema[name] for name in names}


def create_local_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from `rows`. Using Arrow avoids the Python tasks a list would require."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def require_columns(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Return `df` if it has all `columns` with supported types; otherwise raise a `SchemaError` listing all errors."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{name} has the unusable type {actual_types[name].simpleString()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name in columns
        if not isinstance(actual_types.get(name), _ACCEPTED_TYPES[name])
    ]
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
    return df


def conform_output(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match `schema`. An overflow or invalid cast fails the job regardless of ANSI mode."""
    actual_types = dict(df.dtypes)
    return df.select(
        *(
            name if actual_types[name] == data_type else _checked_cast(name, data_type)
            for name, data_type in schema.items()
        )
    )


def _checked_cast(name: str, data_type: str) -> Column:
    value = F.col(name)
    overflow_error = F.raise_error(
        F.concat(F.lit(f"{name} overflows {data_type}: "), value.cast("string"))
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(data_type), overflow_error)
    ).alias(name)
