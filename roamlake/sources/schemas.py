"""Event schema definition and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PAYLOAD_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("message_from", LongType()),
        StructField("message_to", LongType()),
        StructField("datetime", StringType()),
        StructField("message_ts", StringType()),
        StructField("user", StringType()),
        StructField("subscription_channel", LongType()),
        StructField("message", StringType()),
        StructField("reaction_from", LongType()),
        StructField("reaction_type", StringType()),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("event", PAYLOAD_SCHEMA),
        StructField("event_type", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("date", DateType()),
    ]
)

# These fields may be stored as strings or timestamps.
TIME_FIELDS = ("datetime", "message_ts")
# Payload fields required by default. Other fields are read as null when missing.
CORE_FIELDS = (
    *("message_id", "message_from", "message_to"),
    *TIME_FIELDS,
    *("user", "subscription_channel"),
)

# (actual type, expected type) pairs that the Parquet reader widens losslessly.
_TYPE_WIDENINGS = ((IntegerType(), LongType()), (FloatType(), DoubleType()))


class SchemaError(ValueError):
    """An input lacks a required column or stores it with the wrong type."""


def validate_event_schema(
    file_schema: StructType, source: str, required_fields: Sequence[str]
) -> StructType:
    """Validate ``file_schema`` and return the event schema with its extra fields and time types.

    Parquet reads missing columns as null, which would silently produce empty marts. A missing
    column, a missing required payload field or a type mismatch therefore raises ``SchemaError``.
    """
    optional_paths = {
        f"event.{name}" for name in PAYLOAD_SCHEMA.names if name not in required_fields
    }
    time_paths = {f"event.{name}" for name in TIME_FIELDS}
    errors = []

    def merge_types(expected: DataType, actual: DataType, name: str) -> DataType:
        if name in time_paths and isinstance(actual, (TimestampType, TimestampNTZType)):
            return actual
        if not (isinstance(expected, StructType) and isinstance(actual, StructType)):
            if actual != expected and (actual, expected) not in _TYPE_WIDENINGS:
                errors.append(
                    f"{name} is {actual.simpleString()}, not {expected.simpleString()}"
                )
            return expected
        fields = []
        for field in expected:
            path = f"{name}.{field.name}".lstrip(".")
            data_type = field.dataType
            if field.name in actual.names:
                data_type = merge_types(data_type, actual[field.name].dataType, path)
            elif path not in optional_paths:
                errors.append(f"required column {path} is missing")
            fields.append(StructField(field.name, data_type))
        return StructType(
            fields + [field for field in actual if field.name not in expected.names]
        )

    schema = merge_types(EVENT_SCHEMA, file_schema, "")
    if errors:
        raise SchemaError(f"The events in {source} cannot be read: {'; '.join(errors)}")
    return schema
