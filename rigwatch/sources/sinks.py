"""Outputs for downstream tools: JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 local date-time with microseconds and no zone.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON object in column order, with explicit nulls.

    NaN, which JSON cannot carry, is written as null; timestamps are ISO-8601
    text without zone. With ``key`` the output is (key, record) with the key
    also first inside the record; otherwise a single ``record`` column.
    """
    fields = []
    ordered = ([key] if key else []) + [c for c in df.columns if c != key]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for name in ordered:
        c = F.col(name)
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(name))
    record = F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT},
    ).alias("record")
    return df.select(F.col(key), record) if key else df.select(record)
