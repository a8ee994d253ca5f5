"""Message codec: a table row <-> a keyed JSON message.

A message's key is the row's ``hash`` and its value is the whole row as one
JSON object: fields in schema order, NULL fields left out, decimals as plain
integers and timestamps as ``yyyy-MM-ddTHH:mm:ss.SSSZ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas

# Timestamp text in messages: milliseconds and a UTC offset ('Z').
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def encode(df: DataFrame, table: str) -> DataFrame:
    """Encode rows of ``transactions`` or ``blocks`` as ``(key, value)`` text messages."""
    cols = [name for name, _ in schemas.fields_for(table)]
    return df.select(
        F.col("hash").cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": JSON_TIMESTAMP_FORMAT}).alias("value"),
    )


def payload_text(c: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def decode_struct(text: Column, table: str, profile: str = "wide") -> Column:
    """Parse JSON text onto the table's columns.

    Field names match exactly, unknown fields are ignored, a field whose JSON
    type does not fit its column is NULL, and text that is not a JSON object
    gives a struct of NULLs.
    """
    row = F.from_json(text, schemas.schema_for(table, profile), {"mode": "PERMISSIVE"})
    kinds = dict(schemas.fields_for(table, profile))
    quoted = [c for c, kind in kinds.items() if kind in ("string", "timestamp")]
    plain = [c for c in kinds if c not in quoted]
    # The parser turns numbers into text, and text into numbers. Few payloads need it, so only those are looked at closely.
    suspect = text.rlike(rf'"({"|".join(quoted)})"\s*:\s*[^"\s]|"({"|".join(plain)})"\s*:\s*"')
    json = F.try_parse_json(text)

    def checked(c: str) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get(json, f"$.{c}", "variant")) == "STRING"
        return F.when(is_text if c in quoted else ~is_text, row[c]).alias(c)

    return F.when(suspect, F.struct(*map(checked, kinds))).otherwise(row)


def decode(messages: DataFrame, table: str, profile: str = "wide", keep: list[str] | None = None) -> DataFrame:
    """Decode message values into the table's columns, in schema order.

    ``keep`` names message columns (``partition``, ``offset``, ``timestamp``...)
    to carry next to the decoded ones, prefixed with ``msg_``.
    """
    keep = keep or []
    parsed = messages.select(
        *[F.col(f"`{k}`").alias(f"msg_{k}") for k in keep],
        decode_struct(payload_text("value"), table, profile).alias("row"),
    )
    cols = [name for name, _ in schemas.fields_for(table, profile)]
    return parsed.select(*[F.col(f"row.`{c}`").alias(c) for c in cols], *[f"msg_{k}" for k in keep])


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object ('{}' included)."""
    return F.json_object_keys(text).isNotNull()
