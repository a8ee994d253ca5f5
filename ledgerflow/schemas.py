"""The two ledger tables, their column order and their two type profiles.

``wide`` (the default) keeps every value exactly: 64-bit integers and
DECIMAL(38,0) for wei amounts and difficulty. ``narrow`` is the profile of the
original dashboard pipeline: 32-bit integers and a double ``value``; values
outside those types are lost (read as NULL or rounded).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction columns in export order, with their wide types.
TRANSACTION_FIELDS = [
    ("hash", "string"),
    ("nonce", "bigint"),
    ("transaction_index", "bigint"),
    ("from_address", "string"),
    ("to_address", "string"),
    ("value", "decimal(38,0)"),
    ("gas", "bigint"),
    ("gas_price", "bigint"),
    ("input", "string"),
    ("receipt_cumulative_gas_used", "bigint"),
    ("receipt_gas_used", "bigint"),
    ("receipt_contract_address", "string"),
    ("receipt_root", "string"),
    ("receipt_status", "bigint"),
    ("block_timestamp", "timestamp"),
    ("block_number", "bigint"),
    ("block_hash", "string"),
]

# Block columns in export order, with their wide types.
BLOCK_FIELDS = [
    ("timestamp", "timestamp"),
    ("number", "bigint"),
    ("hash", "string"),
    ("parent_hash", "string"),
    ("nonce", "string"),
    ("sha3_uncles", "string"),
    ("logs_bloom", "string"),
    ("transactions_root", "string"),
    ("state_root", "string"),
    ("receipts_root", "string"),
    ("miner", "string"),
    ("difficulty", "decimal(38,0)"),
    ("total_difficulty", "decimal(38,0)"),
    ("size", "bigint"),
    ("extra_data", "string"),
    ("gas_limit", "bigint"),
    ("gas_used", "bigint"),
    ("transaction_count", "bigint"),
    ("base_fee_per_gas", "bigint"),
]

# Columns the source declares as never NULL.
TRANSACTION_REQUIRED = ["hash", "nonce", "transaction_index", "from_address", "block_timestamp", "block_number", "block_hash"]
BLOCK_REQUIRED = ["timestamp", "number", "hash", "nonce"]

# Columns holding addresses, compared case-insensitively.
TRANSACTION_ADDRESS_COLUMNS = ["from_address", "to_address", "receipt_contract_address"]

# Narrow profile: what each wide type becomes.
_NARROW = {"bigint": "int", "decimal(38,0)": "int"}
_NARROW_TX_OVERRIDES = {"value": "double"}

TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]
BLOCK_COLUMNS = [name for name, _ in BLOCK_FIELDS]

# Integer columns of each table that the narrow profile stores as 32-bit.
NARROW_INT_COLUMNS = {
    # Heights of transactions are left out: their blocks state them too.
    "chain_txs": [n for n, t in TRANSACTION_FIELDS if t == "bigint" and n != "block_number"],
    "chain_blocks": [n for n, t in BLOCK_FIELDS if t in ("bigint", "decimal(38,0)")],
}


def _ddl(fields) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "decimal(38,0)": T.DecimalType(38, 0),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in fields])


def transaction_fields(profile: str = "wide"):
    if profile == "wide":
        return list(TRANSACTION_FIELDS)
    if profile == "narrow":
        return [(n, _NARROW_TX_OVERRIDES.get(n, _NARROW.get(t, t))) for n, t in TRANSACTION_FIELDS]
    raise ValueError(f"unknown profile {profile!r}")


def block_fields(profile: str = "wide"):
    if profile == "wide":
        return list(BLOCK_FIELDS)
    if profile == "narrow":
        return [(n, _NARROW.get(t, t)) for n, t in BLOCK_FIELDS]
    raise ValueError(f"unknown profile {profile!r}")


def transaction_schema(profile: str = "wide") -> T.StructType:
    return _struct(transaction_fields(profile))


def block_schema(profile: str = "wide") -> T.StructType:
    return _struct(block_fields(profile))


def schema_for(table: str, profile: str = "wide") -> T.StructType:
    """Schema of ``transactions`` or ``blocks`` (also accepts the export table names)."""
    if table in ("transactions", "chain_txs"):
        return transaction_schema(profile)
    if table in ("blocks", "chain_blocks"):
        return block_schema(profile)
    raise ValueError(f"unknown table {table!r}")


def fields_for(table: str, profile: str = "wide"):
    if table in ("transactions", "chain_txs"):
        return transaction_fields(profile)
    if table in ("blocks", "chain_blocks"):
        return block_fields(profile)
    raise ValueError(f"unknown table {table!r}")


def required_for(table: str):
    return TRANSACTION_REQUIRED if table in ("transactions", "chain_txs") else BLOCK_REQUIRED


# Kafka record layout, as both the Kafka source and the file stand-in deliver it.
MESSAGE_FIELDS = [
    ("key", "binary"),
    ("value", "binary"),
    ("topic", "string"),
    ("partition", "int"),
    ("offset", "bigint"),
    ("timestamp", "timestamp"),
    ("timestampType", "int"),
]
MESSAGE_SCHEMA = _struct(MESSAGE_FIELDS)


def ddl_for(table: str, profile: str = "wide") -> str:
    """The table's columns as a DDL string (``hash string, nonce bigint, ...``)."""
    return _ddl(fields_for(table, profile))
