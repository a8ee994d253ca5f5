"""Message encoding and decoding: JSON layout, edge cases and round trips."""

import datetime as dt
import decimal
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions import codec
from ledgerflow.sources import tables


def decode_texts(spark, texts, table="transactions"):
    msgs = spark.createDataFrame([(None if t is None else t.encode("utf-8", "surrogatepass"),) for t in texts], "value binary")
    return codec.decode(msgs, table).collect()


def test_encode_omits_nulls_and_keeps_schema_order(spark):
    row = {c: None for c in schemas.TRANSACTION_COLUMNS}
    row.update(hash="0xaa", nonce=3, value=decimal.Decimal(10**25), block_timestamp=dt.datetime(2023, 3, 1, 2, 5, 0, 123456))
    df = spark.createDataFrame([tuple(row[c] for c in schemas.TRANSACTION_COLUMNS)], schemas.transaction_schema())
    out = codec.encode(df, "transactions").first()
    assert out.key == "0xaa"
    assert out.value == '{"hash":"0xaa","nonce":3,"value":10000000000000000000000000,"block_timestamp":"2023-03-01T02:05:00.123Z"}'


def test_decode_edge_cases(spark):
    good = json.dumps({"hash": "0x1", "nonce": 5, "gas": "7", "GAS_PRICE": 9, "extra": 1, "input": 12})
    rows = decode_texts(spark, [good, "not json", '{"hash": "0x2"', "[1, 2]", None, '{"nonce": 50000000000000000000}'])
    first = rows[0].asDict()
    assert first["hash"] == "0x1" and first["nonce"] == 5
    assert first["gas"] is None  # a number sent as a string does not fit a bigint column
    assert first["gas_price"] is None  # field names match exactly
    assert first["input"] is None  # nor does a number fit a text column
    for r in rows[1:5]:
        assert all(v is None for v in r.asDict().values())
    assert rows[5]["nonce"] is None


def test_json_types_decide_what_a_column_takes(spark):
    other = {"hash": "0x1", "extra": {"hash": 5, "value": "6"}, "value": 10**30, "input": 'a "hash": 7', "block_timestamp": "2023-03-01T02:05:00.000Z"}
    wrong = {"hash": 5, "value": "6", "block_timestamp": 1700000000, "block_hash": {"a": 1}, "to_address": None, "nonce": 8, "from_address": "0x2"}
    kept, mixed = (r.asDict() for r in decode_texts(spark, [json.dumps(other), json.dumps(wrong)]))
    assert (kept["hash"], kept["value"], kept["input"]) == ("0x1", 10**30, 'a "hash": 7')
    assert kept["block_timestamp"] == dt.datetime(2023, 3, 1, 2, 5)
    assert {c: v for c, v in mixed.items() if v is not None} == {"nonce": 8, "from_address": "0x2"}


def test_invalid_utf8_is_replaced(spark):
    # Made-up payload bytes with an invalid UTF-8 sequence inside a string field.
    raw = b'{"hash":"0x\xff1","nonce":1}'
    msgs = spark.createDataFrame([(raw,)], "value binary")
    r = codec.decode(msgs, "transactions").first()
    assert r["hash"] == "0x�1" and r["nonce"] == 1


ints = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
ints32 = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
texts = st.one_of(st.none(), st.text(max_size=12))
wei = st.one_of(st.none(), st.integers(min_value=0, max_value=10**38 - 1).map(decimal.Decimal))
doubles = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
stamps = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000)),
)
GEN = {"string": texts, "bigint": ints, "decimal(38,0)": wei, "timestamp": stamps, "int": ints32, "double": doubles}


def _roundtrip(spark, rows, table, profile):
    df = spark.createDataFrame(rows, schemas.schema_for(table, profile))
    messages = codec.encode(df, table).select(F.col("value").cast("binary").alias("value"))
    back = codec.decode(messages, table, profile)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(*[GEN[t] for _, t in schemas.block_fields("wide")]), min_size=1, max_size=5))
def test_roundtrip_property_blocks(spark, rows):
    _roundtrip(spark, rows, "blocks", "wide")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(*[GEN[t] for _, t in schemas.transaction_fields("wide")]), min_size=1, max_size=5))
def test_roundtrip_property_transactions(spark, rows):
    _roundtrip(spark, rows, "transactions", "wide")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(*[GEN[t] for _, t in schemas.transaction_fields("narrow")]), min_size=1, max_size=5))
def test_roundtrip_property_transactions_narrow(spark, rows):
    _roundtrip(spark, rows, "transactions", "narrow")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(*[GEN[t] for _, t in schemas.block_fields("narrow")]), min_size=1, max_size=5))
def test_roundtrip_property_blocks_narrow(spark, rows):
    _roundtrip(spark, rows, "blocks", "narrow")
