"""Running figures and lookups equal plain Python, also for a key that spans many slices."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.asof import as_of_join
from ledgerflow.operators.lookup import lookup
from ledgerflow.operators.running import running


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    keys = [None, "a", "b", *["hot"] * 9]
    return [(rng.choice(keys), i if rng.random() < 0.98 else None, rng.choice([None, 1, 2, -5]), i) for i in range(3000)]


def test_running_figures(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, x long, id int")
    x = F.col("x")
    # Many small slices, so that the frequent key spans most of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    out = running(df, ["k"], ["t", "id"], {"total": x}, {"most": x}, {"newest": x}, {"mixed": x}, last="is_last").collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(out) == len(rows)
    found = {r.id: (r.total, r.most, r.newest, r.mixed, r.is_last) for r in out}
    for key in {k for k, *_ in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[3]))
        seen, mixed = [], 0
        for i, (_, _, value, number) in enumerate(own):
            if value is not None:
                seen.append(value)
                mixed ^= value
            expected = (sum(seen), max(seen), seen[-1], mixed) if seen else (None,) * 4
            assert found[number] == (*expected, i == len(own) - 1)


def test_running_over_nothing(spark):
    df = spark.createDataFrame([], "k string, t int, x long")
    assert running(df, ["k"], ["t"], {"total": F.col("x")}, last="is_last").collect() == []


def test_lookup_joins_frequent_and_rare_keys(spark, rows):
    df = spark.createDataFrame([(f"{i}" if i % 3 else "hot", i) for i in range(4000)], "k string, id int")
    table = df.groupBy("k").agg(F.count("*").alias("n"))
    out = {r.id: r.n for r in lookup(df, table, ["k"], "n").collect()}
    assert out == {i: 1 if i % 3 else 1334 for i in range(4000)}


def test_as_of_join(spark):
    rng = random.Random(7)
    left = [(rng.choice("ab"), rng.choice([None, *range(50)]), i) for i in range(500)]
    right = [(rng.choice("abc"), rng.randint(5, 60), rng.choice([None, 1, 2, 3])) for i in range(60)]
    rows = spark.createDataFrame(left, "k string, t int, id int"), spark.createDataFrame(right, "k string, t int, v int")
    for by in ([], ["k"]):
        found = {r.id: r.v for r in as_of_join(*rows, "t", ["v"], by).collect()}
        assert len(found) == 500
        for key, place, number in left:
            fitting = [(t, v is not None, v or 0, v) for k, t, v in right if place is not None and t <= place and (k == key or not by)]
            assert found[number] == (max(fitting)[-1] if fitting else None)
