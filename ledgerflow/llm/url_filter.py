"""Judge URLs by a list of hosts and paths: a Bloom filter first, then an exact join.

Every URL has a few keys: the ends of its host, each with the start of its path, in
the lengths that occur in the list. A blocked Bloom filter of the listed entries, in which all bits
of an entry lie in one 64-bit word, drops nearly all keys that are not listed. What
passes is joined with the list itself, so no false positive is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits that each entry sets in its word of the filter.
_BITS = 4
#: The filter has at most so many 64-bit words (32 MB); a longer list only passes more keys to the join.
MAX_WORDS = 1 << 22


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path that follows the host, without query and fragment; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _shapes(rules: DataFrame) -> DataFrame:
    """One row with the shapes of all rules: how many labels their hosts have, and how long their paths are."""
    host = F.substring_index("rule", "/", 1)
    shape = F.struct(F.size(F.split(host, r"\.")).alias("labels"), (F.length("rule") - F.length(host)).alias("length"))
    return rules.agg(F.collect_set(shape).alias("shapes"))


def _keys(host: Column, path: Column, shapes: Column) -> Column:
    """What a rule of each shape must read to fit the URL."""
    fits = F.filter(shapes, lambda s: (s["labels"] <= F.size(F.split(host, r"\."))) & (s["length"] <= F.length(path)))
    return F.transform(fits, lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.left(path, s["length"])))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: Column) -> Column:
    own = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(_BITS):
        place = F.shiftrightunsigned(own, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def _bloom_filter(rules: DataFrame, words: int) -> DataFrame:
    """One row with the filter's words in order."""
    filled = rules.groupBy(_word(F.col("rule"), words).alias("id")).agg(F.bit_or(_bits(F.col("rule"))).alias("bits"))
    every = rules.sparkSession.range(words).join(filled, "id", "left")
    rows = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(F.transform(rows, lambda r: r["bits"]).alias("bloom"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits best and its ``verdict``.

    ``rules`` has the columns ``rule`` (a host and a path, such as
    ``example.com/en/``) and ``verdict``. A rule holds for its host and all hosts
    below it, wherever the URL's path starts with the rule's. The longest rule that
    fits wins. URLs that no rule fits get ``otherwise`` and a null ``rule``.

    URLs that are null or lack ``://`` have an empty host and path, and no rule.
    Repeated pages are kept; other columns are not read. Of rules listed twice the
    smallest verdict holds; rules that are null or have no verdict are left out.
    """
    listed = rules.where("rule is not null and verdict is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    words = 64
    entries = listed.count()
    while words < MAX_WORDS and 4 * words < entries:
        words *= 2
    parsed = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.monotonically_increasing_id().alias("row"),
    )
    # The filter is one row of at most MAX_WORDS numbers, and the shapes are no more than labels and lengths vary.
    probed = parsed.crossJoin(F.broadcast(_bloom_filter(listed, words).crossJoin(_shapes(listed)))).select(
        "row", "page_id", "host", "path",
        F.filter(
            _keys(F.col("host"), F.col("path"), F.col("shapes")),
            lambda k: F.element_at("bloom", (_word(k, words) + 1).cast("int")).bitwiseAND(_bits(k)) == _bits(k),
        ).alias("possible"),
    )
    exact = probed.withColumn("rule", F.explode_outer("possible")).join(listed, "rule", "left")
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "verdict")))
    return exact.groupBy("row", "page_id", "host", "path").agg(best.alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
