"""Address, amount and time expressions over ledger columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETHER = 10**18
WEI_PER_GWEI = 10**9
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Exact wei arithmetic: a product of two 64-bit values fits DECIMAL(38,0).
WEI = "decimal(38,0)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def addr(c: str | Column) -> Column:
    """Addresses and hashes compare case-insensitively; the lower-case form is canonical."""
    return F.lower(col(c))


def wei_product(a: str | Column, b: str | Column) -> Column:
    """Exact ``a * b`` in wei; NULL when either side is NULL."""
    return (col(a).cast("decimal(19,0)") * col(b).cast("decimal(19,0)")).cast(WEI)


def fee_wei(gas_used: str | Column = "receipt_gas_used", gas_price: str | Column = "gas_price") -> Column:
    """Transaction fee in wei: gas used times gas price, exact."""
    return wei_product(gas_used, gas_price)


def wei_sum(c: str | Column) -> Column:
    return F.sum(col(c).cast(WEI)).cast(WEI)


def wei_sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(wei_sum(c), F.lit(0).cast(WEI))


def ether_avg(total_wei: str | Column, count: str | Column, places: int = 9) -> Column:
    """``total_wei / count / 1e18`` rounded to ``places``; NULL when ``count`` is 0."""
    return F.when(col(count) > 0, F.round(col(total_wei).cast("double") / col(count) / float(WEI_PER_ETHER), places))


def wei_to_ether(c: str | Column) -> Column:
    return col(c).cast("double") / float(WEI_PER_ETHER)


def utc_day(c: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session runs in UTC)."""
    return F.to_date(col(c))


def period(c: str | Column, grain: str = "day") -> Column:
    """Start of the UTC day or hour holding a timestamp."""
    if grain not in ("day", "hour"):
        raise ValueError("grain must be 'day' or 'hour'")
    return F.date_trunc(grain, col(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.unix_seconds(col(end)) - F.unix_seconds(col(start))


def int32_or_null(c: str | Column) -> Column:
    """The narrow profile: a value outside the 32-bit range is lost (NULL)."""
    return F.when(col(c).between(INT32_MIN, INT32_MAX), col(c))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))
