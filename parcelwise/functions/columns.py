"""Reusable column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash32(text: Column) -> Column:
    """First 8 hex digits of the MD5 of a text's UTF-8 bytes, as an unsigned integer.

    Portable: any engine with MD5 gives the same number for the same text.
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fold_of(id_col, k: int = 5, seed: int = 42) -> Column:
    """Seeded fold of a row key: hash32('<seed>:<id>') mod k.

    The same id gets the same fold in every run and engine, whatever the
    partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string"))
    return (hash32(text) % F.lit(k)).cast("int")


def md5_bucket(value, n: int) -> Column:
    """Bucket 0..n-1 of a text by hash32 of its UTF-8 bytes; null gives -1."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(-1)).otherwise((hash32(v.cast("string")) % F.lit(n)).cast("int"))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; null in, null out."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    # least() skips nulls, which would turn a missing point into the far side of the globe
    return F.when(a.isNotNull(), F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def unit_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    la, lo = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance."""
    return 2.0 * math.sin(min(km / (2.0 * radius_km), math.pi / 2))


def safe_div(num, den) -> Column:
    """num / den, null when den is null or 0 (never raises under ANSI mode)."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def post_full(post1="post1", post2="post2") -> Column:
    """Postal key: both parts as unpadded decimal text, a null part as empty."""
    return F.concat(F.coalesce(_col(post1).cast("string"), F.lit("")),
                    F.coalesce(_col(post2).cast("string"), F.lit("")))


def ape(actual="actual", predicted="predicted") -> Column:
    """Absolute percentage error in percent; null when the actual is 0 or null."""
    a, p = _col(actual), _col(predicted)
    return F.when(a != 0, F.lit(100.0) * F.abs(a - p) / F.abs(a))


def band_of(value, edges: list[float], labels: list, closed: str = "left") -> Column:
    """Label of the band that holds a value.

    ``edges`` has one more entry than ``labels``. With ``closed='left'`` band i
    is [edges[i], edges[i+1]); with ``closed='right'`` it is (edges[i], edges[i+1]].
    Values outside every band, and nulls, give null.
    """
    v = _col(value)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v >= lo) & (v < hi) if closed == "left" else (v > lo) & (v <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def price_band(actual="actual") -> Column:
    """'low' below 10M yen, 'mid' below 30M yen, otherwise 'high'; null stays null."""
    a = _col(actual)
    return (F.when(a < 10_000_000, F.lit("low"))
            .when(a < 30_000_000, F.lit("mid"))
            .when(a.isNotNull(), F.lit("high")))


def round_half_up_index(n: Column, p: float) -> Column:
    """0-based index round((n - 1) * p) with halves rounded up."""
    return F.floor((n - 1) * F.lit(p) + F.lit(0.5)).cast("long")
