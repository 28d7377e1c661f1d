"""Object keys: bucket stripping, dataset prefixes, lineage paths and key segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'fcmonth=N' as a whole '/'-separated segment, N one or more digits.
FCMONTH_SEGMENT = r"(?:^|/)fcmonth=(\d+)(?:/|$)"
# The first '/param=<value>' segment, up to the '/' that ends it.
PARAM_SEGMENT = r"^(.*?/param=[^/]*)(/.*)$"
GRIB_EXTENSION = r"(?i)\.grib2?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_key(path: Column | str) -> Column:
    """Key of an object URI: the text after 'scheme://bucket/'; bare keys pass through."""
    p = _col(path)
    return F.when(p.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.regexp_extract(p, r"^[^:]+://[^/]*/(.*)$", 1)).otherwise(p)


def under_prefix(key: Column | str, prefix: str) -> Column:
    return F.startswith(_col(key), F.lit(prefix.rstrip("/") + "/"))


def has_grib_extension(key: Column | str) -> Column:
    return _col(key).rlike(GRIB_EXTENSION)


def region_path(uri: Column | str, region: Column | str) -> Column:
    """URI with '/region=R' after its first '/param=…' segment; null when there is none."""
    u = _col(uri)
    r = F.lit(region) if isinstance(region, str) else region
    head = F.regexp_extract(u, PARAM_SEGMENT, 1)
    tail = F.regexp_extract(u, PARAM_SEGMENT, 2)
    return F.when(u.rlike(PARAM_SEGMENT), F.concat(head, F.lit("/region="), r, tail))


def fcmonth_of(path: Column | str) -> Column:
    """Lead month from the first whole 'fcmonth=N' segment, else null."""
    p = _col(path)
    digits = F.regexp_extract(p, FCMONTH_SEGMENT, 1)
    return F.when(p.rlike(FCMONTH_SEGMENT), digits.try_cast("int"))


def schema_key(key: Column | str) -> Column:
    """The key cut before its first '/'-separated segment that contains 'date'."""
    k = _col(key)
    return F.regexp_extract(k, r"^(.*?)(?:/[^/]*date[^/]*(?:/.*)?)$", 1)
