"""Site-code helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_site(code: Column) -> Column:
    """Strip all surrounding white space (tabs and newlines too) and upper-case."""
    return F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))


def relabel_sites(code: Column, labels: dict) -> Column:
    """Map site codes to their output labels (e.g. SP to HA); others pass unchanged."""
    out = code
    for src, dst in labels.items():
        out = F.when(code == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def unlabel_sites(code: Column, labels: dict) -> Column:
    """Inverse of :func:`relabel_sites`."""
    return relabel_sites(code, {v: k for k, v in labels.items()})
