"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.8e}") for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-6, con=None) -> None:
    """The Spark rows equal the DuckDB rows as multisets (floats within tolerance)."""
    con = con or duck(data_dir)
    cols, got = rows_of(df)
    quoted = ", ".join(f'"{c}"' for c in cols)
    want = [tuple(_norm(v) for v in r) for r in con.execute(f"SELECT {quoted} FROM ({sql}) q").fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not all(_close(a, b, rel, abs_) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. spark={bad[0][0]} duckdb={bad[0][1]} (columns {cols})"


def assert_frames_match(got_df, want_df, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Two DataFrames hold the same rows as multisets (floats within tolerance)."""
    _, got = rows_of(got_df)
    _, want = rows_of(want_df.select(*got_df.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not all(_close(a, b, rel, abs_) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}"
