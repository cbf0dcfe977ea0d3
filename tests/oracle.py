"""Compare a Spark result with DuckDB reference SQL over the same tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: v if not hasattr(v, "isoformat") else pd.Timestamp(v)
                           .tz_localize(None) if getattr(v, "tzinfo", None) is None
                           else pd.Timestamp(v).tz_convert("UTC").tz_localize(None))
    return out


def assert_frames_match(spark_df, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = _normalize(spark_df.toPandas())
    exp = _normalize(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    got = got.sort_values(keys, kind="stable").reset_index(drop=True)
    exp = exp.sort_values(keys, kind="stable").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            if _isnull(a) and _isnull(b):
                continue
            assert not (_isnull(a) or _isnull(b)), f"{c} row {i}: {a!r} vs {b!r} ({got.iloc[i].to_dict()})"
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), \
                    f"{c} row {i}: {a!r} vs {b!r} ({got.iloc[i].to_dict()})"
            else:
                assert _same(a, b), f"{c} row {i}: {a!r} vs {b!r}"


def _isnull(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _same(a, b) -> bool:
    if hasattr(a, "tolist"):
        a = a.tolist()
    if hasattr(b, "tolist"):
        b = b.tolist()
    if hasattr(a, "date") and hasattr(b, "year") and not hasattr(b, "hour"):
        a = a.date() if hasattr(a, "hour") else a
    if hasattr(b, "date") and hasattr(a, "year") and not hasattr(a, "hour"):
        b = b.date() if hasattr(b, "hour") else b
    return a == b


def check(spark_df, sql: str, data_dir: str, keys: list[str], **tol) -> None:
    assert_frames_match(spark_df, duckdb_result(sql, data_dir), keys, **tol)
