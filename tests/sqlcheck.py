"""Run a statement in DuckDB over Parquet tables and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def normalise(value, digits: int = 12):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return normalise(value.asDict(recursive=False))
    if isinstance(value, dict):
        return tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def duck(tables: dict[str, str], sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def same_rows(spark_rows, duck_rows) -> bool:
    ok, msg = rows_match(spark_rows, duck_rows)
    assert ok, msg
    return ok


def _split(row) -> tuple[tuple, tuple]:
    """Non-float values (normalised) and float values of a row."""
    keys, floats = [], []
    for v in row:
        if isinstance(v, float):
            floats.append(v)
        else:
            keys.append(normalise(v))
    return tuple(keys), tuple(floats)


def _close(a: float | None, b: float | None, rel: float = 1e-9, abs_: float = 1e-12) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def rows_match(spark_rows, duck_rows) -> tuple[bool, str]:
    """Equal as multisets: non-float values exactly, floats within 1e-9 relative."""
    def order(kv):
        return repr(kv[0]), tuple(round(f, 6) if f is not None else -1e300 for f in kv[1])

    a = sorted((_split(tuple(r)) for r in spark_rows), key=order)
    b = sorted((_split(tuple(r)) for r in duck_rows), key=order)
    if len(a) != len(b):
        return False, f"spark {len(a)} rows, duckdb {len(b)} rows"
    for x, y in zip(a, b):
        if x[0] != y[0] or len(x[1]) != len(y[1]) or not all(
                _close(p, q) for p, q in zip(x[1], y[1])):
            return False, f"first difference: spark {x} duckdb {y}"
    return True, f"{len(a)} rows equal"
