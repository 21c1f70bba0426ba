"""Plain-Python recomputation of query results from the Parquet files, for comparison."""

from __future__ import annotations

import gzip
import json
import zlib

import pyarrow.parquet as pq

GZIP_WBITS = 31


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def distinct_log(data_dir: str) -> dict[tuple, dict]:
    out = {}
    for r in rows(data_dir, "log_records"):
        out.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return out


def settings(data_dir: str) -> dict[str, dict]:
    out = {}
    for r in rows(data_dir, "topic_configs"):
        cur = out.get(r["topic"])
        if cur is None or r["updated_at"] > cur["updated_at"]:
            out[r["topic"]] = r
    return out


def codec(s: dict) -> str | None:
    return None if s["compression"] is None else s["compression"].lower()


def limit(s: dict | None) -> int:
    return 262144 if s is None or s["max_event_bytes"] is None else s["max_event_bytes"]


def gz(data: bytes) -> bytes:
    c = zlib.compressobj(6, zlib.DEFLATED, GZIP_WBITS)
    return c.compress(data) + c.flush()


def gunzip(data: bytes) -> bytes | None:
    try:
        return gzip.decompress(data)
    except Exception:
        return None


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def header_props(headers) -> dict:
    props = {}
    for h in headers or []:
        if h["value"] is not None and h["key"] is not None:
            props.pop(h["key"], None)
            props[h["key"]] = text(h["value"])
    return props


def strict_json(b: bytes) -> bool:
    try:
        t = b.decode("utf-8")
    except UnicodeDecodeError:
        return False
    if t.startswith("\ufeff") or not t.strip(" \t\r\n"):
        return False
    try:
        json.loads(t, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except Exception:
        return False


def next_fit(sizes, lim):
    out, used, b = [], None, -1
    for s in sizes:
        if used is None or used + s > lim:
            b, used = b + 1, s
        else:
            used += s
        out.append(b)
    return out
