"""Gzip (RFC 1952) of payload columns, as Arrow-batched Python UDFs.

Spark has no SQL gzip function. Each body is compressed on its own at the default level 6
with a zero modification time, so equal values give equal bodies across runs.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Codecs the mirror can apply; names are compared case-insensitively.
SUPPORTED_CODECS = ("gzip",)
DEFAULT_LEVEL = 6
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class UnsupportedCodec(ValueError):
    pass


def normalize_codec(codec: str | None) -> str | None:
    """Lower-case a codec name; ``None`` means no compression; unknown names are rejected."""
    if codec is None:
        return None
    name = codec.strip().lower()
    if name not in SUPPORTED_CODECS:
        raise UnsupportedCodec(f"unsupported codec {codec!r}; supported: {SUPPORTED_CODECS}")
    return name


def gzip_bytes(data: bytes, level: int = DEFAULT_LEVEL) -> bytes:
    c = zlib.compressobj(level, zlib.DEFLATED, _GZIP_WBITS)
    return c.compress(data) + c.flush()


def gunzip_bytes(data: bytes) -> bytes:
    """Decompress every member of a gzip stream; raise when it is not complete and valid."""
    out = []
    rest = data
    if not rest:
        raise ValueError("empty input is not a gzip stream")
    while rest:
        d = zlib.decompressobj(_GZIP_WBITS)
        out.append(d.decompress(rest))
        if not d.eof:
            raise ValueError("gzip stream cut short")
        rest = d.unused_data
    return b"".join(out)


def _compress_array(values: pa.Array) -> pa.Array:
    return pa.array(
        [None if v is None else gzip_bytes(v) for v in values.to_pylist()], type=pa.binary()
    )


def _size_array(values: pa.Array) -> pa.Array:
    return pa.array(
        [None if v is None else len(gzip_bytes(v)) for v in values.to_pylist()], type=pa.int64()
    )


def _gunzip_array(values: pa.Array) -> pa.Array:
    bodies, oks = [], []
    for v in values.to_pylist():
        if v is None:
            bodies.append(None)
            oks.append(None)
            continue
        try:
            bodies.append(gunzip_bytes(v))
            oks.append(True)
        except (ValueError, zlib.error, EOFError):
            bodies.append(None)
            oks.append(False)
    return pa.StructArray.from_arrays(
        [pa.array(bodies, type=pa.binary()), pa.array(oks, type=pa.bool_())],
        names=["value", "ok"],
    )


_gzip_udf = F.arrow_udf(_compress_array, T.BinaryType())
_gzip_size_udf = F.arrow_udf(_size_array, T.LongType())
_gunzip_udf = F.arrow_udf(
    _gunzip_array,
    T.StructType([T.StructField("value", T.BinaryType()), T.StructField("ok", T.BooleanType())]),
)


def gzip_compress(col):
    """The gzip stream of each value (null stays null)."""
    return _gzip_udf(F.col(col) if isinstance(col, str) else col)


def gzip_size(col):
    """Octet length of each value's gzip stream, without shipping the compressed bytes back."""
    return _gzip_size_udf(F.col(col) if isinstance(col, str) else col)


def gunzip(col):
    """``struct<value binary, ok boolean>``: the decompressed bytes (all members), or
    ``ok = false`` and a null value when the body is not a complete, valid gzip stream."""
    return _gunzip_udf(F.col(col) if isinstance(col, str) else col)
