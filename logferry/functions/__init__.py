"""Column functions: typed decoding of keys and values, gzip, UTF-8 and JSON checks.

Everything that Spark can express runs as built-in expressions; gzip and strict JSON
validation, which Spark has no built-in for, are Arrow-batched Python UDFs.
"""
from logferry.functions.gzip import gunzip, gzip_compress, gzip_size
from logferry.functions.json import is_json_text

__all__ = [
    "gunzip",
    "gzip_compress",
    "gzip_size",
    "is_json_text",
]
