"""Sources: the stored log and the mirror's side tables, as batch or streaming DataFrames."""

from logferry.sources.log import (
    LogOptions,
    read_log,
    select_topics,
    validate_options,
)
from logferry.sources.tables import read_table

__all__ = ["LogOptions", "read_log", "read_table", "select_topics", "validate_options"]
