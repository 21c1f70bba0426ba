"""Jobs: each reads the tables of a data set folder and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds ``log_records``,
``hub_events``, ``group_commits`` and ``topic_configs`` as Parquet. Jobs that must write
side tables (quarantine, reject, sink, offsets) write them under the shared checkpoint
folder of the session, in a fresh folder per run (see :mod:`logferry.workspace`).
"""
