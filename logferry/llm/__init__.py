"""Text operators for preparing training data: counting, filtering, deduplication, scoring.

Each module holds one operator as ``DataFrame -> DataFrame`` functions plus the job that
applies it to the tables of a data folder. The operators read the columns they name and
ignore all others, so extra columns never clash with theirs.
"""
