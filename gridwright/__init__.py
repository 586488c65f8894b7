"""Spark-native warehouse and analytics for monthly electricity and macro-indicator panels.

The package turns staged API records, raw API pages, wide indicator files and workbook
cells into a star-schema warehouse, then answers reports, cube queries, data-quality
profiles and grouped time-series statistics over it.  Every job is a lazy Spark
DataFrame plan; nothing is collected to the driver except bounded metadata.

Subpackages:
    functions  - Column expressions (number and period parsing, labels, p-values).
    operators  - Generic DataFrame -> DataFrame operators (cleaning, reshaping, windows,
                 statistics, cubes, profiling).
    sources    - Readers and writers (raw tables, API pages, indicator files, workbooks,
                 table contracts, period-replacing loads, JDBC).
    plans      - The warehouse jobs and the named reports and analyses built from them.
    streaming  - Structured Streaming variants of the extract and the fact load.
"""

__all__ = ["config", "functions", "operators", "sources", "plans", "streaming"]
