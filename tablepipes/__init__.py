"""tablepipes: table pipelines as plain PySpark DataFrame jobs.

The library ingests landed files and database extracts, conforms drifting
schemas, derives change logs from snapshots, enriches and masks records,
parses activity logs into sessions, and exports the results.  Every job is a
function from DataFrames (or a table folder) to a DataFrame, planned by
Catalyst; incremental jobs run as Structured Streaming queries.
"""

__version__ = "0.1.0"
