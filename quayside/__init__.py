"""quayside: data from arrival to analysis on Spark.

The library covers one workflow end to end:

* ingest  -- read a message topic as a stream, filter it by keyword, publish JSON lines;
* archive -- pack ordered records into size-capped (optionally compressed) files;
* load    -- keyed inserts and upserts on Parquet catalog tables, relational imports;
* maintain -- roll a landing table into history and keep a recent slice;
* query   -- scans, filters, ordered aggregates, exact and approximate medians,
  row-count checks.

Every transformation takes and returns a DataFrame so that it composes with
``DataFrame.transform``; writers take a path or a table name.  Nothing is
collected on the Spark driver except counts and other bounded metadata.
"""

__version__ = "0.1.0"
