"""tidemark: lakehouse data work expressed as Spark DataFrame jobs.

Four areas, each a set of DataFrame-to-DataFrame functions with reads and writes
at the edges:

* loading files and API records into tables by append, replace, merge or upsert;
* daily price bars: current rows, rolling indicators, retention and lookups;
* a marketplace warehouse: staging models, a star schema, type-2 history and
  declared data tests;
* issue threads turned into chats and handed to models in batches.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
