"""Jobs bound to a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one ``<table>.parquet`` per input table. Jobs that write tables
create them in a fresh namespace below the session's shared checkpoint folder
and return what they read back.
"""
