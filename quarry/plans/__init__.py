"""End-to-end batch jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

- ``words``: word counts, top-k, vocabulary, per-file and line statistics,
  stored and external tables, approximate counts (``corpus_lines``).
- ``wiki``: revision jobs over nested pages (``wiki_pages``).
- ``dump``: raw-line and parsed jobs over XML page elements (``wiki_xml``).
- ``flows``: typed flows, windows, pairs and datagram records
  (``flow_records``, ``flow_packets``).

Each module also holds ``*_SQL`` constants stating the same results in SQL.
"""
