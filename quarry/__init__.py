"""quarry: word-frequency, wiki-dump and network-flow analytics on Spark.

Subpackages:

- ``functions``: Column -> Column expressions (tokenizers, strict parsers).
- ``sources``: readers and writers (tables, XML dumps, flow CSV, exports).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end batch jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs and their runners.
"""

__version__ = "0.1.0"
