"""brewline: bronze / silver / gold processing of JSON directory listings on Spark.

Subpackages: ``functions`` (column functions), ``sources`` (readers, writers,
layouts, the paged API source, the topic sink), ``operators`` (DataFrame
operators and reports), ``plans`` (end-to-end jobs, the scheduler command
line and the named queries) and ``streaming`` (Structured Streaming jobs).
"""
