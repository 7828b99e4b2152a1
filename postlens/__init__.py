"""postlens: Spark-native analytics for short text posts, in batch and in Structured Streaming.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame`` functions
(``postlens.functions``, ``postlens.operators``), connectors for topics, search indexes,
files and generated tables (``postlens.sources``, ``postlens.sinks``), ready-made jobs that
read a folder of Parquet tables (``postlens.plans``) and streaming jobs with checkpointed
state (``postlens.streaming``).  The same transforms serve batch and streaming DataFrames.
"""

__version__ = "0.1.0"
