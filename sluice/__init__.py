"""sluice: stream ingestion and table preparation on PySpark.

The library moves message-topic records into typed tables and files with
checkpointed recovery, and offers table-scale jobs around that core: bitmap
and Bloom membership, consistent-hash sharding, pagination, keyed change
logs, rule evaluation, column encryption, payload codecs and archive import
and export.  Everything is built from the public DataFrame, SQL and
Structured Streaming APIs; every function takes and returns DataFrames (or
starts a streaming query) so Catalyst plans the work.
"""

__version__ = "0.1.0"
