"""Structured Streaming versions of the daily metrics and the call load.

Each job reads a relation as a stream of Parquet files and commits what every
micro-batch adds through ``foreachBatch`` to a :class:`VersionedTable`; readers
add the batches up.  The checkpoint makes restarts resume where they stopped,
and a replayed micro-batch that is committed already is skipped, so nothing is
lost or counted twice.
"""
