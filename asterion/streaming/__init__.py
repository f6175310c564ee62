"""Structured Streaming pipelines that keep the ledger, the project rows and the
four derived tables current.

Every pipeline is a checkpointed ``writeStream.foreachBatch``. A micro-batch
writes each table's rows into a new ``batch_id=<N>/attempt=<version>`` folder
and readers take the newest attempt of each batch, so a replayed batch (same id
after a failure) supersedes its own earlier rows and never duplicates or erases
others; nothing is deleted. Derived tables are stored as mergeable
partial states per batch; readers finish them. No watermark is set: late and
backdated rows count in their own period however late they arrive, because no
state is kept in the stream itself.
"""
