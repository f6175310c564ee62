"""Repository-star analytics on Spark.

The package turns star webhooks, posted ledger batches and backfill pages into one
signed star ledger, enriches each stargazer with the repositories they own, and
answers three questions over the result: how stars grow by day, week or month,
which languages the audience uses, and which developers stand out.

Layout:

* ``sources``    -- readers, validators and table writers (JSON payloads, pages, listings).
* ``functions``  -- reusable column expressions (strict time parsing, JSON shape checks).
* ``operators``  -- pure DataFrame -> DataFrame transformations shared by batch and streams.
* ``plans``      -- end-to-end jobs that read stored tables, run operators and write results.
* ``streaming``  -- Structured Streaming pipelines with replay-safe ``foreachBatch`` sinks.
"""

__version__ = "0.1.0"
