"""Structured Streaming forms of the jobs.

Every streaming job reads its table as a file stream, keeps its restart point
in a checkpoint folder, and writes each micro-batch through ``foreachBatch``
into replay-safe result logs (``eventide.sinks.batch_log``).  Inside a batch the
rows form an ordinary DataFrame, so the batch operators apply unchanged; the
logs carry what later batches need.  Nothing is dropped as late: a late row
updates the results it belongs to, and once the input is drained the results
equal the batch jobs'.
"""
