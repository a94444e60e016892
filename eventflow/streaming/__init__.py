"""Structured Streaming jobs.

Stateless jobs use file sinks with a checkpoint (exactly-once).  Jobs whose state is a table
(pending clicks, latest readings) use ``foreachBatch``: every micro-batch
reads the state version of the previous batch, writes its outputs and the next state version
under its own batch id, once: when Spark replays the batch after a failure, committed outputs
are kept and only a partial attempt is written again.  The
state is a written table in the shared work folder, so every batch starts from files and
lineage never grows.
"""
