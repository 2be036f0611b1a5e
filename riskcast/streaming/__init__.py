"""Structured Streaming jobs over the forecast archive as it lands.

Each job reads arriving archive rows as a stream and folds every micro-batch
into a table with ``foreachBatch``. The fold is a merge whose result does not
depend on batch boundaries or order (a maximum, a minimum, or per-batch
partitions), and each micro-batch replaces whole partitions of its target, so
a batch re-run after a failure changes nothing: with the stream's checkpoint
this gives exactly-once results across stops and restarts.
"""
