"""Structured Streaming jobs over the catalog and pixel feeds.

Feeds land as Parquet files in a folder; a stream reads new files in
arrival order.  Each micro-batch is handled in ``foreachBatch``:

1. its rows are written to an arrival log under ``batch_id=N`` with
   overwrite, so a batch that is run again after a failure replaces its own
   log entry instead of adding a second copy;
2. the keys the batch touched (dates, or AOI and date) are rebuilt from the
   whole log with batch DataFrame code and written with dynamic partition
   overwrite.

The results therefore depend only on the set of rows that have arrived:
processing an entry twice, stopping and restarting from the checkpoint, or
receiving entries out of order all lead to the same end state.
"""
