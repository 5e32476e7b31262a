"""Structured Streaming jobs: delivered files and topic records as streams.

Every query keeps a checkpoint, so a stop and restart neither repeats nor
loses input.  Sinks are either Spark's file sink (exactly once) or a
``foreachBatch`` that writes each batch under its batch id with overwrite, so
a retried batch replaces its own output instead of adding to it.
"""
