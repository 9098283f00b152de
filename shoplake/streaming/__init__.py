"""Structured Streaming forms of the warehouse jobs.

Each job is a ``foreachBatch`` query over an arrival-ordered source.  Every
micro-batch decides which of its records are late with an exact per-record
watermark (the largest event time among earlier arrivals minus the delay),
keeps its accepted records and its small state (watermark clocks, flagged
devices, dimension snapshots) in tables under the job's folder, and writes
its outputs into folders named by batch id.  A replayed batch after a
restart rewrites the same folders with the same content, so outputs stay
exactly-once; the checkpoint of the streaming query itself holds the source
offsets.
"""
