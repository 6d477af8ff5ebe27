"""Structured Streaming jobs over message topics.

Every job takes the topic folder, a checkpoint folder (its durable read
position and state) and an output folder.  ``run`` drives a job until the
data present at start is consumed (``availableNow``); the same job runs
continuously with a processing-time trigger.  Sinks are exactly-once: either
Spark's file sink, or ``foreachBatch`` writes into a folder named by the
batch id in overwrite mode, so a replayed batch replaces its own output.
"""
