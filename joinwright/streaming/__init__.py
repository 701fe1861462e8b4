"""Structured Streaming jobs over the score revision feed and the title lists.

Every job reads a folder as a file stream, keeps its state in a checkpoint
location, and writes each micro-batch with ``foreachBatch`` into a stage
named by the batch id (see :mod:`joinwright.plans.stages`).  A batch that is
replayed after a stop finds its stage already committed and writes nothing
again, so output is exactly once; readers combine the committed batches.
"""
