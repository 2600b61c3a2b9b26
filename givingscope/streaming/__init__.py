"""Structured Streaming jobs over arriving exports and stage listings.

Each job reads its input with ``readStream``, keeps its state in a checkpoint folder
(so a restart resumes where it stopped, without losing or repeating input) and writes
through ``foreachBatch`` into tables, replacing exactly the output of the batch being
(re)run so a replayed batch never duplicates rows.
"""
