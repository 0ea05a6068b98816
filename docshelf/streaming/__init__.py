"""Structured Streaming jobs: the batch operators applied micro-batch by micro-batch.

Every stream keeps a checkpoint, so a restart resumes after the last
committed micro-batch, and every sink is written from ``foreachBatch`` in a
way that makes a replayed micro-batch harmless: a micro-batch writes its own
folder ``batch=<id>`` once (a replay finds it committed and skips it), and
readers resolve the union of committed folders by key.  Offsets are
committed only after ``foreachBatch`` returns, so a row is acknowledged only
after its write (at-least-once delivery, made effectively exactly-once by the
keyed sinks).
"""
