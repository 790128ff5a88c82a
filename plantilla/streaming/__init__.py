"""Structured Streaming versions of the loads.

Extracts land in a folder per table with one sub-folder per extract, in
extract order.  Each job reads a landing folder with ``readStream`` and a
checkpoint, and processes micro-batches with ``foreachBatch``.  The state a
job keeps (first-seen ids, a keyed mirror, the warehouse) lives in a
``TableStore``; every micro-batch is recorded there by batch id, so a batch
replayed after a restart is skipped and nothing is counted twice.
"""
