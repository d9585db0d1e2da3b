"""The live consumer: keyed event store, ongoing trips and zone window metrics.

All queries start from the same decoded stream (``decode_messages`` over the
topic) and write through idempotent sinks: every micro-batch writes only its
own ``batch_id`` partitions with dynamic partition overwrite, so a retried or
replayed batch replaces its earlier output instead of adding to it.  Each
query keeps its own checkpoint and resumes from it after a restart.
"""
