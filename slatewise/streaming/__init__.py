"""Structured Streaming jobs.

Each job takes a stream and an output directory for its checkpoint and tables. When restarted on the same directory, it
resumes with exactly-once semantics. ``start()`` processes the available data and stops; ``start(every="1 minute")``
keeps running on a processing-time trigger.

By default, duplicate and late rows may arrive at any time, so every id seen stays in the state store. If lateness is
known to be bounded, set ``horizon`` (the watermark delay) to bound the state as well.
"""
