"""Streaming jobs that incrementally update tables as measurements and restatements arrive.

Late data is never dropped. Results do not depend on arrival order, batch boundaries or restarts:
every write is tied to its batch ID, so replaying a batch is idempotent.
"""
