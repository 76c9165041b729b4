"""Structured Streaming jobs that incrementally update tables as payloads and cells arrive.

No job uses a watermark, so late data is never dropped and the results do not depend on arrival
order, batch sizes or restarts.
"""
