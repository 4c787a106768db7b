"""Tables maintained by Structured Streaming.

Rows can arrive weeks late and must still be counted, so no stream uses a watermark. Every write is
either idempotent or committed together with its batch ID, so a table's final state does not depend
on batch boundaries or restarts.
"""
