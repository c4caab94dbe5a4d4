"""Structured Streaming jobs that keep tables up to date from the live event log.

Events can arrive weeks late and must not be dropped, so no job uses a watermark. Unbounded state
is therefore kept in partitioned tables instead of Spark's state store. Each micro-batch appends to
these tables and reads only the hours that its rows can affect.
"""
