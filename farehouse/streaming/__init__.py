"""Structured Streaming jobs.

Each returns a ``DataStreamWriter`` for the caller to configure with a trigger and start. None drops
late data, and each can be stopped at any time and resumed from its checkpoint with exactly-once
semantics. Most keep only aggregates as state, sized by the number of airlines, routes and time
periods. Those in ``records`` keep per-record state in RocksDB.
"""
