"""Idempotent batch jobs that modify the warehouse. Rerunning an interrupted job does not duplicate rows."""
