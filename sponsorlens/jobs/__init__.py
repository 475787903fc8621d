"""Idempotent batch jobs that read stored inputs and write their outputs."""
