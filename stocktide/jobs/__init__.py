"""Batch jobs that read their input once and publish tables or messages."""
