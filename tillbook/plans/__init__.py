"""Batch jobs that load, merge and enrich sales."""
