"""Typed reads of the source tables and sinks for job outputs."""
