"""Readers for the raw tables and their cleaning into typed inputs."""

from segmentflow.sources import exports, facts, listening, schemas, tables

__all__ = ["exports", "facts", "listening", "schemas", "tables"]
