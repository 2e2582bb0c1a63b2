"""Readers and writers: play tables, the play topic, archives and stored feature tables."""
