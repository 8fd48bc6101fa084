"""Readers and writers at the edges: serving tables, the archive and the topic."""
