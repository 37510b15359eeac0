"""Readers and writers for input tables, topics, JSON directories and mutable tables."""
