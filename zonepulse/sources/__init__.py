"""Readers and writers for input tables, building files, topics, incremental tables and reports."""
