"""Readers and writers: input tables, JSON responses, CSV, stored tables and published reports."""
