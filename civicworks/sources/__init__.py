"""Readers of the landed tables, files and archives, and the sinks that write results."""
