"""civicworks: Spark DataFrame jobs over public-works contract records.

Loads landed contract documents, listing pages, a key-value store, fetch logs,
text ledgers and a place gazetteer; profiles contracts by type, place and year;
parses and matches place names; diffs listing rows against detail records; and
tracks incremental loads in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
