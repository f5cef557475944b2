"""DataFrame operators: profiles, gazetteer matching, enrichment, diffs and load tracking."""
