"""Column-level functions: predicates, text rules, classifiers and JSON text helpers."""
