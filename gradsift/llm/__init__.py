"""Preparation of training text: sharding, quality rules, line and document dedup,
decontamination, secret scans, scoring, archives and packing. Nothing else in the library
imports this package."""
