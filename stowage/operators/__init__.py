"""Table-level operators: dense keys, keep-first distinct, lookups, audits, profiles, publishing."""
