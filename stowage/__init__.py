"""stowage: migrate messy flat-file exports into a clean relational schema on Spark.

The package is organised by role:

* ``functions``  - column expressions (strict casts, text cleaning, dates, sizes, money)
* ``operators``  - table-level operators (dense keys, keep-first distinct, audits,
  profiles, publishing)
* ``sources``    - readers for landed export tables and raw CSV lines
* ``plans``      - the self-storage migration: table specs, builders and jobs
* ``streaming``  - Structured Streaming ingest of the rent roll
"""

__version__ = "0.1.0"
