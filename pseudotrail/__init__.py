"""pseudotrail: find how features change along a progression shared by many subjects.

Single-cell gene expression is the first use. Every job works on long, sparse Spark DataFrames:
cells and their non-zero counts are never densified, collected or handed to one task.

Layout:

* ``sources``   - declared-schema readers and writers (cohort tables, manifest, gene lists, wide CSV,
  partitioned ingest and merge).
* ``functions`` - column expressions shared by operators (gene-name rules, spline basis, statistics).
* ``operators`` - DataFrame -> DataFrame building blocks (cohort, variable genes, contrasts,
  differential expression, alignment, smoothing, programs, enrichment).
* ``plans``     - the four pipeline stages, the whole run, and one job function per published table.
* ``streaming`` - Structured Streaming jobs over arriving cells and counts.
"""

__version__ = "0.1.0"
