"""wikisift: Spark jobs over wiki edit histories and link graphs.

The package ingests MediaWiki stub-history XML dumps and SQL page-link dumps
into typed tables, validates and summarises those tables, and finds the
experts on a subject: the human contributors with the most revisions on an
article and on the articles one link away from it.

Layout:
  functions/  Column expressions (title normalisation, UTF-8 cleaning,
              timestamps, the human-contributor rule).
  sources/    Dump readers and the master-table lake (scan, write, tiers).
  operators/  DataFrame -> DataFrame transformations (revisions, links,
              experts, activity, validation, graphs, sketches, learning).
  plans/      Whole jobs that read tables from a folder, plus snapshot merges.
  streaming/  Restartable Structured Streaming versions of the ingest and
              counting jobs.
"""

__version__ = "0.1.0"
