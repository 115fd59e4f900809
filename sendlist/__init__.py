"""sendlist: select, deduplicate and export e-mail audiences with Spark.

A request names one criterion (an age threshold, a set of states or an
uploaded ZIP list), a comparison and one or more channels (person sources).
For each channel the library selects the matching people as a DataFrame,
writes a row-level COMPLETE extract and a deduplicated FINAL list, and records
counts and statuses in an append-only ledger. Reports over the request ledger
(dashboard totals, breakdowns, status views) are DataFrame queries as well.

Packages:

* ``sources``   - explicit-schema readers and writers: source tables, the ZIP
  list, delivery files, list files, manifests and the ledger store.
* ``functions`` - Column expressions: date cutoffs, birthday parsing, e-mail
  normalisation, channel resolution, names, sizes and percentages.
* ``operators`` - DataFrame -> DataFrame building blocks: criterion filters,
  ZIP semi/anti joins, latest-matching-transaction selection, list dedup.
* ``plans``     - channel audiences and whole request runs built from them,
  plus the ledger transformations and dashboard statistics.
* ``streaming`` - the incremental latest-matching-transaction table.
* ``jobs``      - named jobs taking ``(spark, data_dir)``, one per report,
  extract or request run that users schedule; ``jobs.locations`` says where
  runs deliver and keep their ledger.

``python -m sendlist`` lists and runs the named jobs.
"""

__version__ = "0.1.0"
