"""spanlake: operational analytics on Spark DataFrames.

Eligibility and change detection over effective-dated membership histories,
step runtimes from timestamp logs, latest-period file loads with staged
publishing, directory membership flattening, and audits of database catalogs
and SQL source corpora.  Every job is a plain function from DataFrames (or a
table folder) to a DataFrame, built from native Spark expressions.
"""

__version__ = "0.1.0"
