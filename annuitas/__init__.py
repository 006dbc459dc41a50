"""annuitas: Spark-native analytics for books of deferred variable annuity contracts.

The package loads raw policy files into a typed policy table, keeps a rejects table of
every field that fails validation, merges daily feeds into the book, and computes the
portfolio dashboard, data-quality reports, legacy-block harmonisation and actuarial
projections (account values, survival, guaranteed withdrawals, reserves, profitability).

Every job is a DataFrame plan: the heavy lifting runs in Spark's JVM operators, not in Python.
"""

__version__ = "0.1.0"
