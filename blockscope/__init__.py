"""blockscope: performance and ledger analytics for permissioned blockchain networks on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Catalyst plans,
prunes and pushes down the whole job.  Jobs in :mod:`blockscope.plans` load named Parquet tables from a folder
and return a result DataFrame; :mod:`blockscope.streaming` keeps the live figures current with Structured
Streaming.
"""

__version__ = "0.1.0"
