"""Set-based monthly billing of metered cloud usage on Apache Spark.

The package rates usage records against regional price books, applies
per-account discounts and produces bills, statements, detail exports and
provider-wide totals for every subscription at once.

Layout:

* ``sources``   -- readers and writers of the billing tables and outputs
* ``functions`` -- Column-level helpers: key folding, periods, formatting
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming`` -- Structured Streaming variants of ingest and rating
"""

from meterbill.policy import BillingPolicy, DEFAULT_POLICY

__all__ = ["BillingPolicy", "DEFAULT_POLICY"]
