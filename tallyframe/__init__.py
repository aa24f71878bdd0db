"""tallyframe: relational and ledger analytics as Spark DataFrame jobs.

Layers:

* ``sources``   -- explicit table schemas, loaders, versioned table publishing,
  raw-file ingestion and clustered layouts.
* ``functions`` -- column helpers where Spark's defaults differ from SQL
  ledger semantics (rounding, NULL-tolerant concatenation, completed years,
  JSON images).
* ``operators`` -- reusable distributed building blocks: as-of rate lookup,
  global ordering and ranking without single-task windows, graph closure and
  connected components, set-based table changes and bulk constraint checks.
* ``plans``     -- the jobs themselves, one module per domain (staffing,
  banking reports, FX, integrity, audit, transfers, payroll, access control,
  analytics).
* ``streaming`` -- Structured Streaming versions of ingestion and hourly
  monitoring.
"""

__version__ = "0.1.0"
