"""givingscope: donor-giving analytics on Apache Spark.

Raw donor profile and gift exports go in; out come canonical donor identities, duplicate
review lists, per-donor giving metrics, giving cadence, RFM scores and named segments,
report tables, distribution statistics and data-quality checks.

Every job is a DataFrame-to-DataFrame function built from Spark's own operators, so
Catalyst plans it and the cluster runs it; nothing is pulled to the driver.

Layout:

* ``sources``   - reading landed exports and stage listings, writing tables and exports.
* ``functions`` - column expressions (date parsing, day arithmetic, scoring rules).
* ``operators`` - the reusable jobs: identity resolution, metrics, cadence, RFM,
  statistics, reports, profiling, data quality, graph walks, models.
* ``plans``     - named jobs over a folder of input tables, and the full refresh chain.
* ``streaming`` - Structured Streaming jobs over arriving exports and listings.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
