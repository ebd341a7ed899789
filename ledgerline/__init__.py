"""ledgerline: commerce-warehouse and concert-program data jobs on Apache Spark.

The package is organised the way a data team runs it:

* ``sources``   - readers for the raw feeds (Parquet tables, JSON program
  documents, relational databases over JDBC).
* ``functions`` - column expressions shared by many jobs (money rounding,
  text clean-up, JSON leaf extraction, deterministic random draws).
* ``operators`` - reusable DataFrame operators (current-version selection,
  gap-free numbering, as-of lookup, graph iterations, budget allocation,
  constraint checks).
* ``plans``     - the jobs themselves: reports, warehouse loads, quality
  checks, program-document normalisation, generators and models.
* ``streaming`` - Structured Streaming versions of the feed jobs.

Every job is a plain function ``job(spark, base_dir, ...) -> DataFrame`` that
reads the raw tables below ``base_dir`` and leaves all heavy work to Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
