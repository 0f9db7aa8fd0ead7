"""farebox: taxi-trip cleaning, profiling, reporting and trip-duration prediction on Spark.

The package is a set of DataFrame -> DataFrame functions and Column builders:

* ``farebox.sources``   reading and writing trip tables, schema layouts, bronze ingestion,
  JDBC export and the prediction history log;
* ``farebox.functions`` Column expressions (trip duration, calendar parts, cleaning rules,
  request field parsing);
* ``farebox.operators`` cleaning recipes, profiling, reports, quantiles, correlation,
  sampling, model training and request validation/scoring;
* ``farebox.plans``     end-to-end batch jobs and the catalog of named queries;
* ``farebox.streaming`` Structured Streaming versions of cleaning, reports and scoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
