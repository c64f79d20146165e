"""tripweave: trip tables, location graphs and payment models on Spark.

The library turns tables of origins and destinations (taxi trips, vehicle
legs) into summaries, a directed location graph with PageRank, degree and
component features, training sets with and without those features, and the
held-out quality of classifiers fitted on them.  Every step is a Spark
DataFrame plan or a ``pyspark.ml`` estimator, so it runs unchanged from a
laptop to a large cluster.

Layout:

* ``sources``   - declared schemas, table reads, writes and in-place updates.
* ``functions`` - column-level helpers: role binding, completeness, hashing,
  network scoring expressions.
* ``operators`` - DataFrame-to-DataFrame operators: summaries, preparation,
  graph algorithms, enrichment, evaluation, models.
* ``plans``     - the jobs users run: each takes ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
