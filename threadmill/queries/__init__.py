"""Named queries over an archive of Parquet tables (see ``threadmill.sources.archive``).

Every public function takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job
write its output to a new scratch folder; call the job directly to keep its files.

Each query with an exact result has a matching ``<NAME>_SQL`` constant: equivalent DuckDB SQL over
views named after the tables. The tests use it as the reference implementation for the Spark code,
so it is written for clarity rather than scalability.
"""
