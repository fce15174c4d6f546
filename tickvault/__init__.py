"""tickvault: daily market-bar pipeline on Spark.

Raw API responses are decoded into bars, merged insert-only into a raw
("Bronze") table, cleaned and deduplicated into "Silver", enriched with
technical indicators ("Gold"), turned into rule-based trade signals and
published behind data-quality audits.  Serving queries answer the dashboard's
questions for every symbol at once.

Every operator is a lazy ``DataFrame -> DataFrame`` function; only the job
functions in :mod:`tickvault.plans.jobs` and the table store trigger actions.
"""

__version__ = "0.1.0"
