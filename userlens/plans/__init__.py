"""Jobs: each reads the tables in a folder and composes operators into one plan.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables
(``profile_messages``, ``api_responses``, ``profile_documents``,
``erasure_requests``, ``world_countries``) and returns a DataFrame.  Jobs
that store results write under a fresh run folder inside the session's
shared checkpoint folder and return what they stored.  Reference SQL
constants beside a job state its result in plain SQL over the same tables;
the test suite runs them in DuckDB and compares.
"""
