"""userlens: batch and streaming analytics on user-profile data, built on Spark.

The library ingests JSON user profiles from a message topic (or landed API
responses), parses them against a fixed schema, pseudonymises contact
fields, stores a keyed secure table and a minimised analytics collection,
and computes demographic reports (users by nationality and gender, email
domains, countries, ages).  Every operator is a DataFrame -> DataFrame
function, so one definition serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
