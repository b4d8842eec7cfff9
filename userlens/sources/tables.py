"""Batch readers with fixed schemas.

Each reader takes the folder that holds the tables; a table ``name`` lives
at ``{folder}/{name}.parquet`` (a file or a folder of files).  Fixed schemas
mean an empty or partial collection still yields the right columns, and no
schema inference pass is made over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userlens.schemas import (COUNTRY_SCHEMA, DOCUMENT_SCHEMA, ERASURE_SCHEMA, MESSAGE_SCHEMA,
                              RESPONSE_SCHEMA)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The profile topic as landed records (Kafka source schema)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "profile_messages"))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses of the user API."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(table_path(folder, "api_responses"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored analytics collection, one document per row, as one snapshot.

    Every document is kept, repeats and documents of unreadable messages
    included; a field absent from older documents reads as NULL.
    """
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(table_path(folder, "profile_documents"))


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension (name, iso_a3, continent, pop_est)."""
    return spark.read.schema(COUNTRY_SCHEMA).parquet(table_path(folder, "world_countries"))


def read_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Country names and three-letter codes for the map; codes may repeat."""
    return read_countries(spark, folder).select("name", "iso_a3")


def read_erasure_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to delete a person's data."""
    return spark.read.schema(ERASURE_SCHEMA).parquet(table_path(folder, "erasure_requests"))
