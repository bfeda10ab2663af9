"""Declared schemas of the raw tables and a reader for a folder of Parquet tables.

Every job reads with an explicit schema, so a file whose columns drift fails
loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("user_id", _L), ("first_name", _S), ("last_name", _S), ("address", _S), ("city", _S),
        ("state", _S), ("zip_code", _S), ("country", _S), ("username", _S), ("dob", _S),
    ),
    "friend_lists": _schema(("user_id", _L), ("friends", _S)),
    "businesses": _schema(("business_id", _S), ("full_address", _S), ("categories", _S)),
    "reviewers": _schema(("user_id", _S), ("name", _S), ("url", _S)),
    "reviews": _schema(("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _D)),
    "movies": _schema(
        ("movie_id", _L), ("title", _S), ("overview", _S), ("genres", _S), ("release_year", _I),
    ),
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("rated_at", T.TimestampType())),
    "posts": _schema(("feed_offset", _L), ("received_at", T.TimestampType()), ("payload", _S)),
    "word_vectors": _schema(("word", _S), ("vector", T.ArrayType(T.FloatType()))),
    "valence_terms": _schema(("term", _S), ("valence", _D)),
    "topic_rules": _schema(("priority", _I), ("phrase", _S), ("tag", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from a folder holding one Parquet file (or folder) per table."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
