"""The friendship graph's text files: adjacency lines and profile records.

Adjacency lines are ``user<TAB>id,id,...``; a line with no tab is a user with
an empty list. Profile records are positional, comma-separated fields with no
quoting, in the column order of the ``members`` table: id, first name, last
name, address, city, state, zip code, country, user name, birth date.

Both readers return the rows that fit the layout together with the raw lines
that do not, so a bad line is reported instead of being dropped silently or
typed as something it is not. The files are read as plain text, so Spark
splits them across tasks like any other text input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS
from tessera.sources.text_io import read_lines

# The owner id, then optionally a tab and the comma-separated list as written.
ADJACENCY_LINE = r"^([0-9]+)(?:\t(.*))?$"

PROFILE_COLUMNS = [f.name for f in SCHEMAS["members"].fields]


def adjacency_line(user_id: Column, friends: Column) -> Column:
    """Format one adjacency line; a null list is written as an empty one."""
    return F.concat(user_id.cast("string"), F.lit("\t"), F.coalesce(friends, F.lit("")))


def parse_adjacency_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(value)`` lines into ``(user_id, friends)`` rows and rejected lines.

    ``friends`` is the list text after the tab, unparsed (see
    :func:`tessera.operators.graph.parse_friend_lists`); it is ``""`` for a
    line without a tab. Lines whose owner is not a 64-bit id are rejected.
    """
    owner = F.regexp_extract("value", ADJACENCY_LINE, 1).try_cast("bigint")
    has_tab = F.col("value").contains("\t")
    typed = lines.select(
        "value",
        owner.alias("user_id"),
        F.when(has_tab, F.regexp_extract("value", ADJACENCY_LINE, 2)).otherwise(F.lit("")).alias("friends"),
    )
    good = F.col("value").rlike(ADJACENCY_LINE) & F.col("user_id").isNotNull()
    return typed.where(good).select("user_id", "friends"), typed.where(~good).select("value")


def read_adjacency(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read every adjacency file under ``path``; see :func:`parse_adjacency_lines`."""
    return parse_adjacency_lines(read_lines(spark, path))


def profile_line(members: DataFrame) -> Column:
    """Format a members row as one positional record (nulls as empty fields)."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PROFILE_COLUMNS])


def parse_profile_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(value)`` records into typed ``members`` rows and rejected lines.

    A record must have exactly as many fields as ``members`` has columns and a
    numeric id; anything else (a field holding a comma, a short line) is
    rejected whole rather than shifted into the wrong columns. Empty fields
    become null; text is otherwise kept as written.
    """
    fields = F.split(F.col("value"), ",", -1)
    cols = [
        F.nullif(F.get(fields, i), F.lit("")).alias(name) if name != "user_id"
        else F.get(fields, i).try_cast("bigint").alias(name)
        for i, name in enumerate(PROFILE_COLUMNS)
    ]
    typed = lines.select("value", F.size(fields).alias("_n"), *cols)
    good = (F.col("_n") == len(PROFILE_COLUMNS)) & F.col("user_id").isNotNull()
    return typed.where(good).select(*PROFILE_COLUMNS), typed.where(~good).select("value")


def read_profiles(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read every profile file under ``path``; see :func:`parse_profile_lines`."""
    return parse_profile_lines(read_lines(spark, path))
