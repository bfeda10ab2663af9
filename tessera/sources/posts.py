"""The raw post feed: declared message schema, replay removal and tolerant parsing.

Feed rows are ``(feed_offset, received_at, payload)``. A replayed delivery
repeats an offset with the same payload, so each offset is kept once (with its
earliest arrival). A payload counts as parsed when it is exactly one JSON object;
arrays, scalars, empty or cut-off text, and objects followed by anything else are
set aside for quarantine. A field of another type than declared reads as null and
leaves the rest of its post intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D, _L, _S = T.DoubleType(), T.LongType(), T.StringType()

MESSAGE_SCHEMA = T.StructType([
    T.StructField("created_at", _S),
    T.StructField("id", _L),
    T.StructField("id_str", _S),
    T.StructField("text", _S),
    T.StructField("lang", _S),
    T.StructField("user", T.StructType([T.StructField("id", _L), T.StructField("screen_name", _S)])),
    T.StructField("coordinates", T.StructType([
        T.StructField("type", _S), T.StructField("coordinates", T.ArrayType(_D))])),
    T.StructField("place", T.StructType([
        T.StructField("full_name", _S),
        T.StructField("bounding_box", T.StructType([
            T.StructField("type", _S),
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(_D)))),
        ])),
    ])),
])

# The created_at text, e.g. 'Sun Mar 01 00:03:36 +0000 2026', after its weekday.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def sealed_parse(payload: Column, seal: Column) -> Column:
    """``[message, seal]`` when the payload is one JSON value; otherwise null or another list.

    A JSON reader stops after the first complete value and ignores what follows.
    Reading the payload as the first item of a list that ends with a number
    derived from the payload shows trailing text: it breaks the list, adds
    items to it, or closes it before the number.
    """
    listed = F.concat(F.lit("["), payload, F.lit(',{"_seal":'), seal.cast("string"), F.lit("}]"))
    item = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("_seal", _L)])
    return F.from_json(listed, T.ArrayType(item), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def created_time(created_at: Column) -> Column:
    """``created_at`` text read as a UTC timestamp, null when absent or unreadable."""
    return F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit(CREATED_AT_FORMAT))


def decoded_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``m`` (the message) and ``ok`` (payload is one JSON object)."""
    seal, parsed = F.xxhash64("payload"), F.col("_parsed")
    one = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))["_seal"] == seal)
    rows = feed.withColumn("_parsed", sealed_parse(F.col("payload"), seal))
    return rows.withColumn("m", F.get(parsed, F.lit(0))).withColumn("ok", F.coalesce(one, F.lit(False))).drop("_parsed")


def once_per_offset(rows: DataFrame) -> DataFrame:
    """One row per feed offset, with its earliest ``received_at``.

    Replays of an offset carry the same payload, so every other column is
    equal among them and any copy's value is taken. The grouping is a plain
    aggregate: partial aggregation drops replays before the shuffle, and
    columns a query never reads are pruned from it.
    """
    others = [c for c in rows.columns if c not in ("feed_offset", "received_at")]
    return rows.groupBy("feed_offset").agg(
        F.min("received_at").alias("received_at"), *[F.first(c).alias(c) for c in others]
    ).select(*rows.columns)


def split_feed(feed: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(posts, quarantined)``: flat typed posts and unparsable payloads.

    Posts: ``feed_offset, received_at, post_id, created_at, text, lang,
    author_id, point, ring`` -- ``point`` is the exact ``[lon, lat]`` list,
    ``ring`` the first ring of the place box. Delete notices parse, with
    these fields null. Quarantine keeps ``feed_offset, received_at, payload``.

    Payloads are parsed where they are read, and replays are removed from
    the typed columns afterwards, so the raw text is never shuffled for posts
    that parse.
    """
    rows = decoded_feed(feed)
    m = F.col("m")
    posts = rows.where("ok").select(
        "feed_offset", "received_at",
        m["id"].alias("post_id"),
        m["created_at"].alias("created_at"),
        m["text"].alias("text"),
        m["lang"].alias("lang"),
        m["user"]["id"].alias("author_id"),
        m["coordinates"]["coordinates"].alias("point"),
        F.try_element_at(m["place"]["bounding_box"]["coordinates"], F.lit(1)).alias("ring"),
        m["coordinates"].isNotNull().alias("has_point"),
        m["place"]["bounding_box"]["coordinates"].isNotNull().alias("has_box"),
    )
    quarantined = rows.where(~F.col("ok")).select("feed_offset", "received_at", "payload")
    if dedupe:
        posts, quarantined = once_per_offset(posts), once_per_offset(quarantined)
    return posts, quarantined


def parse_posts(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed posts of the parsable payloads; see :func:`split_feed`."""
    return split_feed(feed, dedupe)[0]
