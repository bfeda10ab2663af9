"""Parsing of comma-separated friend lists.

A token is kept when, trimmed of white space, it is one or more ASCII digits
that fit in a 64-bit integer. Empty pieces (from ``""``, trailing commas or
doubled commas) are ignored; anything else is a rejected token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "^[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def friend_tokens(friends: Column) -> Column:
    """Trimmed comma-separated pieces; a null list gives an empty array."""
    return F.transform(
        F.split(F.coalesce(friends, F.lit("")), ","),
        lambda t: F.regexp_replace(t, _EDGE_SPACE, ""),
    )


def _is_id(t: Column) -> Column:
    return t.rlike(_DIGITS) & t.try_cast("bigint").isNotNull()


def friend_ids(friends: Column) -> Column:
    """Ids in the order written, repeats and self-references kept."""
    return F.transform(F.filter(friend_tokens(friends), _is_id), lambda t: t.try_cast("bigint"))


def rejected_tokens(friends: Column) -> Column:
    """Non-empty pieces that are not ids."""
    return F.filter(friend_tokens(friends), lambda t: (t != "") & ~_is_id(t))


def friend_set(user_id: Column, friends: Column) -> Column:
    """Distinct listed ids without the owner itself: the owner's friends."""
    return F.array_distinct(F.filter(friend_ids(friends), lambda x: x != user_id))
