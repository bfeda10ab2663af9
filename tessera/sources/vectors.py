"""Vector inputs: the pretrained word-vector table and labelled vectors stored as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.posts import usable_vectors

# '(label), [x, y, ...]'
LABELED_LINE = r"^\s*\(([^()]*)\)\s*,\s*\[([^\[\]]*)\]\s*$"
# 'x y z ...' (no label)
PLAIN_LINE = r"^\s*[^\s,\[\]()]+(\s+[^\s,\[\]()]+)*\s*$"


def split_word_vectors(word_vectors: DataFrame, width: int = 50) -> tuple[DataFrame, DataFrame]:
    """``(vectors, quarantined)``: rows with exactly ``width`` finite elements, and the
    rest with their ``length``. Words are kept exactly (case-sensitive)."""
    good = usable_vectors(word_vectors, width, finite=True)
    bad = word_vectors.join(good.select("word"), "word", "left_anti").select("word", F.size("vector").alias("length"))
    return good, bad


def _numbers(pieces) -> F.Column:
    return F.transform(pieces, lambda p: F.regexp_replace(p, r"^\s+|\s+$", "").try_cast("double"))


def parse_labeled_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(value)`` text lines into ``(label, features)``; returns ``(rows, rejected)``.

    ``(label), [x, y, ...]`` gives a label and its vector; a line of
    space-separated numbers gives a vector with a null label. Lines in
    neither form, or with a piece that is not a number, are rejected.
    """
    v = F.col("value")
    labeled = v.rlike(LABELED_LINE)
    plain = v.rlike(PLAIN_LINE)
    label = F.when(labeled, F.regexp_replace(F.regexp_extract(v, LABELED_LINE, 1), r"^\s+|\s+$", "").try_cast("double"))
    feats = (
        F.when(labeled, _numbers(F.split(F.regexp_extract(v, LABELED_LINE, 2), ",")))
        .when(plain, _numbers(F.split(F.regexp_replace(v, r"^\s+|\s+$", ""), r"\s+")))
    )
    typed = lines.select("value", label.alias("label"), feats.alias("features"), labeled.alias("_labeled"))
    ok = (F.col("features").isNotNull() & F.forall("features", lambda x: x.isNotNull())
          & (~F.col("_labeled") | F.col("label").isNotNull()))
    return typed.where(ok).select("label", "features"), typed.where(~ok).select("value")
