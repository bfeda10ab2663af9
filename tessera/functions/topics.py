"""Topic tagging by ordered phrase rules.

Rules are a reference table ``(priority, phrase, tag)``. A phrase may start and
end inside a word, so neither a join on words nor a chain of comparisons suits a
long rule list. All phrases are searched in one pass over each text with an
Aho-Corasick automaton, whose cost does not depend on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TAG = "#corona"


def load_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """``[(phrase_lowercased, tag)]`` in priority order (lower wins); rules without a phrase are left out."""
    low = rules.select("priority", F.lower("phrase").alias("phrase"), "tag").where(F.col("phrase").isNotNull())
    return [(r["phrase"], r["tag"]) for r in low.orderBy(F.asc_nulls_last("priority"), "phrase").collect()]


def tag_expr(text: Column, rules: list[tuple[str, str]], default: str = DEFAULT_TAG) -> Column:
    """Tag of the first rule whose phrase occurs in the lowercased text; else ``default``.

    An empty phrase occurs in every text that is not null. Each Python worker
    builds the automaton once, so its memory grows with the rules, not the texts.
    """
    ranked: dict[str, tuple[int, str]] = {}
    for rank, (phrase, tag) in enumerate(rules):
        ranked.setdefault(phrase, (rank, tag))
    anywhere = ranked.pop("", None)
    if not ranked:
        return F.when(text.isNotNull(), F.lit(anywhere[1])).otherwise(F.lit(default)) if anywhere else F.lit(default)

    @F.pandas_udf("string")
    def first_tag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for phrase, rule in ranked.items():
            automaton.add_word(phrase, rule)
        automaton.make_automaton()

        def tag(low: str | None) -> str:
            if low is None:
                return default
            found = [rule for _, rule in automaton.iter(low)]
            if anywhere:
                found.append(anywhere)
            return min(found, key=lambda rule: rule[0])[1] if found else default

        for texts in batches:
            yield pd.Series([tag(low) for low in texts], dtype=object)

    return first_tag(F.lower(text))
