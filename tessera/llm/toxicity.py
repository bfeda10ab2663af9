"""Toxicity scores from a lexicon that tolerates misspelling.

The lexicon is learned from labelled documents: words, and stems with any ending, that
occur almost only in toxic ones. Its trie is intersected with the Levenshtein automaton
of every term into one transition table, which reads all words of many texts in step, a
character at a time; most words leave it after a letter or two. Hits are weighed by
their context window, where a quoted term says less than a term among others, and a
logistic model turns a document's windows into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import saved
from tessera.llm.wordhash import WordHasher

SAMPLE_PER_CLASS = 4000
SHORTEST, LONGEST = 4, 12
LEAST_DOCS = 5
# Chance alone gives a term this much evidence, in natural logarithms, less than once in a million times.
LEAST_EVIDENCE = 14
WINDOW_CHARS = 160
BLOCK_CHARS = 4_000_000
FEATURES = 5
_WORD = re.compile(r"[^\W_]+")


@dataclass
class Automaton:
    """Transitions over character classes; states 0 (dead) and 1 (start)."""

    classes: np.ndarray
    table: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def _character_classes(letters: str) -> np.ndarray:
    """0 for characters outside words, 1 for letters and digits of no term, then one class a letter, case aside."""
    number = {c: i + 2 for i, c in enumerate(letters)}
    return np.array([number.get(chr(i).lower(), 1) if chr(i).isalnum() else 0 for i in range(1 << 16)] + [1], np.uint8)


def compile_lexicon(terms: list[str], shortest_edited: int = 5) -> Automaton:
    """The automaton that accepts each term with at most one inserted, missing or changed character.

    A term ending in ``*`` is a stem that accepts any ending; if it is misspelled before one, its last letter must be
    right, as the ending could not be told from it otherwise. Terms shorter than ``shortest_edited``, and those ending
    in ``$``, are matched exactly. The first letter may be changed or follow another, but not be missing: that mostly
    makes a different word. Where terms tie, fewer edits and then the earlier term win.
    """
    trie: list[dict[str, int]] = [{}]
    finals: dict[int, tuple[int, bool, int]] = {}
    slack = [0]
    for no, term in enumerate(terms):
        stem = term.rstrip("*$")
        most, node = int(not term.endswith("$") and len(stem) >= shortest_edited), 0
        slack[0] = max(slack[0], most)
        for c in stem:
            if c not in trie[node]:
                trie[node][c] = len(trie)
                trie.append({})
                slack.append(0)
            node = trie[node][c]
            slack[node] = max(slack[node], most)
        finals.setdefault(node, (no, term.endswith("*"), most))
    letters = "".join(sorted({c for node in trie for c in node}))

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the states reached by leaving out a character."""
        states |= {(child, 1) for node, edits in states if node and not edits for child in trie[node].values() if slack[child]}
        return frozenset(states)

    def step(states: frozenset[tuple[int, int]], c: str) -> frozenset[tuple[int, int]]:
        if any(node in finals and finals[node][1] and not edits for node, edits in states):
            return states
        out = set()
        for node, edits in states:
            # Two stands for a stem that was read with one edit: what follows is its ending.
            if edits == 2:
                out.add((node, 2))
                continue
            if c in trie[node] and edits <= slack[trie[node][c]]:
                child = trie[node][c]
                out.add((child, edits))
                if edits and child in finals and finals[child][1] and finals[child][2]:
                    out.add((child, 2))
            if not edits and slack[node]:
                out.add((node, 1))
                out |= {(child, 1) for child in trie[node].values() if slack[child]}
        return closed(out)

    start = frozenset({(0, 0)})
    names, rows, queue = {frozenset(): 0, start: 1}, {0: [0] * (len(letters) + 2)}, [start]
    while queue:
        states = queue.pop()
        row = [0]
        for c in "\0" + letters:
            after = step(states, c)
            if after not in names:
                names[after] = len(names)
                queue.append(after)
            row.append(names[after])
        rows[names[states]] = row
    term, edits = np.full(len(names), -1, np.int32), np.zeros(len(names), np.int8)
    for states, no in names.items():
        ends = [(min(e, 1), finals[node][0]) for node, e in states if node in finals and min(e, 1) <= finals[node][2]]
        if ends:
            edits[no], term[no] = min(ends)
    return Automaton(_character_classes(letters), np.array([rows[i] for i in range(len(names))], np.int32), term, edits)


def find_terms(texts: list[str], automaton: Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, character position, term, edits) of every word of ``texts`` that the automaton accepts."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = automaton.classes[np.minimum(codes, 1 << 16)]
    inside = classes > 0
    inside[1:] &= classes[:-1] == 0
    word = np.flatnonzero(inside)
    at, state = word.copy(), np.ones(len(word), np.int32)
    found = []
    while len(word):
        now = classes[at]
        done = now == 0
        ends = done & (automaton.term[state] >= 0)
        found.append((word[ends], state[ends]))
        state = automaton.table[state, now]
        live = (state > 0) & ~done
        word, at, state = word[live], at[live] + 1, state[live]
    place, state = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    order = np.argsort(place, kind="stable")
    place, state = place[order], state[order]
    heads = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(heads, place, side="right") - 1
    return text, place - heads[text], automaton.term[state], automaton.edits[state]


def _quoted(text: str, at: int) -> bool:
    """Whether ``at`` lies between quotation marks of its line."""
    before = text[max(text.rfind("\n", 0, at) + 1, at - WINDOW_CHARS):at]
    after = text[at:at + WINDOW_CHARS].partition("\n")[0]
    return ((before.count('"') % 2 == 1 and '"' in after) or (before.count("“") > before.count("”") and "”" in after)
            or (before.count("«") > before.count("»") and "»" in after))


def document_features(texts: list[str], automaton: Automaton, weights: np.ndarray) -> np.ndarray:
    """For each text: the strongest window, the sums of exact and of misspelled terms, the quoted sum, and any exact hit."""
    out = np.zeros((len(texts), FEATURES))
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (last == first or chars + len(texts[last]) <= BLOCK_CHARS):
            chars, last = chars + len(texts[last]), last + 1
        near: list[tuple[int, int, float]] = []
        for i, at, term, edits in zip(*(x.tolist() for x in find_terms(texts[first:last], automaton))):
            row, weight = out[first + i], float(weights[term])
            if not weight:
                continue
            if _quoted(texts[first + i], at):
                row[3] += weight
                continue
            row[2 if edits else 1] += weight
            row[4] = max(row[4], float(not edits))
            near = [x for x in near if x[0] == i and at - x[1] <= WINDOW_CHARS] + [(i, at, weight / 2 if edits else weight)]
            row[0] = max(row[0], sum(x[2] for x in near))
        first = last
    out[:, :4] = np.log1p(out[:, :4])
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the last coefficient is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (y - p)) - penalty @ beta)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return beta


@dataclass
class ToxicityModel:
    """Terms with their weights, 0 for words that only resemble one, and the coefficients of the document features."""

    terms: list[str]
    weights: np.ndarray
    beta: np.ndarray


def _choose_terms(counts: list[tuple[str, int, int]], n_toxic: int, n_clean: int) -> tuple[list[str], np.ndarray]:
    """Whole words and stems that tell toxic from clean texts, each as long as it loses no toxic text."""
    toxic = {t: a for t, a, _ in counts}
    clean = {t: b for t, _, b in counts}
    children: dict[str, list[str]] = {}
    for t in toxic:
        if len(t) > SHORTEST:
            children.setdefault(t[:-1], []).append(t)
    chosen, roots = [], []
    for t in sorted(toxic, key=lambda t: (len(t), t)):
        if t.endswith("$") or t.startswith(tuple(roots)):
            continue
        roots.append(t)
        while (longer := max(children.get(t, []), key=toxic.get, default=None)) and toxic[longer] >= 0.95 * toxic[t]:
            t = longer
        chosen.append(t)
    weights = [math.log((toxic[t] + 0.5) / (n_toxic + 1)) - math.log((clean[t] + 0.5) / (n_clean + 1)) for t in chosen]
    return [t[:-1] if t.endswith("$") else t + "*" for t in chosen], np.array(weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic, ...)`` and the texts of ``docs(doc_id, text, ...)``.

    About ``per_class`` documents of either class are used, chosen by a hash of their ids, and near copies among them
    once. A document with both labels counts as toxic; null labels are ignored. Without labels of both classes the
    model knows no term and scores every text with the share of toxic labels, or 0 without any.
    """
    labels = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    total = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not (total.get(0) and total.get(1)):
        share = 30.0 if total.get(1) else -30.0
        return ToxicityModel([], np.zeros(0), np.array([0.0] * FEATURES + [share]))
    scale = 1 << 20
    limit = F.when(F.col("toxic") == 1, int(scale * per_class / total[1])).otherwise(int(scale * per_class / total[0]))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(scale)) < limit)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            marks = [int(s[0] >> np.uint64(1)) if len(s) else -1 for s in hasher.shingle_sets(batch.column("text"), 5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], ["text", "toxic", "copy"])

    # The sample's size is bounded by ``per_class``, so its ids can go to every task.
    texts = saved(docs.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
                  .select("text", "toxic").mapInArrow(marked, "text string, toxic int, copy long").dropDuplicates(["copy"]), "toxicity-sample")
    size = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = (Counter(), Counter())
        for frame in batches:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                words = {w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split() if len(w) >= SHORTEST}
                sides[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)} | {w + "$" for w in words if len(w) <= LONGEST})
        terms = [t for t in sides[1]]
        yield pd.DataFrame({"term": terms, "toxic": [sides[1][t] for t in terms], "clean": 0})
        yield pd.DataFrame({"term": list(sides[0]), "toxic": 0, "clean": list(sides[0].values())})

    # Chernoff's bound on so many toxic documents among those with the term. How many it takes does not grow with the
    # other toxic documents, so rare languages and kinds of abuse get terms too.
    both, share = F.col("a") + F.col("b"), n_toxic / max(n_toxic + n_clean, 1)
    evidence = (F.col("a") * F.log(F.col("a") / (both * share))
                + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (both * (1 - share)))).otherwise(0))
    sums = texts.mapInPandas(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    odds = F.log((F.col("a") + 0.5) / (n_toxic + 1)) - F.log((F.col("b") + 0.5) / (n_clean + 1))
    telling = sums.where((F.col("a") >= LEAST_DOCS) & (odds >= 2.5)).where(evidence >= LEAST_EVIDENCE)
    terms, weights = _choose_terms([tuple(r) for r in telling.collect()], n_toxic, n_clean)
    spelled = compile_lexicon(terms)

    def misread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            seen = set()
            for i, at, _, edits in zip(*(x.tolist() for x in find_terms(frame["text"].tolist(), spelled))):
                if edits:
                    seen.add((i, _WORD.match(frame["text"].iat[i], at).group().lower()))
            yield pd.DataFrame([(word, frame["toxic"].iat[i]) for i, word in seen], columns=["word", "toxic"])

    # Words one edit from a term that clean texts use as readily as toxic ones are words of their own, such as "closer".
    ordinary = (texts.mapInPandas(misread, "word string, toxic int").groupBy("word")
                .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where(odds <= 0).orderBy("word"))
    known = [r["word"] + "$" for r in ordinary.collect()]
    terms, weights = terms + known, np.concatenate([weights, np.zeros(len(known))])
    automaton = compile_lexicon(terms)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = document_features(frame["text"].tolist(), automaton, weights)
            yield pd.DataFrame({"toxic": frame["toxic"], "x": list(found)})

    rows = texts.mapInPandas(features, "toxic int, x array<double>").toPandas()
    y = rows["toxic"].to_numpy(float)
    # Each class weighs as much as in all labels.
    all_labels = total[0] + total[1]
    weight = np.where(y == 1, total[1] / max(n_toxic, 1), total[0] / max(n_clean, 1)) * len(y) / all_labels
    return ToxicityModel(terms, weights, _fit_logistic(np.array(rows["x"].tolist()).reshape(-1, FEATURES), y, weight))


def toxicity_score(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function that gives a text's probability of being toxic.

    Null and empty texts hold no term and get the score of a text without any.
    """
    automaton = compile_lexicon(model.terms)
    weights, beta = model.weights, model.beta

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = document_features(texts.fillna("").tolist(), automaton, weights)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30))))

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    score = toxicity_score(fit_toxicity(docs, labels))
    return docs.select("doc_id", score("text").alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
