"""Largest eigenvalues and eigenvectors of an integer positive semidefinite matrix, without rounding on the way.

The characteristic polynomial is found modulo many primes, each by reduction to Hessenberg form, and put together by
Chinese remaindering. All its roots are real, so the sign changes of the polynomial shifted by a are exactly the roots
above a: bisection on that count isolates every root, however close its neighbours, and shows which ones are equal.
Eigenvectors come from inverse iteration on the null space at the isolated root, in integers with a fixed point.
Primes and roots are dealt to Spark tasks. What the driver holds depends on the matrix' width alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Binary places to which roots are isolated; roots that still share an interval there count as equal.
ROOT_BITS = 128
FIXED_POINT = 384


def primes_below(top: int, bits: float) -> list[int]:
    """The largest primes below ``top`` (at most 2**31) whose product has more than ``bits`` bits."""
    found: list[int] = []
    p = top - 1 + top % 2
    while sum(map(math.log2, found)) <= bits + 1:
        p -= 2
        # These four bases tell primes from other numbers below 3.2 billion.
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(b, odd, p) in (1, p - 1) or any(pow(b, odd << k, p) == p - 1 for k in range(1, twos)) for b in (2, 3, 5, 7)):
            found.append(p)
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p``, constant first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: the polynomial of the leading k x k block
    leading[0, 0] = 1
    for k in range(1, d + 1):
        weights, product = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = product * int(h[i, k - 1]) % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(x - matrix), constant first, for an integer positive semidefinite ``matrix``."""
    d, trace = len(matrix), int(np.trace(matrix))
    # Elementary symmetric functions are largest when all roots are equal.
    bits = max(math.log2(math.comb(d, k)) + k * math.log2(trace // d + 1) for k in range(d + 1)) + 2
    primes = primes_below(1 << 31, bits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"p": frame["p"], "rest": [polynomial_modulo(matrix, p).tolist() for p in frame["p"].tolist()]})

    slots = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(slots)
    rests = {r["p"]: r["rest"] for r in dealt.mapInPandas(run, "p long, rest array<long>").collect()}
    modulus = math.prod(primes)
    total = [0] * (d + 1)
    for p, rest in rests.items():
        others = modulus // p
        weight = others * pow(others, -1, p)
        total = [t + weight * r for t, r in zip(total, rest)]
    # The signs alternate; the sizes are known to lie below the modulus.
    return [s * ((s * t) % modulus) for k, t in enumerate(total) for s in [(-1) ** (d - k)]]


def _scaled(polynomial: list[int], places: int) -> list[int]:
    """The polynomial whose roots are 2**places times as large."""
    d = len(polynomial) - 1
    return [c << places * (d - k) for k, c in enumerate(polynomial)]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots, counted as often as they occur, exceed ``a``; all roots must be real."""
    c = polynomial[::-1]
    d = len(c) - 1
    for end in range(d, 0, -1):
        for i in range(1, end + 1):
            c[i] += a * c[i - 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(polynomial: list[int], a: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * a + c
    return total


def largest_roots(polynomial: list[int], most: int, top: int) -> list[tuple[int, int]]:
    """(root * 2**ROOT_BITS, times it occurs) for the ``most`` largest positive roots, falling; ``top`` bounds them.

    The polynomial must have only real roots. The last root may occur more often than is still asked for.
    """
    found: dict[int, int] = {}
    scaled = {0: polynomial}
    # An interval (low, high] at some binary places, with the roots above either end.
    open_ones = [(0, top, 0, roots_above(polynomial, 0), 0)]
    while open_ones:
        low, high, places, above_low, above_high = open_ones.pop()
        if above_low == above_high or above_high >= most:
            continue
        if above_low - above_high == 1:
            fine = scaled.setdefault(ROOT_BITS, _scaled(polynomial, ROOT_BITS))
            low, high = low << (ROOT_BITS - places), high << (ROOT_BITS - places)
            over = -1 if above_high % 2 else 1  # the sign just above the root
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if _value(fine, middle) * over >= 0 else (middle, high)
            found[high] = found.get(high, 0) + 1
        elif high - low == 1 and places == ROOT_BITS:
            found[high] = found.get(high, 0) + above_low - above_high
        else:
            if high - low == 1:
                step = min(8, ROOT_BITS - places)
                low, high, places = low << step, high << step, places + step
            middle = (low + high) // 2
            here = roots_above(scaled.setdefault(places, _scaled(polynomial, places)), middle)
            open_ones += [(low, middle, places, above_low, here), (middle, high, places, here, above_high)]
    return sorted(found.items(), reverse=True)


def null_vectors(matrix: np.ndarray, root: int, times: int) -> np.ndarray:
    """``times`` orthonormal rows that span the eigenvectors of ``matrix`` at ``root`` / 2**ROOT_BITS."""
    d = len(matrix)
    shifted = matrix.astype(object) * (1 << FIXED_POINT)
    shifted[np.diag_indices(d)] -= root << (FIXED_POINT - ROOT_BITS)
    starts = np.random.default_rng(d).integers(1, 1 << 30, (d, times)).astype(object)
    for _ in range(2):
        system = np.concatenate([shifted, starts * (1 << FIXED_POINT)], 1)
        for k in range(d):
            pivot = k + max(range(d - k), key=lambda i: abs(system[k + i, k]))
            system[[k, pivot]] = system[[pivot, k]]
            if system[k, k] == 0:
                system[k, k] = 1
            factor = (system[k + 1:, k] << FIXED_POINT) // system[k, k]
            system[k + 1:, k:] -= (factor[:, None] * system[k, k:]) >> FIXED_POINT
        solved = np.zeros((d, times), object)
        for k in range(d - 1, -1, -1):
            known = (system[k, k + 1:d, None] * solved[k + 1:]).sum(0) >> FIXED_POINT if k < d - 1 else 0
            solved[k] = ((system[k, d:] - known) << FIXED_POINT) // system[k, k]
        largest = [max(map(abs, column)) for column in solved.T]
        starts = np.array([[(x << 200) // most for x in column] for column, most in zip(solved.T, largest)], object).T
    directions = (starts / (1 << 200)).astype(float)
    return np.linalg.qr(directions)[0].T


def largest_eigenpairs(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[list[float], np.ndarray]:
    """The ``most`` largest positive eigenvalues of an integer positive semidefinite matrix, falling, and unit eigenvectors as rows."""
    trace = int(np.trace(matrix)) if len(matrix) else 0
    if not trace:
        return [], np.zeros((0, len(matrix)))
    roots = largest_roots(characteristic_polynomial(spark, matrix), most, trace)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for place, root, times in zip(frame["place"], frame["root"], frame["times"]):
                rows = null_vectors(matrix, int(root), int(times))
                yield pd.DataFrame({"place": place, "vector": rows.tolist()})

    listed = [(i, str(root), times) for i, (root, times) in enumerate(roots)]
    slots = min(len(roots), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame(listed, "place int, root string, times int").repartition(slots)
    found = sorted(dealt.mapInPandas(run, "place int, vector array<double>").collect(), key=lambda r: r["place"])
    values = [roots[r["place"]][0] / (1 << ROOT_BITS) for r in found]
    return values[:most], np.array([r["vector"] for r in found])[:most]
