"""Exact spectra of symmetric integer matrices.

The characteristic polynomial is found modulo many primes at once and put together
by Chinese remaindering, so it has no rounding error. All its roots are real, and for
such polynomials Descartes' sign rule counts the roots beyond a point exactly: halving
an interval therefore isolates each root, repeated ones too, to any number of bits.
Vectors of the null space follow by inverse iteration in long decimal arithmetic.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np

#: Decimal digits beyond a double's that roots and vectors are computed with.
SPARE_DIGITS = 40


def _primes_below(top: int, bits: float) -> np.ndarray:
    """The largest primes below ``top`` whose product has more than ``bits`` bits."""
    small = [n for n in range(2, math.isqrt(top) + 1) if all(n % k for k in range(2, math.isqrt(n) + 1))]
    found, have = [], 0.0
    while have <= bits:
        width = 1 << 14
        window = np.ones(width, bool)
        for p in small:
            window[(-(top - width)) % p::p] = False
        for value in (top - width + np.flatnonzero(window))[::-1]:
            if have > bits:
                break
            found.append(int(value))
            have += math.log2(int(value))
        top -= width
    return np.array(found, np.int64)


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses by Fermat's theorem; 0 for 0."""
    out, power, left = np.ones_like(values), values % primes, primes - 2
    while left.any():
        out = np.where(left & 1, out * power % primes, out)
        power = power * power % primes
        left = left >> 1
    return out * (values % primes != 0)


def _hessenberg(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Similar matrices, one for each prime, with zeros below the first subdiagonal."""
    a, p, every, size = matrix, primes[:, None], np.arange(len(primes)), matrix.shape[1]
    for k in range(size - 2):
        pivot = k + 1 + np.argmax(a[:, k + 1:, k] != 0, axis=1)
        a[every, k + 1], a[every, pivot] = a[every, pivot], a[every, k + 1]
        a[every, :, k + 1], a[every, :, pivot] = a[every, :, pivot], a[every, :, k + 1]
        factor = a[:, k + 2:, k] * _inverse(a[:, k + 1, k], primes)[:, None] % p
        a[:, k + 2:] = (a[:, k + 2:] - factor[:, :, None] * a[:, None, k + 1] % p[:, :, None]) % p[:, :, None]
        for row in range(size - k - 2):
            a[:, :, k + 1] = (a[:, :, k + 1] + a[:, :, k + 2 + row] * factor[:, row, None]) % p
    return a


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(tI - matrix), the constant first."""
    size = len(matrix)
    largest = max(1, max(sum(map(abs, row)) for row in matrix))
    # Every root is at most ``largest`` in size, so no coefficient exceeds (1 + largest) ** size.
    primes = _primes_below(1 << 31, size * math.log2(1 + largest) + 2)
    exact = np.array(matrix, object)
    h = _hessenberg(np.stack([(exact % int(p)).astype(np.int64) for p in primes]), primes)
    p = primes[:, None]
    steps = [np.zeros((len(primes), size + 1), np.int64)]
    steps[0][:, 0] = 1
    for k in range(size):
        new = (np.roll(steps[k], 1, axis=1) - h[:, k, k, None] * steps[k]) % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            new = (new - (h[:, i, k] * below % primes)[:, None] * steps[i]) % p
        steps.append(new)
    product = math.prod(map(int, primes))
    parts = [(product // q) * pow(product // q, -1, q) for q in map(int, primes)]
    joined = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in steps[-1].T]
    return [c - product if 2 * c > product else c for c in joined]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie beyond ``point``, repeated ones counted so."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, top: int, digits: int) -> list[Decimal]:
    """The largest positive roots, at most ``count`` and ``top``, to a relative error below 10 ** -digits."""
    size = len(polynomial) - 1
    count = min(count, roots_above(polynomial, 0))
    found = []
    for k in range(1, count + 1):
        low, high, scale, scaled = 0, top + 1, 0, polynomial
        # The k-th largest root lies in (low, high] / 2 ** scale.
        while high - low > 1 or low < 10 ** digits:
            if high - low <= 1:
                step = max(8, math.ceil((digits + 1) * math.log2(10)) - low.bit_length())
                scale, low, high = scale + step, low << step, high << step
                scaled = [c << scale * (size - i) for i, c in enumerate(polynomial)]
            middle = (low + high) // 2
            if roots_above(scaled, middle) >= k:
                low = middle
            else:
                high = middle
        with localcontext() as context:
            context.prec = digits + 10
            found.append(Decimal(high) / Decimal(2) ** scale)
    return found


def null_vector(matrix: list[list[int]], root: Decimal, others: list[list[Decimal]], digits: int) -> list[Decimal]:
    """A unit vector that ``matrix`` maps to ``root`` times itself, at right angles to ``others``."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = digits
        rows = [[Decimal(v) - (root if i == j else 0) for j, v in enumerate(row)] for i, row in enumerate(matrix)]
        least = max(abs(v) for row in matrix for v in row) * Decimal(10) ** (8 - digits)
        swaps = []
        for k in range(size):
            pivot = max(range(k, size), key=lambda i: abs(rows[i][k]))
            rows[k], rows[pivot] = rows[pivot], rows[k]
            swaps.append(pivot)
            top = rows[k]
            if abs(top[k]) < least:
                top[k] = least
            for row in rows[k + 1:]:
                if row[k]:
                    row[k] = factor = row[k] / top[k]
                    for j in range(k + 1, size):
                        row[j] -= factor * top[j]

        def settle(vector: list[Decimal]) -> list[Decimal]:
            for other in others:
                along = sum(a * b for a, b in zip(vector, other))
                vector = [a - along * b for a, b in zip(vector, other)]
            length = sum(a * a for a in vector).sqrt()
            return [a / length for a in vector]

        # A start without a pattern, so that no eigenspace is at right angles to it.
        vector = settle([Decimal((i * 7919 + 104729) % 1009 + 1) for i in range(size)])
        for _ in range(3):
            for k, pivot in enumerate(swaps):
                vector[k], vector[pivot] = vector[pivot], vector[k]
            for k in range(size):
                vector[k] -= sum(rows[k][j] * vector[j] for j in range(k))
            for k in reversed(range(size)):
                vector[k] = (vector[k] - sum(rows[k][j] * vector[j] for j in range(k + 1, size))) / rows[k][k]
            vector = settle(vector)
    return vector


def leading_pairs(matrix: list[list[int]], count: int) -> tuple[list[Decimal], list[list[Decimal]]]:
    """The largest positive eigenvalues of a symmetric integer matrix and their unit vectors."""
    top = max((sum(map(abs, row)) for row in matrix), default=0)
    if not top:
        return [], []
    roots = largest_roots(characteristic_polynomial(matrix), count, top, SPARE_DIGITS)
    vectors: list[list[Decimal]] = []
    for root in roots:
        vectors.append(null_vector(matrix, root, vectors, 2 * SPARE_DIGITS))
    return roots, vectors
