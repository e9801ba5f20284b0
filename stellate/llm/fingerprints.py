"""Document fingerprints by winnowing, in built-in column functions.

Words are hashed, then every run of ``k`` words; of every ``window`` consecutive runs the one with the smallest hash
is kept, the rightmost of equals, with its position. Two texts that share ``window + k - 1`` words in a row share
a fingerprint, wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 5
WINDOW = 8
_PLACES = 1 << 24


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is read within lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def winnow(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of long values, each a 40-bit hash followed by 24 bits of position.

    Words are runs of anything but ASCII blanks, unchanged. A text of fewer than ``k`` words is one run. Null, empty
    and blank texts have an empty fingerprint. Positions count down from 2^24 - 1, so that the smallest
    of equal hashes is the rightmost; they start again after 2^24 words.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def marked(h: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(h) - (k - 1), F.lit(1)))
        runs = F.transform(places, lambda i: F.shiftleft(F.shiftright(F.xxhash64(F.slice(h, i, k)), 24), 24)
                           + (_PLACES - 1 - F.pmod(i - 1, F.lit(_PLACES))))
        return F.when(F.size(h) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    def kept(runs: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(runs) - (window - 1), F.lit(1)))
        least = F.array_distinct(F.transform(places, lambda i: F.array_min(F.slice(runs, i, window))))
        return F.when(F.size(runs) > 0, least).otherwise(runs)

    return _bind(_bind(hashes, marked), kept)


def hashes_of(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 24)))


def as_text(fingerprint: Column) -> Column:
    """``hash@position`` of each kept run in the order of the text, joined by commas; positions count from 0."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(
        "@", F.hex(F.shiftrightunsigned(x, 24)), (_PLACES - 1) - x.bitwiseAND(_PLACES - 1))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of hashes; 1 if both are empty."""
    both = F.size(F.array_intersect(a, b))
    return _bind(both, lambda n: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(n / (F.size(a) + F.size(b) - n)))
