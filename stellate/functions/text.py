"""Text cleaning and label standardization, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import timestamp_text

# Raw sentiment labels (after space-trimming and lower-casing) and the standard label each maps to.
SENTIMENT_SYNONYMS = {
    "positive": ("positive", "pos", "+", "1"),
    "negative": ("negative", "neg", "-", "-1"),
    "neutral": ("neutral", "neu", "0"),
}

# Numeric score of each standard sentiment label.
SENTIMENT_SCORES = {"positive": 1, "negative": -1, "neutral": 0}

SENTIMENT_LABELS = ("positive", "negative", "neutral")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only; tabs and newlines stay."""
    return F.trim(_col(c))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_platform(c) -> Column:
    return F.lower(trim_spaces(c))


def standardize_sentiment(c) -> Column:
    """Map free-text sentiment labels to positive / negative / neutral; anything else is null."""
    label = F.lower(trim_spaces(c))
    out = None
    for std, synonyms in SENTIMENT_SYNONYMS.items():
        cond = label.isin(*synonyms)
        out = F.when(cond, F.lit(std)) if out is None else out.when(cond, F.lit(std))
    return out.otherwise(F.lit(None).cast("string"))


def sentiment_score(c) -> Column:
    """positive -> 1, negative -> -1, neutral -> 0, anything else null."""
    c = _col(c)
    out = None
    for label, score in SENTIMENT_SCORES.items():
        out = F.when(c == label, F.lit(score)) if out is None else out.when(c == label, F.lit(score))
    return out.otherwise(F.lit(None)).cast("int")


def content_hash_key(ts, platform_normalized, raw_content) -> Column:
    """Lower-case hex MD5 of ``ts || '||' || platform || '||' || content``; null if any part is null."""
    return F.md5(F.concat(timestamp_text(ts), F.lit("||"), _col(platform_normalized), F.lit("||"),
                          _col(raw_content)))


def normalize_email(c) -> Column:
    """White-space-trimmed, lower-cased email; empty strings become null."""
    e = F.lower(strip_whitespace(c))
    return F.when(e != "", e)
