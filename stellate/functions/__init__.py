"""Column expressions: text normalization, labels, hashes, calendar parts and rounding."""

from .dates import (calendar_parts, days_between, month_start, timestamp_text, weekday_abbr,
                    TIMESTAMP_TEXT_FORMAT)
from .numbers import round_half_away, rounded_mean_2dp
from .text import (content_hash_key, normalize_email, normalize_platform, sentiment_score,
                   standardize_sentiment, strip_whitespace, trim_spaces)

__all__ = [
    "calendar_parts", "days_between", "month_start", "timestamp_text", "weekday_abbr",
    "TIMESTAMP_TEXT_FORMAT", "round_half_away", "rounded_mean_2dp", "content_hash_key",
    "normalize_email", "normalize_platform", "sentiment_score", "standardize_sentiment",
    "strip_whitespace", "trim_spaces",
]
