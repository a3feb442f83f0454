"""Column expressions shared across operators."""

from reelrank.functions.text import (genre_terms, java_string_hash, lowercase_genres,
                                     split_nonempty, tokens, trim_spaces)
from reelrank.functions.time import utc_month
from reelrank.functions.ranking import half_star_bucket, rank_key, top_k

__all__ = ["genre_terms", "java_string_hash", "lowercase_genres", "split_nonempty",
           "tokens", "trim_spaces", "utc_month", "half_star_bucket", "rank_key", "top_k"]
