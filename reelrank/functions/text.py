"""String expressions: splitting, trimming, tokenising and the account-id hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Characters from U+0000 to U+0020: what a Java-style trim removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces and controls)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def split_nonempty(c: Column | str, separator: str) -> Column:
    """Split on a literal separator and drop empty pieces, keeping order and case."""
    pieces = F.split(_col(c), _literal_pattern(separator))
    return F.filter(pieces, lambda p: p != F.lit(""))


def _literal_pattern(separator: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)


def tokens(c: Column | str) -> Column:
    """Lower-cased runs of Unicode letters and digits; no stemming or stop words."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def genre_terms(c: Column | str) -> Column:
    """Genre terms exactly as written: split on '|', empty pieces dropped."""
    return split_nonempty(c, "|")


def lowercase_genres(c: Column | str) -> Column:
    """Genres for per-genre rankings: lower-cased, split on '|', trimmed, empties dropped.

    Duplicates are kept, so a movie listing a genre twice appears twice.
    """
    pieces = F.split(F.lower(_col(c)), r"\|")
    trimmed = F.transform(pieces, lambda p: F.btrim(p, F.lit(" ")))
    return F.filter(trimmed, lambda p: p != F.lit(""))


def java_string_hash(c: Column | str) -> Column:
    """The 32-bit Java ``String.hashCode`` of a string, widened to long.

    ``h = 31 * h + unit`` over the UTF-16 code units, wrapped to 32 bits and
    read as signed.  The code units come from the UTF-16BE encoding, four hex
    digits each, so characters outside the Basic Multilingual Plane contribute
    both surrogates exactly as Java does.  Runs entirely inside the JVM.
    """
    hexed = F.hex(F.encode(_col(c), "UTF-16BE"))
    count = F.length(hexed) / 4
    units = F.transform(
        F.sequence(F.lit(0), (count - 1).cast("int")),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"))
    units = F.when(count > 0, units).otherwise(F.array().cast("array<long>"))
    wrapped = F.aggregate(units, F.lit(0).cast("long"),
                          lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)))
    signed = F.when(wrapped >= F.lit(2147483648), wrapped - F.lit(4294967296)).otherwise(wrapped)
    return F.when(_col(c).isNotNull(), signed)
