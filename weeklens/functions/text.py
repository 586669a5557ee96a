"""Text column expressions: trimming, id canonicalisation, title case and metric keys.

Every function takes and returns a ``Column`` so the work stays inside Spark's
generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware leading/trailing white space (Spark's trim only removes spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with empty text turned into null."""
    s = strip(c)
    return F.when(s != "", s)


def collapse_spaces(c: Column) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.regexp_replace(strip(c), _INNER_SPACE, " ")


def alnum_upper(c: Column) -> Column:
    """Upper-case text keeping only A-Z and 0-9."""
    return F.regexp_replace(F.upper(c), r"[^A-Z0-9]", "")


def vendor_code_clean(c: Column) -> Column:
    """Vendor code: trimmed, upper-cased, only A-Z, 0-9 and underscore; empty gives null."""
    s = F.regexp_replace(F.upper(strip(c)), r"[^A-Z0-9_]", "")
    return F.when(s != "", s)


def title_case(c: Column) -> Column:
    """Title case by letter runs: each maximal run of letters (any script) gets an
    upper-case first letter and lower-case rest, so ``O'NEIL 3d-kit`` becomes
    ``O'Neil 3D-Kit``. Non-letter runs pass through unchanged."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def metric_key(c: Column) -> Column:
    """Matching key of a metric spelling: lower case, without ``$ % ( ) '``, runs of
    white space, hyphens and underscores as one underscore, no edge underscores."""
    s = F.regexp_replace(F.lower(c), r"[$%()']", "")
    s = F.regexp_replace(s, r"(?U)[\s\-_]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def token_key(c: Column) -> Column:
    """Case- and punctuation-free token: lower-case letters and digits only."""
    return F.regexp_replace(F.lower(c), r"[^a-z0-9]", "")


def header_key(c: Column) -> Column:
    """Identifier-column key of a header: its lower-cased alphanumerics."""
    return F.regexp_replace(F.lower(c), r"[^a-z0-9]", "")
