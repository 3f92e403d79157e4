"""Text comparison the way the store database compares text.

The store's collation ignores case and accents, and its unique keys also
ignore trailing spaces.  Spark's ICU collations give the same comparison on
the JVM side, usable in filters, joins, grouping and sorting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive comparison (search, sorting by name).
SEARCH_COLLATION = "UNICODE_CI_AI"
# As above, and trailing spaces ignored (unique keys: sku, email, slug).
KEY_COLLATION = "UNICODE_CI_AI_RTRIM"

# White space as JavaScript's \s sees it: Java's \s, the Unicode separators
# and the byte-order mark.
WHITE_SPACE = r"[\s\p{Z}\x{FEFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_text(c) -> Column:
    return F.collate(_col(c), SEARCH_COLLATION)


def key_text(c) -> Column:
    """A string column compared as the store's unique keys are."""
    return F.collate(_col(c), KEY_COLLATION)


def contains_ci_ai(c, term: str) -> Column:
    """Substring match ignoring case and accents; NULL text never matches."""
    return F.coalesce(F.contains(search_text(c), F.lit(term)), F.lit(False))


def any_contains(columns, term: str | None) -> Column:
    """True when any column contains the term; an absent or empty term filters nothing."""
    if not term:
        return F.lit(True)
    out = None
    for c in columns:
        m = contains_ci_ai(c, term)
        out = m if out is None else (out | m)
    return out


def slugify(c) -> Column:
    """URL slug of a name: lower-case, keep a-z, digits, white space and '-',
    white-space runs to '-', hyphen runs collapsed.  Edge hyphens stay."""
    s = F.lower(_col(c))
    s = F.regexp_replace(s, r"[^a-z0-9\s\p{Z}\x{FEFF}-]", "")
    s = F.regexp_replace(s, WHITE_SPACE + "+", "-")
    return F.regexp_replace(s, "-+", "-")


def trim_white(c) -> Column:
    """Trim white space at both ends, Unicode spaces included."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


# Field rules shared by validation and table changes.
PHONE_PATTERN = r"^\+?[1-9][0-9]{0,15}\z"
SLUG_PATTERN = r"^[a-z0-9]+(?:-[a-z0-9]+)*\z"
EMAIL_PATTERN = r"^[^@\s\p{Z}]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}\z"
URI_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:[^\s\p{Z}]+\z"
