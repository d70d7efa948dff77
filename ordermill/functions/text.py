"""Text normalization for ids and names."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, translate, trim

# Maps each precomposed letter in the Latin Unicode blocks to its unaccented base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if len(unicodedata.normalize("NFD", letter)) > 1
}


def empty_to_null(column: str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(column, lit(""))


def normalize_id(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters. Other characters are unchanged."""
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)


def normalize_case_and_spaces(column: str) -> Column:
    """Lowercase, trim and collapse whitespace to single spaces. Accents are preserved."""
    return trim(regexp_replace(lower(column), r"[ \t\n\r]+", " "))


def normalize_text(column: str) -> Column:
    """Normalize like `normalize_case_and_spaces`, and strip accents, punctuation and symbols."""
    base_text = translate(
        lower(column), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    unaccented = regexp_replace(base_text, r"\p{M}+", "")
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))
