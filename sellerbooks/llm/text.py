"""Column expressions for word splitting, text hashing and URL parsing. Null texts are treated as empty."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_hash(text: Column | str) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash, used as a compact key in shuffles."""
    return F.unhex(F.substring(F.sha2(or_empty(text), 256), 1, 32))


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is no ``://``."""
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)
