"""Charset decoding, whitespace trimming and text normalization."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sellerbooks.session import settings

UTF_8 = "UTF-8"
GBK = "GBK"
SHIFT_JIS = "Shift_JIS"

# Invalid or unmapped bytes decode to the replacement character or a private-use character.
_UNDECODABLE = r"[\uFFFD\uE000-\uF8FF]"

# Substrings that mark a product model variant, in removal order.
MODEL_VARIANT_MARKS = ("\t", "-New")

_CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_charset_lock = threading.RLock()


@contextmanager
def asian_charsets(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings required by ``decode_gbk``, ``decode_shift_jis`` and ``repair_shift_jis_mojibake``.

    Spark captures these settings when an expression is added to a DataFrame, so the DataFrame can
    be evaluated after the ``with`` block exits.
    """
    with _charset_lock, settings(spark, _CHARSET_SETTINGS):
        yield


def _null_if_undecodable(text: Column) -> Column:
    return F.get(
        F.filter(F.array(text), lambda decoded: ~decoded.rlike(_UNDECODABLE)), 0
    )


def decode_gbk(content: Column) -> Column:
    """Decode bytes as GBK; return null if they are invalid."""
    return _null_if_undecodable(F.decode(content, GBK))


def decode_shift_jis(content: Column) -> Column:
    """Decode bytes as Shift_JIS; return null if they are invalid.

    Unlike other decoders, Java maps the long dash to U+2014; it is restored to U+2015 to match the rules.
    """
    return _null_if_undecodable(
        F.replace(F.decode(content, SHIFT_JIS), F.lit("\u2014"), F.lit("\u2015"))
    )


def repair_shift_jis_mojibake(text: Column) -> Column:
    """Repair Shift_JIS text that was wrongly decoded as GBK. Unrecoverable text is returned unchanged."""
    original_bytes = F.encode(text, GBK)
    is_lossless = F.decode(original_bytes, GBK) == text
    return F.coalesce(F.when(is_lossless, decode_shift_jis(original_bytes)), text)


def trim_end(text: Column) -> Column:
    """Remove trailing Unicode whitespace; ``rtrim`` only removes ASCII spaces."""
    has_trailing_whitespace = F.substring(text, -1, 1).rlike(r"(?U)\s")
    return F.when(
        has_trailing_whitespace, F.regexp_replace(text, r"(?U)(?<!\s)\s++\z", "")
    ).otherwise(text)


def normalize_model(model: Column) -> Column:
    """Normalize a product model by removing its variant markers."""
    for marker in MODEL_VARIANT_MARKS:
        model = F.replace(model, F.lit(marker))
    return model
