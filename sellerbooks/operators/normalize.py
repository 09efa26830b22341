"""Parse raw settlement text into typed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions.amounts import parse_local_amount
from sellerbooks.functions.text import (
    asian_charsets,
    repair_shift_jis_mojibake,
    trim_end,
)
from sellerbooks.schema import SETTLEMENT_MEASURES


def parse_settlement_text(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Parse the measure columns present in ``df`` as monetary amounts and right-trim the description."""
    columns = df.columns
    parsed_cols = {
        name: parse_local_amount(name, legacy=legacy)
        for name in SETTLEMENT_MEASURES
        if name in columns
    }
    if "description" in columns:
        parsed_cols["description"] = trim_end(F.col("description"))
    return df.withColumns(parsed_cols)


def repair_japanese_rows(df: DataFrame) -> DataFrame:
    """Repair the type and description of archived JP lines, whose Shift_JIS text was decoded as GBK."""
    with asian_charsets(df.sparkSession):
        return df.withColumns(
            {
                name: F.when(
                    F.col("country") == "JP", repair_shift_jis_mojibake(F.col(name))
                ).otherwise(F.col(name))
                for name in ("type", "description")
            }
        )


def normalize_settlements(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Repair the encoding of archived lines and parse their amounts. Catalyst prunes the work for unused columns."""
    return parse_settlement_text(repair_japanese_rows(df), legacy)
