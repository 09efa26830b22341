"""Predict the product model that a campaign name fragment refers to.

The classifier is a decision list (Yarowsky, 1994). Each feature, such as a letter prefix or an initial plus a
number, maps to its most frequent product model and a reliability score. Features are learned both per account
and globally, because ``SW889`` is ambiguous across the catalog but rarely within one account's products.
Each feature votes for a single model, so the cost is linear in the number of names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.schema import ACCOUNT_KEY
from sellerbooks.session import checkpoint

# A code such as SWCNZX330 and its common abbreviations: SWCNZX, SWCNZX_30, NZX330, SW330, S330, 330.
_FEATURES_SQL = """
    array_compact(array(
        'code:' || letters || digits,
        'series:' || nullif(letters, ''),
        'ending:' || nullif(letters, '') || nullif(right(digits, 2), ''),
        'tail:' || right(letters, 3) || nullif(digits, ''),
        'initials:' || left(letters, 2) || nullif(digits, ''),
        'initial:' || left(letters, 1) || nullif(digits, ''),
        'number:' || nullif(digits, '')))"""


def _extract_features(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each text into hashed features, both global and account-scoped if the row has an account."""
    codes = F.array_distinct(
        F.regexp_extract_all(F.upper("text"), F.lit(r"\pL*_?\d+|\pL+"), 0)
    )
    feature_hashes = F.array_distinct(
        F.array(F.xxhash64("clue"), F.xxhash64("clue", *ACCOUNT_KEY))
    )
    return (
        df.withColumn("code", F.explode(codes))
        .withColumn("letters", F.regexp_extract("code", r"^\pL*", 0))
        .withColumn("digits", F.regexp_extract("code", r"\d*$", 0))
        .withColumn("clue", F.explode(F.expr(_FEATURES_SQL)))
        .select(*passthrough_cols, F.explode(feature_hashes).alias("clue"))
    )


def fit_decision_list(train_df: DataFrame) -> Lookup:
    """Fit the decision list to distinct rows of ``country``, ``account``, ``text`` and ``model_no``."""
    counts = (
        _extract_features(train_df, ["model_no"]).groupBy("clue", "model_no").count()
    )
    best = counts.groupBy("clue").agg(
        F.expr("max(struct(count, model_no)) AS best"), F.sum("count").alias("seen")
    )
    # Smooth with a pseudocount of 0.5 so that a feature seen only once does not get a reliability of 1.
    rules = best.selectExpr(
        "clue",
        "best.model_no AS suggested_model",
        "best.count / (seen + 0.5D) AS reliability",
    )
    return Lookup(checkpoint(rules), ["clue"])


def suggest_models(
    df: DataFrame, keys: Sequence[str], decision_list: Lookup
) -> DataFrame:
    """Return ``suggested_model`` and ``confidence`` for each key whose ``text`` has a known feature.

    Each feature's vote is weighted by its odds of being correct. Confidence is the top model's share of the
    votes, with one extra vote reserved for an unseen model.
    """
    votes = (
        decision_list.join(_extract_features(df, keys), "inner")
        .groupBy(*keys, "suggested_model")
        .agg(F.expr("round(sum(reliability / (1 - reliability)), 9)").alias("odds"))
    )
    best = votes.groupBy(*keys).agg(
        F.expr("max(struct(odds, suggested_model)) AS best"),
        F.sum("odds").alias("votes"),
    )
    return best.selectExpr(
        *keys, "best.suggested_model", "best.odds / (votes + 1) AS confidence"
    )
