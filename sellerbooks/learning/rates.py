"""Multiplicative model for event rates, such as orders per click.

This is a Poisson model with a gamma prior on each effect, fitted from the coarsest grouping to the finest.
There is an effect for every product and campaign, so effects stay in DataFrames and are joined to the input
rather than collected into a coefficient vector.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions.totals import share_sum
from sellerbooks.operators.joins import Lookup
from sellerbooks.session import checkpoint


def with_learned_rate(
    df: DataFrame,
    events: str,
    exposure: str,
    priors: Mapping[tuple[str, ...], float],
    training_col: str,
) -> DataFrame:
    """Return the non-training rows with their predicted ``rate`` of events per unit of exposure.

    Args:
        events, exposure: SQL expressions, aggregated over training rows only.
        priors: Prior strength for each grouping, coarsest first: the expected event count at which a group's own
            data has the same weight as the coarser estimate. Unseen groups fall back to that estimate.
        training_col: Name of the boolean column that marks training rows. If there are none, the rate is null.
    """
    features = list(dict.fromkeys(column for keys in priors for column in keys))
    stats = checkpoint(
        df.groupBy(*features).agg(
            share_sum(f"double({events})", training_col).alias("events"),
            share_sum(f"double({exposure})", training_col).alias("exposure"),
        )
    )
    stats_lookup = Lookup(stats, features)
    global_rate = stats.select(
        F.try_divide(F.sum("events"), F.sum("exposure"))
    ).first()[0]
    stats = stats.withColumn("rate", F.lit(global_rate).cast("double"))
    for keys, prior in priors.items():
        effect = (F.sum("events") + prior) / (
            F.sum(F.col("exposure") * F.col("rate")) + prior
        )
        effects = Lookup(
            stats.groupBy(*keys).agg(effect.alias("effect")),
            keys,
            null_safe=keys,
            sized_by=stats_lookup,
        )
        stats = checkpoint(
            effects.join(stats)
            .withColumn("rate", F.col("rate") * F.col("effect"))
            .drop("effect")
        )
    rates = Lookup(
        stats.select(*features, "rate"),
        features,
        null_safe=features,
        sized_by=stats_lookup,
    )
    return rates.join(df.filter(~F.col(training_col)))
