"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.frames import join_lookup, temp_column_name, settle
from sellerbooks.llm.text import words
from sellerbooks.operators.running_totals import with_running_totals

# Each pass usually closes most of the remaining gap. The first already gets within half a document of the target.
_FILL_PASSES = 8


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    sources = (
        docs.select(F.col(source_col).alias("source"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    ranked = with_running_totals(
        settle(sources), [], [F.asc_nulls_last("source")], ["one"]
    )
    weight_index = ((F.col("running_one") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column computed from each source's ``weight`` and ``source_size``.

    The budget is allocated by weight. Allocations are capped at ``max_epochs`` times the source size, and the excess
    is redistributed until no source exceeds its cap. Any budget beyond the sum of the caps is left unallocated.
    """
    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * max_epochs
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        n_capped, capped_total, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, (budget - (capped_total or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _fill_once(candidates: DataFrame) -> DataFrame:
    """Run one greedy sampling pass per source.

    Returns the hash range of candidates that fit the gap (``stretch``), the remaining ``gap``, and the first
    candidate that overflows it (``straddler``).
    """
    # A struct key is never null, so documents with a null source are summed like any others.
    totals = with_running_totals(
        candidates.withColumn("group", F.struct("source")),
        ["group"],
        ["draw"],
        ["words"],
    )
    fits_gap = F.col("running_words") <= F.col("gap")
    doc_hash, size, selected_words = (
        F.when(fits_gap, F.col(name)) for name in ("draw", "size", "words")
    )
    return totals.groupBy("source").agg(
        F.struct(
            F.min(doc_hash).alias("first"),
            F.max(doc_hash).alias("last"),
            F.max(size).alias("longest"),
        ).alias("stretch"),
        (F.max("gap") - F.sum(selected_words.otherwise(0))).alias("gap"),
        F.min(F.when(~fits_gap, F.struct("draw", "size", "words"))).alias("straddler"),
    )


def _fill_gaps(doc_sizes: DataFrame, gaps: DataFrame) -> DataFrame:
    """Sample documents from each source so that their word counts sum to its ``gap``, within ``slack``.

    Documents are selected in order of their seeded hash (``draw``). The one that overflows the gap is skipped, and
    the next pass continues with those that still fit. Finally, the smallest overflowing document is added if that
    reduces the error.

    The sample is stored as a few hash ranges (``stretches``), each covering the documents from ``first`` to ``last``
    with at most ``longest`` words. It can therefore be applied without a document-level join or shuffling any text.
    """
    join_keys = {"source": F.col("source")}
    sizes_by_hash = doc_sizes.groupBy("source", "draw").agg(
        F.max("size").alias("size"), F.sum("size").alias("words")
    )
    candidates = settle(join_lookup(sizes_by_hash, gaps, join_keys).filter("gap > 0"))
    pass_results = []
    for _ in range(_FILL_PASSES):
        pass_results.append(settle(_fill_once(candidates)))
        remaining = join_lookup(candidates, pass_results[-1].drop("stretch"), join_keys)
        remaining = remaining.filter(
            "gap > slack AND draw > straddler.draw AND size <= gap"
        )
        candidates = settle(remaining.drop("straddler"))
        if candidates.isEmpty():
            break
    extra_range_sql = "if(spare.words < 2 * gap, struct(spare.draw AS first, spare.draw AS last, spare.size AS longest), NULL)"
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("source")
        .agg(
            F.expr(
                "collect_list(stretch) FILTER (WHERE stretch.first IS NOT NULL) AS stretches"
            ),
            F.min("gap").alias("gap"),
            F.expr(
                "min_by(straddler, (straddler.words, straddler.draw)) FILTER (WHERE straddler IS NOT NULL) spare"
            ),
        )
        .selectExpr(
            "source",
            f"array_compact(array_append(stretches, {extra_range_sql})) AS stretches",
        )
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (words across all copies).

    Every document is included once per full epoch of its source. The remaining fractional epoch is sampled in a seeded
    order, skipping documents that no longer fit. A source with enough short documents gets within ``tolerance`` of its
    target, and any other within half a document, regardless of input partitioning.

    Null text has zero words, and null is a valid source. Rows with the same id and text are all counted and get the
    same number of copies. Empty input returns an empty result. Texts are never truncated.

    Args:
        docs: The corpus.
        weights: ``source`` and ``weight``. Duplicates are summed; sources without a positive weight are excluded.
        budget_share: The size of the mixture, as a fraction of the corpus word count.
        max_epochs: The maximum number of copies of a document.
        seed: The seed for sampling fractional epochs.
        id_col: The document id column.
        text_col: The text column.
        source_col: The source column.
        tolerance: The relative error from a source's target at which the search for shorter documents stops.
    """
    size = F.size(words(text_col)).cast("long")
    doc_hash = F.xxhash64(F.lit(seed), id_col, text_col)
    doc_sizes = settle(
        docs.select(
            F.col(source_col).alias("source"),
            size.alias("size"),
            doc_hash.alias("draw"),
        )
    )
    join_keys = {"source": F.col("source")}
    sources = settle(
        join_lookup(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            settle(
                weights.groupBy("source").agg(
                    F.sum("weight").cast("double").alias("weight")
                )
            ),
            join_keys,
            lambda match: {"weight": F.greatest(match["weight"], F.lit(0.0))},
        )
    )
    corpus_size = sources.select(F.sum("source_size")).first()[0] or 0
    # Round to the nearest full epoch, then add or drop documents. Either way, half of them remain to choose from.
    residual = F.col("target") - F.col("epochs") * F.col("source_size")
    plans = (
        water_fill(sources, budget_share * corpus_size, max_epochs)
        .withColumn(
            "epochs",
            F.expr("CAST(coalesce(rint(try_divide(target, source_size)), 0) AS int)"),
        )
        .withColumn("step", F.signum(residual).cast("int"))
    )
    gaps = plans.select(
        "source",
        F.abs(residual).alias("gap"),
        (F.col("target") * tolerance).alias("slack"),
    )
    plans = settle(join_lookup(plans, settle(_fill_gaps(doc_sizes, gaps)), join_keys))
    size_col = temp_column_name()

    def build_plan_columns(plan: Column) -> dict[str, Column]:
        doc_size = F.col(size_col)
        is_sampled = F.exists(
            plan["stretches"],
            lambda r: doc_hash.between(r["first"], r["last"])
            & (doc_size <= r["longest"]),
        )
        copies = plan["epochs"] + F.when(is_sampled, plan["step"]).otherwise(0)
        return {
            "size": doc_size,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies,
        }

    docs_with_size = docs.withColumn(size_col, size)
    planned_docs = join_lookup(
        docs_with_size, plans, {"source": F.col(source_col)}, build_plan_columns
    ).drop(size_col)
    return planned_docs.withColumn("taken", F.col("copies") * F.col("size"))


def repeat_documents(planned_docs: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mixture`` into one row per copy, numbered by a zero-based ``epoch``."""
    return planned_docs.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
