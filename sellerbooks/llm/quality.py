"""Rule-based quality filters for documents, and for hosts based on their documents' failure rate.

The failure rate of a host with few documents is noisy, so each host's rate is shrunk towards the corpus mean using
a beta prior fitted to all hosts (empirical Bayes). Uses only DataFrame operations.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.frames import (
    join_lookup,
    let,
    temp_column_name,
    settle,
    with_struct_fields,
)
from sellerbooks.llm.text import WORD, or_empty, text_hash, words

# Base rules: a failing document is rejected regardless of its host.
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Additional rules: failures only count towards the host's failure rate.
SYMBOL = r"[#*$%&|<>]"
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
MEAN_WORD_LENGTHS = (2, 20)

# Bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)
# Mask for the low bits of an n-gram hash, which are overwritten with its start position.
_START_BITS = (1 << 31) - 1


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def filter_by_keys(keys: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: keys[i].isin(F.get(keys, i - 1), F.get(keys, i + 1)),
            )

        return let(F.transform(sorted_entries, key_fn), filter_by_keys)

    return let(F.sort_array(entries), find_adjacent_duplicates)


def _repeated_window_starts(all_words: Column) -> Column:
    """Return the start positions of repeated n-grams. Candidates are prefiltered by hash, then compared as text."""

    def combine_hashes(hashes: Column, width: int) -> Column:
        shifted = F.slice(hashes, width + 1, F.size(hashes))
        return F.transform(
            shifted,
            lambda next_hash, i: hashes[i].bitwiseXOR(
                F.shiftrightunsigned(next_hash, width)
            ),
        )

    def format_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(_START_BITS).cast("int")
        return F.concat_ws(
            "\n",
            F.concat_ws(" ", *[all_words[start + i] for i in range(REPEAT_WINDOW)]),
            start,
        )

    hashes = F.transform(all_words, lambda word: F.xxhash64(word))
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(combine_hashes, width=1 << step))
    packed = F.transform(
        hashes, lambda value, start: value.bitwiseAND(~_START_BITS).bitwiseOR(start)
    )
    candidates = F.transform(
        _find_duplicate_entries(packed, lambda entry: entry.bitwiseAND(~_START_BITS)),
        format_ngram,
    )
    duplicates = _find_duplicate_entries(
        candidates, lambda entry: F.substring_index(entry, "\n", 1)
    )
    return F.sort_array(
        F.transform(
            duplicates, lambda entry: F.substring_index(entry, "\n", -1).cast("int")
        )
    )


def _count_words_in_windows(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _compute_text_stats(text: Column) -> Column:
    def build_stats(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                _repeated_window_starts(all_words), _count_words_in_windows
            ),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda all_words: let(
            lines_with_words, lambda lines: build_stats(all_words, lines)
        ),
    )


def with_rule_failures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add statistics and rule failure flags computed over each full text. Null text is treated as empty and fails.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines containing a word),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram).
    ``base_failed`` flags text that is too short or too repetitive; ``rule_failed`` flags text that fails any rule.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    rule_failed = (
        base_failed
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * n_words)
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
        | ~F.col("word_chars").between(
            *[length * n_words for length in MEAN_WORD_LENGTHS]
        )
    )
    docs_with_stats = with_struct_fields(docs, _compute_text_stats(or_empty(text_col)))
    return docs_with_stats.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta for the hosts' failure rates using the beta-binomial method of moments.

    ``hosts`` must have ``n_docs`` and ``n_failed``. The prior has maximum strength if hosts show no overdispersion,
    and minimum strength if between-host variance cannot be estimated, for example with a single host.
    """
    n_hosts, n_docs, n_failed, failed_squares, size_squares = hosts.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_failed, 2) / n_docs)",
        "sum(pow(n_docs, 2))",
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTHS
    mean, strength = n_failed / n_docs, min_strength
    size_factor = n_docs - size_squares / n_docs - (n_hosts - 1)
    if 0 < mean < 1 and n_hosts > 1 and size_factor > 0:
        overdispersion = (failed_squares - n_failed * mean) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        strength = (
            min(max(size_factor / overdispersion - 1, min_strength), max_strength)
            if overdispersion > 0
            else max_strength
        )
    return mean * strength, (1 - mean) * strength


def with_host_verdicts(
    checked_docs: DataFrame, host_col: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to the output of ``with_rule_failures``.

    A document is kept unless it fails a base rule or its host's smoothed rate exceeds ``max_failure_rate``; a rate
    equal to the threshold passes. Null hosts are grouped together, and duplicate rows are each counted. Empty input
    returns an empty result. ``checked_docs`` is read twice, so materialise it first with ``settle`` if the texts are
    no longer needed.
    """
    hosts = settle(
        checked_docs.groupBy(F.col(host_col).alias("host")).agg(
            F.count("*").alias("n_docs"), F.count_if("rule_failed").alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    host_rates = hosts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_rejected"),
    )
    return join_lookup(checked_docs, host_rates, {"host": F.col(host_col)}).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_rejected")
    )


def drop_low_quality(
    docs: DataFrame,
    host_col: str = "source",
    max_failure_rate: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_host_verdicts`` marks as kept, with only their original columns.

    The results are joined back to the texts, which is much cheaper than evaluating the rules a second time.
    """
    join_keys = {"key": text_hash(text_col), "host": F.col(host_col)}
    checked_docs = with_rule_failures(
        docs.select(*join_keys.values(), text_col).toDF(*join_keys, "text")
    )
    checked_docs = settle(checked_docs.select(*join_keys, "base_failed", "rule_failed"))
    rejected = (
        with_host_verdicts(checked_docs, "host", max_failure_rate)
        .filter("NOT kept")
        .select(*join_keys, "kept")
    )
    keep_col = temp_column_name()
    flagged = join_lookup(
        docs,
        settle(rejected.distinct()),
        join_keys,
        lambda match: {keep_col: match.isNull()},
        grows=True,
    )
    return flagged.filter(F.col(keep_col)).drop(keep_col)
