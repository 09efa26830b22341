"""Tests for the shuffle volume of settlement archive jobs when no table can be broadcast. All data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from sellerbooks.jobs import JOBS
from sellerbooks.operators.key_filter import MAX_WORDS, split_by_bloom_filter
from sellerbooks.schema import ORDER_CLASS, REFUND_CLASS
from tests.builders import make_timestamp, rules, write_data_folder

N_LINES = 2000
TEXT_LENGTH = 2000


def generate_wide_text(seed: int) -> str:
    return random.Random(seed).randbytes(TEXT_LENGTH // 2).hex()


def run_and_measure_shuffle(spark, job_name: str, data_dir: str) -> tuple[list, int]:
    """Run a job and return its rows and the number of shuffle bytes written."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    return (
        JOBS[job_name](spark, data_dir).collect(),
        get_shuffle_write_bytes() - bytes_before,
    )


@pytest.mark.parametrize("max_words", [1, 64, MAX_WORDS])
def test_bloom_filter_split_preserves_all_rows_at_any_saturation(spark, max_words):
    df = spark.range(3000)
    key_hash = F.xxhash64(F.expr("nullif(id % 1000, 0)"))
    splits = split_by_bloom_filter(
        df, key_hash, df.filter("id < 300").select(key_hash), max_words
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(3000))
    assert all(row_id % 1000 >= 300 for row_id in unmatched_ids)


def test_lines_without_duplicates_are_not_shuffled(spark, no_broadcast, tmp_path):
    lines = [{"description": generate_wide_text(i)} for i in range(N_LINES)]
    # The last two lines are not duplicates, but their hashes collide because hashing skips nulls.
    extra_lines = [
        lines[0],
        {**lines[0], "loaded_at": make_timestamp(1)},
        {"sku": "a"},
        {"description": "a", "loaded_at": make_timestamp(1)},
    ]
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark,
        "overlap_dedupe",
        write_data_folder(tmp_path, settlement_rows=lines + extra_lines),
    )
    expected = dict.fromkeys([*range(2, N_LINES + 1), N_LINES + 3, N_LINES + 4], 0) | {
        1: 1,
        N_LINES + 1: 1,
    }
    assert sorted((row.row_id, row.n_dropped) for row in rows) == sorted(
        expected.items()
    )
    assert shuffle_bytes < N_LINES * TEXT_LENGTH / 10


def test_orders_without_refunds_are_not_shuffled(spark, tmp_path):
    sales = [
        {
            "type": "Order",
            "order_id": generate_wide_text(i),
            "sku": "a",
            "product_sales": "5",
        }
        for i in range(N_LINES)
    ]
    refund = {**sales[0], "type": "Refund", "product_sales": "-5"}
    lines = [
        *sales,
        refund,
        {**refund, "loaded_at": make_timestamp(1)},
        {**refund, "order_id": "unknown"},
    ]
    type_rules = rules(Order=ORDER_CLASS, Refund=REFUND_CLASS)
    data_dir = write_data_folder(tmp_path, settlement_rows=lines, type_rules=type_rules)
    rows, shuffle_bytes = run_and_measure_shuffle(spark, "refund_order_match", data_dir)
    assert sorted((row.status, row.sold, row.refunded) for row in rows) == [
        ("full", 5, 5),
        ("no_order", 0, 5),
    ]
    assert shuffle_bytes < N_LINES * TEXT_LENGTH / 10
