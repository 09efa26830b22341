"""Format the statement for the accounting department, with Chinese labels and one column per pool."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.ledger import pool_name
from sellerbooks.operators.statement import build_statement
from sellerbooks.schema import FREIGHT_POOL, REFUND_POOL

# Column headers used in the accounting workbooks. Unlisted columns keep their English names.
LABELS = {
    "quantity": "数量",
    "product_sales": "产品收入",
    "product_sales_tax": "代收销售税",
    "shipping_credits": "运费收入",
    "shipping_credits_tax": "代收运费税",
    "gift_wrap_credits": "包装收入",
    "giftwrap_credits_tax": "代收包装税",
    "promotional_rebates": "销售折扣",
    "promotional_rebates_tax": "代收销售折扣税",
    "marketplace_withheld_tax": "市场预扣税",
    "fba_fees": "FBA配送费",
    "other_transaction_fees": "其他交易费用",
    "points_fees": "积分费",
    "other": "其他",
    "total": "合计",
    "order_total": "订单总额",
    "net_sales": "销售金额",
    "refund": "退款",
    "adjustment": "调整",
    "freight": "FBA运费",
}

# Column metadata key for the original pool name, since the header may be changed to avoid a collision.
_POOL = "pool"
# The empty name and the column names that published tables use internally.
_RESERVED_COLUMN_NAMES = ("", "part", "_cleared")


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a suffix to duplicate or reserved names. Pool names come from the data and can collide with other columns."""
    seen = set(_RESERVED_COLUMN_NAMES)
    unique_names = []
    for name in names:
        while name.lower() in seen:
            name += "_pool"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def list_pools(sums: DataFrame) -> list[str]:
    """Return the sorted pool names in the output of ``compute_statement_sums``. There is at most one per rule."""
    distinct_pools = (
        sums.dropna(subset="pool_class")
        .select(pool_name(F.col("pool_class")))
        .distinct()
    )
    return sorted(row[0] for row in distinct_pools.collect())


def get_dynamic_pool_columns(pools: Sequence[str]) -> dict[str, str]:
    """Map generated column names to the pools that have no fixed column, for use in ``build_statement``."""
    return {
        f"pool_{index}": pool
        for index, pool in enumerate(pools)
        if pool not in (FREIGHT_POOL, REFUND_POOL)
    }


def apply_column_labels(
    statement: DataFrame,
    pool_columns: Mapping[str, str],
    labels: Mapping[str, str] = LABELS,
) -> DataFrame:
    """Rename statement columns to their labels, and those from ``get_dynamic_pool_columns`` to their pool names."""
    headers = {**labels, **pool_columns}
    renames = zip(
        statement.columns,
        _deduplicate_column_names(
            headers.get(name, name) for name in statement.columns
        ),
    )
    pool_metadata = {name: {_POOL: pool} for name, pool in pool_columns.items()}
    return statement.select(
        *[
            F.col(name).alias(header, metadata=pool_metadata.get(name))
            for name, header in renames
        ]
    )


def list_labelled_pools(labelled: DataFrame) -> list[str]:
    """Return the pools that have a dynamic column in the output of ``apply_column_labels``, in column order."""
    return [
        field.metadata[_POOL] for field in labelled.schema if _POOL in field.metadata
    ]


def align_pool_columns(reference: DataFrame, labelled: DataFrame) -> DataFrame:
    """Align ``labelled`` to the columns of ``reference``, which has a superset of its pools. Missing pools get 0."""

    def get_column_keys(statement: DataFrame) -> list[tuple[bool, str]]:
        return [
            (_POOL in field.metadata, field.metadata.get(_POOL, field.name))
            for field in statement.schema
        ]

    positional_names = {
        key: f"_{index}" for index, key in enumerate(get_column_keys(labelled))
    }
    select_exprs = [
        positional_names.get(key, "0D") for key in get_column_keys(reference)
    ]
    return (
        labelled.toDF(*positional_names.values())
        .selectExpr(*select_exprs)
        .toDF(*reference.columns)
    )


def build_labelled_statement(
    sums: DataFrame,
    pools: Sequence[str] | None = None,
    labels: Mapping[str, str] = LABELS,
    legacy: bool = False,
) -> DataFrame:
    """Build a labelled statement with no nulls from stored or checkpointed ``compute_statement_sums`` output.

    By default every pool in the data gets a column. Passing ``pools`` keeps the schema stable across
    runs, with all remaining pools aggregated into ``other_overhead``.
    """
    pool_columns = get_dynamic_pool_columns(
        list_pools(sums) if pools is None else pools
    )
    statement = build_statement(sums, pool_columns, legacy)
    return apply_column_labels(
        statement.drop("other_overhead") if pools is None else statement,
        pool_columns,
        labels,
    )
