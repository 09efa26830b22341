"""Predict the accounting class of a settlement line from its content using naive Bayes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.session import checkpoint

# The signs of these amounts distinguish sales, refunds, fees and taxes regardless of the report's language.
_AMOUNT_FEATURE_COLUMNS = (
    "product_sales",
    "product_sales_tax",
    "other_transaction_fees",
    "other",
    "total",
)
_NUM_HASH_FEATURES = 1 << 15
_SMOOTHING = 0.001


def extract_line_features() -> Column:
    """Build feature terms for a typed line from its text, the presence of a SKU and order ID, and its amount signs.

    The description is only used when there is no SKU; otherwise it is a product title and does not predict the class.
    """
    line_type = "coalesce(lower(trim(type)), '')"
    fee = "if(sku IS NULL, lower(description), NULL)"
    signs = ", ".join(
        f"coalesce(int(sign({name})), 0)" for name in _AMOUNT_FEATURE_COLUMNS
    )
    null_flags = "int(sku IS NULL), int(order_id IS NULL)"
    return F.expr(f"""
        array_compact(array(
            'type:' || {line_type},
            concat_ws(' ', 'local type:', country, {line_type}),
            concat_ws(' ', 'type and fee:', {line_type}, {fee}),
            'fee:' || {fee},
            concat_ws(' ', 'references:', {null_flags}),
            concat_ws(' ', 'signs:', {signs})))""")


def suggest_classes(lines: DataFrame) -> DataFrame:
    """Train on the ``rule_class`` of lines marked ``training`` and predict a class for the remaining lines.

    Adds ``suggested_class`` and ``confidence``, which are null if the training set is empty. Many lines
    share the same terms, so both fitting and scoring operate on distinct term lists.
    """
    features_df = lines.withColumn("terms", extract_line_features())
    counts_df = checkpoint(
        features_df.groupBy("terms", "rule_class", "training").count()
    )
    train_df = counts_df.filter("training")
    scoring_df = features_df.filter("NOT training")
    if train_df.isEmpty():
        return scoring_df.selectExpr(
            "*", "string(NULL) AS suggested_class", "double(NULL) AS confidence"
        )

    indexer = StringIndexer(
        inputCol="rule_class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    classifier = NaiveBayes(weightCol="count", smoothing=_SMOOTHING)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="suggested_class", labels=indexer.labels
    )
    model = Pipeline(stages=[hashing_tf, classifier, label_converter]).fit(
        indexer.transform(train_df)
    )
    confidence = F.least(
        F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0)
    ).alias("confidence")
    distinct_terms_df = counts_df.filter("NOT training").select("terms").distinct()
    predictions_df = model.transform(distinct_terms_df).select(
        "terms", "suggested_class", confidence
    )
    return Lookup(checkpoint(predictions_df), ["terms"]).join(scoring_df)
