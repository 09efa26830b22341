"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the input
columns. Nulls, ties and duplicate rows are handled as documented by each operator, texts are never truncated, and
every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.llm import jobs
from sellerbooks.llm.mixing import assign_cyclic_weights, plan_mixture, repeat_documents
from sellerbooks.llm.piece_codec import with_piece_ids
from sellerbooks.llm.piece_model import load_piece_model
from sellerbooks.llm.quality import drop_low_quality
from sellerbooks.llm.simhash import drop_simhash_duplicates
from sellerbooks.llm.suffix_dedup import remove_spans_as_text, with_repeated_spans
from sellerbooks.session import resolve_work_dir

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _get_passthrough_aliases(docs: DataFrame) -> list[str]:
    """Return the column names, aliasing extra columns to avoid collisions with those an operator adds."""
    return [
        name if name in _DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources whose documents mostly fail the quality rules."""
    return drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_simhash_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur earlier in the corpus, and drop documents that become empty as a result."""
    aliases = _get_passthrough_aliases(docs)
    spans = F.col("repeated_spans")
    first_span_length = F.get(spans, 0)["end"] - F.get(spans, 0)["start"]
    return (
        with_repeated_spans(docs.toDF(*aliases), jobs.REPEAT_BYTES)
        .filter((F.size(spans) == 0) | (first_span_length < F.octet_length("text")))
        .withColumn("text", remove_spans_as_text("text", spans))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*aliases)
        .toDF(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count."""
    aliases = _get_passthrough_aliases(docs)
    mixture_plan = plan_mixture(
        docs.toDF(*aliases), assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )
    return repeat_documents(mixture_plan).select(*aliases).toDF(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and token count, ``n_tokens``."""
    encoded = with_piece_ids(
        docs, load_piece_model(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL_FILE))
    )
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each output as Parquet to a new directory for the next stage to read."""
    docs = jobs.read_documents(spark, sf_dir)
    work_dir = resolve_work_dir(spark, output_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
