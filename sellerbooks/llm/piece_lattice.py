"""Segment words into SentencePiece pieces using joins and a fold.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches form the edges
of the word's lattice, and the Viterbi algorithm runs over them as a higher-order ``aggregate``.

In a unigram model, the best path has the highest total score. In a BPE model, scores are merge priorities and their
sum is meaningless. The best edge ending at a position is instead the longest one that BPE merges would produce, as
determined by the best paths to earlier positions. Both model types give the same ids as the SentencePiece library.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.piece_model import PieceModel
from sellerbooks.session import get_shuffle_partitions

# Each word explodes into dozens of edges, so words need more partitions than other rows.
_TASKS_PER_PARTITION = 3

# For each position, both folds return the index of the last edge on the best path to it.
_BEST_BY_SCORE = """
    aggregate(
        transform(edges, (edge, number) -> struct(number, edge.start, edge.end, edge.score)),
        CAST(array() AS array<struct<number: int, score: float>>),
        (best, edge) -> IF(
            size(best) < edge.end OR {score} > best[edge.end - 1].score,
            array_append(slice(best, 1, edge.end - 1), struct(edge.number, {score} AS score)),
            best),
        best -> best.number)""".format(
    score="coalesce(get(best, edge.start - 1).score, 0F) + edge.score"
)

# A piece is formed by a final merge at its split point (``seam``). That merge applies unless, on the best path to the
# split point, an earlier merge already crossed the piece's start. Ties go to the leftmost merge.
_BEST_BY_MERGES = """
    aggregate(
        sequence(0, size(edges) - 1),
        CAST(array() AS array<int>),
        (best, number) -> IF(
            size(best) < {edge}.end AND (
                {edge}.seam = {edge}.start OR {edge}.start = {before}.start
                OR {edge}.score > get({before}.joined_at, {edge}.start - {before}.start - 1)),
            array_append(best, number),
            best))""".format(
    edge="edges[number]", before="edges[best[edges[number].seam - 1]]"
)

_BACKTRACK = """
    aggregate(
        reverse({best}),
        CAST(array() AS array<int>),
        (path, number) -> IF(
            size(path) = 0 OR edges[number].end = edges[path[0]].start, array_prepend(path, number), path))"""

# Byte fallback: an out-of-vocabulary character is encoded as its UTF-8 bytes.
_IDS = """
    flatten(transform({path}, number -> IF(
        edges[number].id IS NOT NULL,
        array(edges[number].id),
        transform(
            regexp_extract_all(hex(substring(word, edges[number].end, 1)), '..', 0),
            digits -> {first_byte_id} + CAST(conv(digits, 16, 10) AS int)))))"""

# SentencePiece scores an out-of-vocabulary character this far below a unigram model's minimum score.
_UNKNOWN_PENALTY = 10


def with_lattice(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``edges``: the pieces in each word, sorted by end and then start. Words must be distinct and non-empty."""
    spark = words.sparkSession
    max_len = max(map(len, model.table["piece"].to_pylist()))
    unknown_score = F.lit(
        min(model.table["score"].to_pylist()) - _UNKNOWN_PENALTY
    ).cast("float")
    substrings = (
        words.repartition(get_shuffle_partitions(spark) * _TASKS_PER_PARTITION, "word")
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.greatest(F.col("end") - max_len, F.lit(0)), F.col("end") - 1
                )
            ),
        )
        .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    )
    score = F.coalesce("score", unknown_score).alias("score")
    edge = F.struct(
        "end",
        "start",
        F.expr("start + coalesce(seam, 0) AS seam"),
        "id",
        score,
        "joined_at",
    )
    # The piece table is safe to broadcast: its size depends on the model file, not on the corpus.
    return (
        substrings.join(
            F.broadcast(spark.createDataFrame(model.table)), "piece", "left"
        )
        .filter("id IS NOT NULL OR end - start = 1")
        .groupBy(*words.columns)
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )


def with_best_path(lattices: DataFrame, model: PieceModel) -> DataFrame:
    """Replace each word's ``edges`` with the piece ``ids`` on its best path."""
    path = _BACKTRACK.format(best=_BEST_BY_MERGES if model.is_bpe else _BEST_BY_SCORE)
    return lattices.withColumn(
        "ids", F.expr(_IDS.format(path=path, first_byte_id=model.first_byte_id))
    ).drop("edges")
