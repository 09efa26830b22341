"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_SYLLABLES = "th er an in on ré ç ü ión ble ou ing the 語 ж".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two WORDS",
    "two words",
    "  leading,   inner and trailing  ",
    "it's they're 'quoted' don't'll ''s",
    "a<|endoftext|>b  <|endoftext|> c<|endoftext|><|endoftext|>.<|endof <s> </s> <unk>",
    "no\u00a0break \u00a0 thin\u2009space\u3000wide \u0085next \x1c\x00 control",
    "😀😀 👩\u200d💻 e\u0301 ÉÈ 日本語のテキスト ①²½ \U0001e4d0a Ꟁb \U000e0001",
    "12345 3.14 1,000 x86_64 #*$%&|<> ----------------------------------------",
    "x" * 3000,
    "ab " * 500,
    " " * 47 + "indented\n" * 9 + " " * 300,
]

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "word",
    "node",
    "bytes",
    "draw",
    "row",
    "component",
    "group",
    "slots",
    "a.b",
    "with space",
)


def make_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no long passage with text from another seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice(("\n", ". ", ", ", *[" "] * 12)) for word in words
    ).strip()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect the rows and assert that the conflicting columns passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert len(set(df.columns)) == len(df.columns)
    return rows
