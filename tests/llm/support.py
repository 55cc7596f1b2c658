"""Synthetic text and DataFrame builders for the corpus tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Edge cases: null or blank text, a null id, non-Latin scripts, a duplicate id, a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n\r"),
    (9004, "one"),
    (None, "A text without an id."),
    (9005, "Grüße aus Köln 😀 日本語のテキスト x y\x00z."),
    (9006, "Two texts share this id."),
    (9006, "And here is the other."),
    (9007, "This row comes twice."),
    (9007, "This row comes twice."),
]

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "salt document lines spans key block root bucket shingles page host path kept score item "
    "start ids features original digest n a b"
).split()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate one line of synthetic sentences. Different seeds share words but no phrases."""
    rng = random.Random(seed)
    syllables = "an ber co den el fa gor hi lun mo ne pra ri sto tu ve".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [" ".join(words[i : i + 9]).capitalize() for i in range(0, n_words, 9)]
    return ". ".join(sentences) + "."


def perturb_text(text: str, seed: int, fraction: float) -> str:
    """Replace approximately ``fraction`` of the words in ``text`` with random tokens."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(10**6)}" if rng.random() < fraction else word
        for word in text.split(" ")
    )


def documents(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and add ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def create_pages_df(spark: SparkSession, rows: list) -> DataFrame:
    return documents(spark, rows, "page_id long, url string, html string")


def has_python_operator(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
