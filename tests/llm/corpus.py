"""Small test corpora. All text is synthetic, generated from the syllables of invented languages."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.operators.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

SYLLABLES = {
    "north": "ka ri sto ven dul fjo rn hel gar bry".split(),
    "south": "ma lí ño que za pe dó cu ia xo".split(),
    "east": "ми ра ло ст ве ка ны до жи пу".split(),
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate deterministic pseudo-random text with one to four syllables per word."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Null and duplicate IDs, a duplicate row, null and blank texts, special characters and a long text.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "north"),
    (3, " \t\r\n", "north"),
    (None, generate_text(1, 90), "north"),
    (None, generate_text(2, 90, "south"), "south"),
    (4, generate_text(3, 90), "north"),
    (4, generate_text(3, 90), "north"),
    (4, generate_text(4, 90, "east"), None),
    (
        -(2**63),
        "ÉTÉ İz\u00a0naïve\x00nul \x1c\u2003 数据 🙂\U0010ffff it's  1,234.5!",
        "north",
    ),
    (2**63 - 1, generate_text(5, 20_000), "north"),
    (5, "a" * 3_000, "south"),
    (6, "Two words", "north"),
]


def documents_from_rows(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from (doc_id, text, lang) rows."""
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def documents_from_texts(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of single-language documents with sequential IDs starting at 0."""
    return documents_from_rows(
        spark,
        [(doc_id, text, "north") for doc_id, text in enumerate(texts)],
        partitions,
    )


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus one with a dotted name, each set to its own name as a literal."""
    return docs.withColumns({name: lit(name) for name in (*names, "a.b")})


def normalize_rows(rows) -> list[tuple]:
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
