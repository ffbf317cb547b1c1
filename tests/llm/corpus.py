"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.sources.literals import create_local_df

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "da",
    "pe",
    "gu",
    "zi",
    "ba",
    "fo",
]


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(
    spark,
    rows: list[tuple],
    schema: str = "doc_id long, text string",
    clashing: str = "",
) -> DataFrame:
    """Create a three-partition DataFrame, adding a column per name in `clashing` to test name collisions."""
    extra_columns = {name: F.lit("extra") for name in clashing.split()}
    return (
        create_local_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
    )
