"""Small document tables made up for the tests, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

# NULL and empty texts, white space only, repeated rows, and white space outside ASCII.
ODD = [
    (None, "a row without an id"),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one two"),
    (4, "one two"),
    (5, "a  b   c　d \x1c e  "),
    (6, "\n  It's THE end… «of» it  all"),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows as documents, with extra columns whose names clash with those of results."""
    wide = [(*row, "x", 7) for row in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, component string, n_words int")


def prose(seed: int, words: int, vocabulary: int = 5000) -> list[str]:
    """Random made-up words."""
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]


def edited(words: list[str], every: int, seed: int) -> list[str]:
    """A copy with about one word in ``every`` replaced."""
    pick = random.Random(seed)
    return [f"e{pick.randrange(10**6)}" if pick.randrange(every) == 0 else w for w in words]
