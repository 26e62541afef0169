"""Documents made up for the tests, with every odd case that the operators define."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int, item int"


def words(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeimnorstu", k=pick.randint(2, 7))) for _ in range(n))


def odd_documents(spark: SparkSession, n: int = 40) -> DataFrame:
    """Plain texts and NULL, empty, blank, very long, repeated and multilingual ones, with clashing column names."""
    texts = [words(k, 30 + 5 * k) for k in range(n)]
    texts += [None, "", " \t\n", "a", words(1, 60_000), texts[3], texts[3] + " more", "Ünï  cödé 漢字 😀\n\n x\u00a0y ", "<|endoftext|> z"]
    rows = [(k, t, "en", ("web", "books", None)[k % 3], len(t or ""), "r", 1, None) for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (7, "another text of an id that is taken", None, None, None, None, None, None),
             (None, "a text without an id", "en", "web", 20, None, None, 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
