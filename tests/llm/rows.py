"""Small made-up documents with odd rows, and plain Python versions of the word rules."""

import random
import re

from pyspark.sql import functions as F

SYLLABLES = ["the", "of", "ing", "er", "tion", "an", "ou", "ble", "st", "re", "ñó", "é"]


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n))


def odd_texts() -> list:
    """Null, empty, blank, short, repeated, nearly equal and very long texts; all invented."""
    base = sentence(1, 300)
    return [
        None, "", " \t\n ", "word", "Two WORDS", base, base, base.replace("the", "The", 3), base + " extra", sentence(2, 120),
        "all rights reserved. General  Public License! cc by-nc, CC-BY", "x" * 70_000, sentence(3, 30_000),
        "a<|endoftext|> b İx é́ 　 don't\x1c.", sentence(4, 40).upper(), "42 4.2 ²", base,
    ]


def documents(spark, texts: list):
    """A document table whose extra columns have names that operators use themselves."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.select(
        (F.col("doc_id") * 7 + 3).alias("doc_id"), "text", F.lit(None).cast("string").alias("lang"), F.lit("src").alias("source"),
        F.length("text").cast("long").alias("n_chars"), *[F.lit(1).alias(c) for c in ("word", "n", "place", "ids", "fingerprint", "item", "at")],
    ).repartition(3)


def ids(texts: list) -> dict:
    return {7 * i + 3: text for i, text in enumerate(texts)}


def lower(text) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def blank_separated(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))
