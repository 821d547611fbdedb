"""Reading, saving and joining steps that several operators share."""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.sources.storage import new_run_dir

# Bytes that end a word where words are runs of non-blank bytes.
BLANKS = b" \t\n\r\x0b\x0c"

# Lower-cases A-Z and blanks every ASCII byte but letters and digits, so that
# ``bytes.split`` yields words of ASCII letters, digits and non-ASCII characters.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() and b < 128 else 32 for b in range(128)
) + bytes(range(128, 256))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then neither repeat its work nor depend on executors that
    may be lost.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_worker_memory() -> None:
    """Drop the token cache that an earlier job may have left in this Python worker.

    Spark reuses workers, and a job without tokens has no use for it.
    """
    tokens = sys.modules.get("retailscope.llm.tokens")
    if tokens is not None:
        tokens.piece_cache.cache_clear()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words of letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def blank_separated_words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words between ASCII blanks."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def text_rows(batches, size: int = 256):
    """Small lists of (id, text) from Arrow batches of those two columns.

    A batch may hold many long texts; only ``size`` of them become Python
    strings at a time.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def salted_join(big: DataFrame, small: DataFrame, on: str, salts: int = 16, how: str = "left") -> DataFrame:
    """Equi-join in which one key may hold a large share of ``big``.

    Each key of ``small`` is repeated per salt, so the rows of a frequent key
    spread over ``salts`` tasks.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return big.withColumn("_salt", salt).join(spread, [on, "_salt"], how).drop("_salt")
