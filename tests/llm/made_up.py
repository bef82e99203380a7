"""Synthetic test corpora, including junk text and deliberately unusual characters."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block count digest end folder found ids kept key label length level place score size start tail tile word"
).split()
SYLLABLES = "ba ke li mo nu ra se ti vo zu än".split()
LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(LOWER_A_TO_Z))


def generate_prose(rng: random.Random, num_words: int, longest_word: int = 4) -> str:
    """Generate lines of random synthetic words, each line ending in a full stop."""
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, longest_word)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 17]).capitalize() + "."
        for start in range(0, num_words, 17)
    )


def make_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(7)
    base_texts = {
        doc_id: generate_prose(rng, rng.randint(20, 150)) for doc_id in range(30)
    }
    return base_texts | {
        -(2**63): "the smallest id",
        -5: None,
        31: "",
        32: " \t\r\n\x0b\f ",
        33: "One",
        34: base_texts[3],
        35: base_texts[3].upper(),
        36: "no break ÄÖ äö É ́x \U0001f600\U000e0041 中文 ΑΣ Σ it's x \x00 \x1f <|endoftext|>",
        37: "again " * 3000,
        38: "x" * 5000,
        39: generate_prose(rng, 12_000),
        2**63 - 1: "  the  largest   id\n\n",
    }


def documents(
    spark: SparkSession, texts: dict[int, str | None], lang: str | None = "en"
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array(list(texts), pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
        }
    )
    metadata = {
        "lang": F.lit(lang).cast("string"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text"),
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(metadata)


def add_input_noise(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add duplicate rows, a null-id row and columns with conflicting names, none of which should affect results."""
    null_id_df = df.filter(F.col(id_col) == 1).withColumn(
        id_col, F.lit(None).cast("bigint")
    )
    noisy_df = (
        df.union(df.filter(F.col(id_col).isin(2, 3, 31))).union(null_id_df).coalesce(3)
    )
    return noisy_df.withColumns(
        {name: F.create_map(F.lit("a"), F.lit(1)) for name in CLASHING_COLUMNS}
    )
