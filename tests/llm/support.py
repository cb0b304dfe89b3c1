"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n",
    "one",
    "É é\xa0x\u2028y \0 😀",
    "a " * 300,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(random: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{random.randrange(vocabulary)}" for _ in range(num_words)]


def replace_random_words(
    random: Random, words: list[str], fraction: float
) -> list[str]:
    """Return a copy of ``words`` with approximately ``fraction`` of them replaced by random words."""
    return [
        f"x{random.randrange(10**6)}" if random.random() < fraction else word
        for word in words
    ]
