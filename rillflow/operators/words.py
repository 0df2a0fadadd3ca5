"""Tokenising and counting words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.text import space_tokens


def tokenize_words(df: DataFrame, col: str = "value", keep=()) -> DataFrame:
    """One row per space-separated token (``word``); null texts give no row."""
    return df.select(*keep, F.explode(space_tokens(col)).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each distinct token; case-sensitive, punctuation kept."""
    return tokenize_words(df, col).groupBy("word").count()
