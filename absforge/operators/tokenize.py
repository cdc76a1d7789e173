"""Tokenized article text: the table every later step of the dataset build reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from absforge.functions import text as tx


def tokenize_articles(articles: DataFrame, abbreviations: Sequence[str],
                      normalized: bool = True) -> DataFrame:
    """Add processed_abstract and processed_full_text: lowercased word tokens with the six
    structure markers kept whole. A JVM-only projection (no Python worker).

    Extracted abstracts and full texts are single-spaced already, so white space is not
    normalized again unless ``normalized=False`` (for text from elsewhere).
    """
    return articles.withColumns({
        "processed_abstract": tx.tokenize(F.col("abstract"), abbreviations, normalized),
        "processed_full_text": tx.tokenize(F.col("full_text"), abbreviations, normalized),
    })


def tokenize_text(df: DataFrame, abbreviations: Sequence[str], text: str = "text",
                  out: str = "tokens") -> DataFrame:
    """Apply the article tokenizer to any text column."""
    return df.withColumn(out, tx.tokenize(F.col(text), abbreviations))
