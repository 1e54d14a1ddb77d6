"""Tokenisation and stop word removal for comment text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, lower, rtrim, split, when

# ASCII whitespace only. Other spaces, such as the no-break space, stay inside tokens.
SEPARATORS = " \t\n\v\f\r"


def tokens(text: Column) -> Column:
    """Lowercase the text and split it on each separator character.

    Like MLlib's ``Tokenizer``, this keeps empty tokens except trailing ones, so separator-only text yields no
    tokens while an empty string yields one. Unlike ``Tokenizer``, it returns null for null input.
    """
    only_separators = text.rlike(rf"\A[{SEPARATORS}]++\z")
    token_list = split(lower(rtrim(text, lit(SEPARATORS))), f"[{SEPARATORS}]")
    return when(only_separators, array()).otherwise(token_list)


def is_stop_word(token: Column, stop_words: Sequence[str]) -> Column:
    """Check whether a lowercased token is in ``stop_words``, ignoring the case of the stop words."""
    return token.isin(sorted({word.lower() for word in stop_words}))


def remove_stop_words(token_list: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(token_list, lambda token: ~is_stop_word(token, stop_words))
