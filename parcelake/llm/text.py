"""Shared column expressions for text processing."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    crc32,
    lit,
    split,
    transform,
    translate,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split text on the ``separator`` regex, dropping empty strings. Null gives an empty array."""
    return array_remove(split(null_to_empty(text), separator), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if nested lambdas reuse it."""
    return transform(array(value), body)[0]


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``. False for null ids."""
    checksum = crc32(concat(doc_id, lit("")).cast("binary"))
    return (checksum % folds).eqNullSafe(fold)
