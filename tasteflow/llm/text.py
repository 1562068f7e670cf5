"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"

#: Maps upper-case ASCII letters to lower case and every other ASCII character
#: that is neither a letter nor a digit to a blank; bytes of other characters stay.
WORD_BYTES = bytes(
    ord(chr(code).lower()) if chr(code) in string.ascii_letters + string.digits or code > 127 else 32
    for code in range(128)
) + bytes(range(128, 256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def ascii_lower(value: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.length(value) == F.octet_length(value)
    return F.when(plain, F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase))


def whole_text(docs: DataFrame) -> Column:
    """The text of ``docs``, with null read as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def with_rows_as_ids(docs: DataFrame) -> DataFrame:
    """``docs`` for an operator that goes row by row, with each whole row in place of its id.

    The operator then hands every column through, whatever its name.
    """
    return docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("doc_id"), docs["text"])
