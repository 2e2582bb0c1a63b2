"""Category codes and stable hash buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UNKNOWN_CODE = -1


def encode_category(
    df: DataFrame,
    column: str,
    vocabulary: DataFrame,
    out: str,
    value_col: str = "genre",
    code_col: str = "code",
) -> DataFrame:
    """Replace ``column`` by its code in ``vocabulary``; unknown or null gives -1.

    Values compare exactly (case and white space matter). The vocabulary is a
    small dimension table; Spark broadcasts it when its size is below the
    broadcast threshold and shuffles otherwise.
    """
    vocab = vocabulary.select(
        F.col(value_col).alias("__vocab_value"), F.col(code_col).cast("int").alias("__vocab_code")
    )
    joined = df.join(vocab, df[column] == vocab["__vocab_value"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__vocab_code"), F.lit(UNKNOWN_CODE))).drop(
        "__vocab_value", "__vocab_code", *([column] if column != out else [])
    )


def hash_bucket(col: str | Column, low: int = 60, buckets: int = 120) -> Column:
    """Stable whole number in ``[low, low + buckets)`` from the MD5 of the UTF-8 text.

    The first eight hex digits of the digest are read as an unsigned integer.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + F.pmod(head, F.lit(buckets))).cast("float")


def hex_prefix_int(col: str | Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of the MD5 of the text, as a bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, digits), 16, 10).cast("bigint")
