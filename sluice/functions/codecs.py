"""Payload codecs for text-only sinks: Base64 in and out, with rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.crypto import base64_text

__all__ = ["base64_text", "decode_base64", "encode_base64"]


def encode_base64(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: standard Base64 of binary ``column`` (padding, no line breaks)."""
    return df.withColumn(out, base64_text(F.col(column)))


def _cleaned(text: Column) -> Column:
    return F.regexp_replace(text, r"[ \t\r\n=]", "")


def decode_base64(df: DataFrame, column: str, keep: list[str]):
    """Decode Base64 text leniently; returns ``(decoded, rejected)``.

    Blanks, tabs, line breaks and '=' are ignored wherever they stand, so
    missing padding is accepted.  Any other symbol outside the standard
    alphabet, or a remaining length of 1 modulo 4, rejects the value.
    ``decoded`` has ``keep`` columns plus ``decoded`` and ``decoded_length``;
    ``rejected`` has ``keep`` columns plus ``reason``.
    """
    clean = _cleaned(F.col(column))
    bad_symbol = clean.rlike(r"[^A-Za-z0-9+/]")
    bad_length = (F.length(clean) % 4) == 1
    reason = F.when(bad_symbol, F.lit("invalid_symbol")).when(bad_length, F.lit("invalid_length"))
    staged = df.where(F.col(column).isNotNull()).select(*keep, clean.alias("_clean"), reason.alias("reason"))
    padded = F.rpad(F.col("_clean"), ((F.length("_clean") + 3) / 4).cast("int") * 4, "=")
    decoded = F.unbase64(padded)
    good = staged.where(F.col("reason").isNull()).select(
        *keep, decoded.alias("decoded"), F.length(decoded).cast("long").alias("decoded_length"))
    rejected = staged.where(F.col("reason").isNotNull()).select(*keep, "reason")
    return good, rejected
