"""Column encryption with AES and Base64 text.

``mode="CBC"`` with a caller-given IV gives deterministic ciphertext (equal
values encrypt equally) and stores it without the IV; ``mode="GCM"`` (the
default when no IV is given) uses a random IV stored with the ciphertext.
Keys appear in query plans; hide them with ``spark.sql.redaction.string.regex``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def base64_text(b: Column) -> Column:
    """Standard Base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(b), "[\r\n]", "")


def encrypt_column(c: Column, key_hex: str, iv_hex: str | None = None) -> Column:
    key = F.unhex(F.lit(key_hex))
    if iv_hex is None:
        return base64_text(F.aes_encrypt(c, key, F.lit("GCM")))
    sealed = F.aes_encrypt(c, key, F.lit("CBC"), F.lit("PKCS"), F.unhex(F.lit(iv_hex)))
    # Spark prepends the 16-byte IV; the stored form leaves it out.
    return base64_text(sealed.substr(F.lit(17), F.length(sealed) - 16))


def decrypt_column(c: Column, key_hex: str, iv_hex: str | None = None) -> Column:
    """Plain text, or null when the value cannot be decrypted."""
    key = F.unhex(F.lit(key_hex))
    raw = F.try_to_binary(c, F.lit("base64"))
    if iv_hex is None:
        plain = F.try_aes_decrypt(raw, key, F.lit("GCM"))
    else:
        plain = F.try_aes_decrypt(F.concat(F.unhex(F.lit(iv_hex)), raw), key, F.lit("CBC"), F.lit("PKCS"))
    return F.try_validate_utf8(plain.cast("string"))


def encrypt_table(df: DataFrame, columns: Sequence[str], key_hex: str, iv_hex: str | None = None,
                  suffix: str = "_enc") -> DataFrame:
    """Replace ``columns`` with ``<col><suffix>`` Base64 ciphertext; nulls stay null."""
    out = [F.when(F.col(c).isNotNull(), encrypt_column(F.col(c).cast("string"), key_hex, iv_hex)).alias(c + suffix)
           if c in columns else F.col(c) for c in df.columns]
    return df.select(*out)


def decrypt_table(df: DataFrame, columns: Sequence[str], key_hex: str, iv_hex: str | None = None,
                  suffix: str = "_enc", keep: Sequence[str] = (), folder: str | None = None):
    """Restore encrypted columns; returns ``(good, bad)``.

    A row is bad when any non-null ciphertext fails to decrypt; bad rows
    keep only the ``keep`` columns and a reason.

    Each result tries all rows anew.  With ``folder``, a new path, ``df`` is read
    and tried only once: its rows are stored there, still encrypted, with the
    outcome, and both results start from them.
    """
    plain = {c + suffix: decrypt_column(F.col(c + suffix), key_hex, iv_hex) for c in columns}
    failed = F.lit(False)
    for sealed, restored in plain.items():
        failed = failed | (F.col(sealed).isNotNull() & restored.isNull())
    tried = df.withColumn("_failed", failed)
    if folder:
        tried.write.parquet(folder)
        tried = df.sparkSession.read.schema(tried.schema).parquet(folder)
    good = tried.where(~F.col("_failed")).select(
        *[plain[c].alias(c.removesuffix(suffix)) if c in plain else F.col(c) for c in df.columns])
    bad = tried.where(F.col("_failed")).select(*keep, F.lit("undecryptable").alias("reason"))
    return good, bad
