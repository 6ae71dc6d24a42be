"""HMAC-SHA256 (RFC 2104) implemented with Spark's built-in hash functions."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex

_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def derive_padded_keys(secret: str) -> tuple[bytes, bytes]:
    """Derive the inner and outer padded HMAC keys from a secret."""
    if not secret:
        raise ValueError("the signing secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    return bytes(byte ^ _INNER_PAD for byte in key), bytes(
        byte ^ _OUTER_PAD for byte in key
    )


def hmac_sha256(spark: SparkSession, secret: str, message: Column) -> Column:
    """Compute the message's HMAC-SHA256 as a lowercase hex string.

    The padded keys are passed as scalar subqueries, because literals would appear in query plans
    and leak into Spark's logs.
    """
    inner_key, outer_key = (
        spark.createDataFrame(pa.table({"block": [padded_key]})).scalar()
        for padded_key in derive_padded_keys(secret)
    )
    inner_digest = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)
