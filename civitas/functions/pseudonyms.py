"""Stand-ins for names that must not be published."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64  # SHA-256 reads its input in blocks of this size


def pseudonym(name: Column | str, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, as lower-case hex.

    Equal texts have equal pseudonyms under one secret; without the secret
    nobody can try out names.  NULL stays NULL.  The secret becomes part of
    the query plan, so keep plans and event logs as private as the names.
    """
    if not 16 <= len(secret) <= BLOCK_BYTES:
        raise ValueError(f"the secret must have 16 to {BLOCK_BYTES} bytes")
    key = secret.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    text = (F.col(name) if isinstance(name, str) else name).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
