"""Small hand-built tables for tests."""

from __future__ import annotations

import base64
import hashlib
from datetime import datetime, timedelta, timezone

from bagwatch import schemas

T0 = datetime(2024, 1, 1, 8, tzinfo=timezone.utc)


def t(n: int) -> datetime:
    """The n-th run time: one day apart."""
    return T0 + timedelta(days=n)


def ledger(spark, rows):
    """rows: (bucket, bag, file_name, md5, run index[, size])."""
    out = []
    for row in rows:
        bucket, bag, name, md5, run = row[:5]
        size = row[5] if len(row) > 5 else 1
        out.append((bucket, bag, name, size, T0, "00000000", md5, t(run) if run is not None else None))
    return spark.createDataFrame(out, schemas.LEDGER)


def b64(data: bytes, url_safe: bool = False) -> str:
    enc = base64.urlsafe_b64encode if url_safe else base64.b64encode
    return enc(data).decode()


def listing(spark, rows):
    """rows: (bucket, name[, content bytes or md5 base64 override])."""
    out = []
    for i, row in enumerate(rows):
        bucket, name = row[:2]
        content = row[2] if len(row) > 2 else name.encode()
        md5 = b64(hashlib.md5(content).digest()) if isinstance(content, bytes) else content
        out.append((bucket, name, f"{bucket}/{name}/{i}", 1, T0, "AAAAAA==", md5))
    return spark.createDataFrame(out, schemas.RAW_OBJECTS)
