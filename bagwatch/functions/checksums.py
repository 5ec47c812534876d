"""Checksum codecs: base64 digests to hex, and CRC-32C of raw bytes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict base64 with '=' padding: groups of four, an optional padded tail.
STANDARD_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def is_base64(text: Column) -> Column:
    """True when ``text`` is correctly padded standard base64 (the empty string included)."""
    return text.rlike(STANDARD_BASE64)


def base64_to_hex(digest: Column) -> Column:
    """Lowercase hex of a base64 digest in either alphabet.

    Object stores report digests in base64; some clients use the URL-safe
    alphabet (``-_``) instead of the standard one (``+/``).  Both decode to
    the same hex.  Null, empty or malformed values give null, because
    Spark's own decoder silently accepts unpadded or truncated input.
    """
    standard = F.translate(digest, "-_", "+/")
    return F.when((F.length(standard) > 0) & is_base64(standard), F.lower(F.hex(F.try_to_binary(standard, F.lit("base64")))))


def md5_hex(content: Column) -> Column:
    """MD5 of a binary column as 32 lowercase hex digits."""
    return F.md5(content)


# ---------------------------------------------------------------------------
# CRC-32C (Castagnoli), as object stores report it.
#
# Spark's crc32 uses the other polynomial, so CRC-32C is computed in numpy.
# The register update is linear over GF(2), which allows a vectorised form:
# every object of an Arrow batch is cut into fixed-size chunks (left-padded
# with zeros, which leave a zero register unchanged), all chunks advance in
# lockstep one byte column at a time, and each chunk's register is then
# shifted past the chunks that follow it with precomputed "append zeros"
# operators and XOR-folded per object.
# ---------------------------------------------------------------------------

CASTAGNOLI_REFLECTED = 0x82F63B78
_CHUNK = 128
_MAX_BITS = 48

_state: dict[str, object] = {}


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(CASTAGNOLI_REFLECTED), table >> 1)
    return table.astype(np.uint32)


def _tables_from_columns(columns: np.ndarray) -> np.ndarray:
    """Four 256-entry lookup tables applying the linear map with these basis images."""
    tables = np.zeros((4, 256), dtype=np.uint32)
    for k in range(4):
        for x in range(1, 256):
            low = (x & -x).bit_length() - 1
            tables[k, x] = tables[k, x & (x - 1)] ^ columns[8 * k + low]
    return tables


def _apply(tables: np.ndarray, v: np.ndarray) -> np.ndarray:
    return (
        tables[0][v & 0xFF]
        ^ tables[1][(v >> 8) & 0xFF]
        ^ tables[2][(v >> 16) & 0xFF]
        ^ tables[3][v >> 24]
    )


def _zero_shift_powers(byte_table: np.ndarray, n_bytes: int) -> list[np.ndarray]:
    """Tables for appending n_bytes * 2**b zero bytes, for b = 0 .. _MAX_BITS - 1."""
    basis = (np.uint32(1) << np.arange(32, dtype=np.uint32)).astype(np.uint32)
    images = basis.copy()
    for _ in range(n_bytes):
        images = byte_table[images & 0xFF] ^ (images >> 8)
    powers = [_tables_from_columns(images)]
    for _ in range(_MAX_BITS - 1):
        previous = powers[-1]
        powers.append(_tables_from_columns(_apply(previous, _apply(previous, basis))))
    return powers


def _setup() -> dict[str, object]:
    if not _state:
        table = _byte_table()
        _state["table"] = table
        _state["chunk_powers"] = _zero_shift_powers(table, _CHUNK)
        _state["byte_powers"] = _zero_shift_powers(table, 1)
    return _state


def _shift(powers: list[np.ndarray], registers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    out = registers.copy()
    for bit in range(int(counts.max()).bit_length() if counts.size else 0):
        selected = ((counts >> bit) & 1).astype(bool)
        if selected.any():
            out[selected] = _apply(powers[bit], out[selected])
    return out


def crc32c_values(values: list[bytes]) -> np.ndarray:
    """CRC-32C of each byte string, as unsigned 32-bit integers."""
    state = _setup()
    table = state["table"]
    lengths = np.fromiter((len(v) for v in values), dtype=np.int64, count=len(values))
    n_chunks = (lengths + _CHUNK - 1) // _CHUNK
    total = int(n_chunks.sum())
    raw = np.zeros(len(values), dtype=np.uint32)
    if total:
        padded = b"".join(
            b"\0" * int(pad) + v for v, pad in zip(values, n_chunks * _CHUNK - lengths)
        )
        columns = np.frombuffer(padded, dtype=np.uint8).reshape(total, _CHUNK).T.copy()
        registers = np.zeros(total, dtype=np.uint32)
        for j in range(_CHUNK):
            registers = table[(registers ^ columns[j]) & 0xFF] ^ (registers >> 8)
        owner = np.repeat(np.arange(len(values)), n_chunks)
        starts = np.cumsum(n_chunks) - n_chunks
        following = n_chunks[owner] - 1 - (np.arange(total) - starts[owner])
        registers = _shift(state["chunk_powers"], registers, following)
        nonempty = n_chunks > 0
        raw[nonempty] = np.bitwise_xor.reduceat(registers, starts[nonempty])
    init = np.full(len(values), 0xFFFFFFFF, dtype=np.uint32)
    return _shift(state["byte_powers"], init, lengths) ^ raw ^ np.uint32(0xFFFFFFFF)


def crc32c_hex_values(values: pd.Series) -> pd.Series:
    """CRC-32C of each value as 8 lowercase hex digits, most significant byte first."""
    present = values.notna().to_numpy()
    out = pd.Series([None] * len(values), index=values.index, dtype=object)
    if present.any():
        data = [bytes(v) for v in values[present]]
        out[present] = [f"{int(x):08x}" for x in crc32c_values(data)]
    return out


@F.pandas_udf(T.StringType())
def crc32c_hex(content: pd.Series) -> pd.Series:
    """Spark column function: CRC-32C of a binary column as lowercase hex."""
    return crc32c_hex_values(content)


def crc32c_combine(crc_a: int, crc_b: int, length_b: int) -> int:
    """CRC-32C of A followed by B, from the CRCs of both parts and B's length.

    Lets a file be hashed in chunks of bounded size: the register of A is
    shifted past B's length with the "append zeros" operators and combined
    with B's own CRC.
    """
    state = _setup()
    shifted = _shift(state["byte_powers"], np.array([crc_a], dtype=np.uint32), np.array([length_b], dtype=np.int64))
    return int(shifted[0]) ^ crc_b
