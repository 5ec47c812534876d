"""Cut texts into token pieces and pack the pieces into sequences of fixed size.

Packing is best-two-fit: a sequence is filled greedily, each time with the
longest piece that still fits; then its smallest piece is exchanged for two
unpacked ones that together fit the widened gap more tightly.  Pieces of equal
length are interchangeable, so a task needs only the lengths.  Pieces are dealt
at random into shards of about ``SHARD_SEQUENCES`` sequences that are packed
independently; a shard leaves room in its last sequences only.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bagwatch.llm.tables import stored

SHARD_SEQUENCES = 1000
CACHED_WORDS = 600_000


class WordTokens(dict):
    """Token ids of lower-case words, numbers and signs, as packed bytes, computed on first use.

    Texts of Latin-1 characters are lower-cased and split here with the
    tokenizer's own pattern, and each part goes straight to its merge table.
    Of other texts, only the blank-separated chunks that hold other characters,
    or could hold a control token, pass through the whole tokenizer, which never
    joins text across blanks.
    """

    OTHER = re.compile(r"[\x1C-\x1F\x7F-\xA0\xAD\u0100-\U0010FFFF]|<\|")
    LETTER, NUMBER = r"a-z\xAA\xB5\xBA\xDF-\xF6\xF8-\xFF", r"0-9\xB2\xB3\xB9\xBC-\xBE"
    PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{NUMBER}]|[^\s{LETTER}{NUMBER}]+")

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelled = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(256)}

    def __missing__(self, part: str) -> bytes:
        ids = array("I", [t.id for t in self.merges.tokenize(part.translate(self.spelled))]).tobytes()
        if len(part) < 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if not self.OTHER.search(text):
            return b"".join(map(self.__getitem__, self.PARTS.findall(text.lower())))
        for blank in "\n", " ":
            if blank in text:
                return b"".join([self.encode(chunk) for chunk in text.split(blank)])
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


_loaded: dict[int, WordTokens] = {}  # a worker keeps the tokenizer and its words from task to task


def token_pieces(documents: DataFrame, tokenizer_file: str | None = None, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``size``.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers).  Every document ends with ``end_id``, so an
    empty or null text gives one piece of one token.  ``tokenizer_file`` is
    read on Spark's driver and sent to the tasks; by default it is
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  Its
    pre-tokenizer must be the one ``WordTokens`` describes.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        text = definition.value
        words = _loaded.get(hash(text)) or _loaded.setdefault(hash(text), WordTokens(text))
        for batch in batches:
            out = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(value.as_py() or "") + end
                for at in range(0, len(ids), 4 * size):
                    part = ids[at : at + 4 * size]
                    out.append((doc, at // (4 * size), at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each of ``lengths`` (1 to ``size``)."""
    order = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[order], np.arange(size + 2)).tolist()
    left = [b - a for a, b in zip(bounds, bounds[1:])]  # unpacked pieces of each length
    free = sum(1 << n for n, count in enumerate(left) if count)  # bit n: some piece of length n is left
    mirror = sum(1 << (size - n) for n, count in enumerate(left) if count)

    def move(n: int, by: int) -> None:
        nonlocal free, mirror
        left[n] += by
        if left[n] == (by > 0):  # now the first, or none
            free ^= 1 << n
            mirror ^= 1 << (size - n)

    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order, number = order.tolist(), 0
    taken = [0] * (size + 1)
    while free:
        held, gap = [], size
        while fits := free & ((2 << gap) - 1):
            n = fits.bit_length() - 1
            move(n, -1)
            held.append(n)
            gap -= n
        if gap and len(held) > 1:
            smallest = held[-1]
            for total in range(smallest + gap, smallest, -1):
                pairs = free & (mirror >> (size - total)) if total <= size else 0
                if total % 2 == 0 and left[total // 2] == 1:
                    pairs &= ~(1 << (total // 2))
                if pairs:
                    n = pairs.bit_length() - 1
                    held[-1:] = [n, total - n]
                    move(smallest, 1)
                    move(n, -1)
                    move(total - n, -1)
                    break
        at = 0
        for n in held:
            row = order[bounds[n] + taken[n]]
            taken[n] += 1
            sequence[row], offset[row] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``size`` tokens.

    Works on any table with a ``length`` from 1 to ``size``; a full piece is a
    sequence of its own.
    """
    pieces = stored(pieces, "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, round(total / size / SHARD_SEQUENCES))
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(rows["length"].to_numpy(), size)
        return rows.drop(columns="shard").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    order = [c for c in pieces.columns if c != "length"]
    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64(*order), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(run, schema)
    )


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, size: int = 4096) -> DataFrame:
    """Tokenize ``documents(doc_id, text)`` and pack the pieces; columns as in ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(documents, tokenizer_file, size), size)
