"""Encode texts with a SentencePiece model, keeping every piece's place in the text.

A text is first normalised with the model's compiled character map: at each
position the longest entry that matches is replaced.  Each replacement is noted
with the place it came from, so that any offset in the normalised text leads
back to a byte of the original.  The normalised text is then cut where no piece
of the vocabulary could join the two sides, and the parts are encoded by the
SentencePiece library, which gives exactly the ids of the whole text.  The
library takes some 300 bytes a letter for its longest part; only a run of letters
that all meet in some piece, without a blank, stays one part however long it is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bagwatch.llm.words import slices

MARK = "▁"  # stands for a blank in the vocabulary
PART = 1000  # characters after which a text is cut at the next blank
LONG_PART = 20_000

ENCODED = "ids array<int>, starts array<int>, ends array<int>, decoded string"


def read_character_map(compiled: bytes) -> dict[str, str]:
    """The entries of a compiled character map: text to replace and its replacement.

    The map is a double-array trie over UTF-8 bytes, preceded by its size, and
    followed by the replacements, each ended by a zero byte.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
    replacements = compiled[4 + size :]
    shift = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    letters = np.arange(1, 256)
    found, open_nodes = {}, [(b"", shift(int(units[0])))]
    while open_nodes:
        key, node = open_nodes.pop()
        at = node ^ letters
        at, labels = at[at < len(units)], letters[at < len(units)]
        for place, letter in zip(at[units[at] & 0x800000FF == labels].tolist(), labels[units[at] & 0x800000FF == labels].tolist()):
            unit = int(units[place])
            longer, below = key + bytes([letter]), place ^ shift(unit)
            if unit & 256:
                start = int(units[below]) & 0x7FFFFFFF
                found[longer.decode()] = replacements[start : replacements.index(b"\0", start)].decode()
            open_nodes.append((longer, below))
    return found


class Normaliser:
    """Longest-prefix replacement that records where each part of the result came from."""

    def __init__(self, entries: dict[str, str], squeeze: bool = False, lead: bool = True):
        self.entries, self.squeeze, self.lead = entries, squeeze, lead
        self.sizes: dict[str, list[int]] = {}
        for key in entries:
            self.sizes.setdefault(key[0], []).append(len(key))
        for first, sizes in self.sizes.items():
            self.sizes[first] = sorted(set(sizes), reverse=True)
        special = {*self.sizes, *([" "] if squeeze else [])}
        self.special = re.compile(f"[{''.join(map(re.escape, sorted(special)))}]") if special else None

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and its marks.

        Marks are rows of (byte in the result, byte in ``text``, whether the
        bytes after it are unchanged); none if the whole text is.  With
        ``squeeze``, blanks at the ends go and others come one at a time; with
        ``lead``, a text that is not empty then gets a blank in front.
        """
        if self.special is None:
            return (" " + text if text and self.lead else text), None
        parts, marks = [], []
        at = to = place = 0
        after_blank = self.squeeze
        while place < len(text):
            found = self.special.search(text, place)
            stop = found.start() if found else len(text)
            if stop == place:
                sizes = self.sizes.get(text[place], ())
                source = next((text[place : place + n] for n in sizes if text[place : place + n] in self.entries), text[place])
            else:
                source = text[place:stop]
            target = self.entries.get(source, source) if stop == place else source
            changed = target != source
            if after_blank:
                target = target.lstrip(" ")
            if target:
                parts.append(target)
                marks.append((to, at, not changed))
                to += len(target.encode())
                after_blank = self.squeeze and target.endswith(" ")
            place += len(source)
            at += len(source.encode())
        marks.append((to, at, True))
        result = "".join(parts)
        result = result.rstrip(" ") if self.squeeze else result
        return (" " + result if result and self.lead else result), np.array(marks, np.int64)

    def source_bytes(self, offsets: np.ndarray, marks: np.ndarray | None) -> np.ndarray:
        """Where in the original text the given bytes of the normalised one came from."""
        offsets = np.maximum(offsets - self.lead, 0)
        if marks is None:
            return offsets
        mark = np.searchsorted(marks[:, 0], offsets, side="right") - 1
        return marks[mark, 1] + (offsets - marks[mark, 0]) * marks[mark, 2]


class PieceEncoder:
    """A SentencePiece model that takes texts normalised here."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as messages

        self.library = SentencePieceProcessor(model_proto=model)
        definition = messages.ModelProto.FromString(model)
        spec = definition.normalizer_spec
        symbols = definition.pieces[0]
        if definition.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces or any(p.type == symbols.USER_DEFINED for p in definition.pieces):
            raise ValueError("models with blanks after words, plain blanks or symbols of their own are not supported")
        self.normalise = Normaliser(read_character_map(spec.precompiled_charsmap), spec.remove_extra_whitespaces, spec.add_dummy_prefix)
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self.pieces = SentencePieceProcessor(model_proto=definition.SerializeToString())
        self.end = definition.trainer_spec.eos_id
        self.is_byte = [p.type == symbols.BYTE for p in definition.pieces]
        self.unknown = next(i for i, p in enumerate(definition.pieces) if p.type == symbols.UNKNOWN)
        self.widths = np.array([1 if byte else len(p.piece.replace(MARK, " ").encode()) for p, byte in zip(definition.pieces, self.is_byte)])
        words = [p.piece for p in definition.pieces if p.type == symbols.NORMAL]
        self.joined = {a + b for word in words for a, b in zip(word, word[1:])}
        # Blanks begin a part if they are pieces themselves and never follow another character within one.
        blank_first = MARK in words and not any(b == MARK != a for a, b in self.joined)
        self.begins = re.compile(f"(?<=[^ {MARK}])[ {MARK}]" if blank_first else r"(?!)")

    def parts(self, text: str) -> Iterator[str]:
        """A normalised text in parts that no piece can join."""
        at = 0
        while at < len(text):
            found = self.begins.search(text, at + PART)
            stop = found.start() if found else len(text)
            part, at = text[at:stop], stop
            if len(part) <= LONG_PART:
                yield part
                continue
            shown = part.replace(" ", MARK)
            cuts = [0, *(i for i in range(1, len(part)) if shown[i - 1 : i + 1] not in self.joined and shown[i] != shown[i - 1]), len(part)]
            yield from (part[a:b] for a, b in zip(cuts, cuts[1:]))

    def _walk(self, part: str, ids: list[int]) -> list[int]:
        """Bytes of ``part`` behind each of its ids, where the vocabulary alone does not tell."""
        raw, at, widths = part.encode(), 0, []
        for i, surface in zip(ids, self.pieces.encode(part, out_type=str)):
            start = at
            if self.is_byte[i]:
                at += 1
            else:
                for letter in surface:
                    at += 1 if letter == MARK and raw[at] == 32 else len(letter.encode())
            widths.append(at - start)
        return widths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id last, the first and last byte (exclusive) behind each, and ids per text.

        The end id stands for no byte.  A piece made of replaced characters
        spans all that they replaced; a blank put in front has no bytes.
        """
        normalised = [self.normalise(text) for text in texts]
        parts = [list(self.parts(text)) for text, _ in normalised]
        together = [part for held in parts for part in held]
        encoded = iter(self.pieces.encode(together, num_threads=1) if together else [])
        found = [[*islice(encoded, len(held)), [self.end]] for held in parts]
        ids = np.array(list(chain.from_iterable(chain.from_iterable(found))), np.int32)
        sizes = np.array([sum(map(len, held)) for held in found], np.int64)
        last = np.cumsum(sizes)
        widths = self.widths[ids]
        widths[last - 1] = 0
        unsure = np.zeros(len(texts), bool)
        unsure[np.searchsorted(last, np.flatnonzero(ids == self.unknown), side="right")] = True
        for i, (text, _) in enumerate(normalised):
            if unsure[i] or MARK in text:
                walked = [width for part, held in zip(parts[i], found[i]) for width in self._walk(part, held)]
                widths[last[i] - sizes[i] : last[i] - 1] = walked
        ends = np.cumsum(widths)
        ends -= np.repeat((ends - widths)[last - sizes], sizes)
        bounds = [ends - widths, ends]
        for i, (_, marks) in enumerate(normalised):
            if marks is not None:
                for bound in bounds:
                    own = slice(last[i] - sizes[i], last[i])
                    bound[own] = self.normalise.source_bytes(bound[own], marks)
        if self.normalise.special is None:
            bounds = [self.normalise.source_bytes(bound, None) for bound in bounds]
        return ids, bounds[0].astype(np.int32), bounds[1].astype(np.int32), sizes


_loaded: dict[bytes, PieceEncoder] = {}  # a worker keeps the model from task to task


def encode_texts(documents: DataFrame, model_file: str | None = None, text: str = "text") -> DataFrame:
    """``documents`` with the column ``text`` replaced by its pieces.

    ``ids`` are those of the SentencePiece library with an end id and without
    sampling; ``starts`` and ``ends`` are the bytes of the UTF-8 text behind
    each; ``decoded`` is what the library makes of the ids.  A null or empty
    text has the end id only.  Other columns stay, but those named like a new one
    go.  ``model_file`` is read on Spark's driver and sent to the tasks; by
    default it is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR``
    names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    added = [column.split()[0] for column in ENCODED.split(", ")]
    kept = [c for c in documents.columns if c not in (text, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded.get(model.value) or _loaded.setdefault(model.value, PieceEncoder(model.value))
        for batch in (part for whole in batches for part in slices(whole, 4 << 20)):
            *found, sizes = encoder.encode([value or "" for value in batch.column(len(kept)).to_pylist()])
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            columns = [pa.ListArray.from_arrays(offsets, values) for values in found]
            decoded = pa.array([encoder.library.decode(found[0][a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns, decoded], [*kept, *added])

    rows = documents.select(*(f"`{c}`" for c in kept), documents[text].cast("string"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), ENCODED])
    return rows.mapInArrow(run, schema)
