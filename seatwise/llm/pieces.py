"""Exact merge-type SentencePiece encoding by backtracking.

Merging joins the best-scored neighbours again and again, which takes many passes over a
text.  Its result can be found from left to right instead: a sequence of pieces is what
merging gives exactly if merging each two neighbours alone gives these two again.
An Aho-Corasick automaton supplies the longest piece at every position.  If it does not
go with the piece before, shorter ones are tried, then the piece before is taken
back, and a bit marks the position as one that no valid sequence passes through.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwise.session import ship_package

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
LONGEST_KEPT = 64  # characters of a run whose encoding is remembered
MOST_KEPT = 200_000


class PieceEncoder(dict):
    """Encodes text with a merge-type model that falls back to bytes.

    Maps each run of characters that can merge with one another to its ids; runs of
    up to 64 characters are remembered, as most text repeats them.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        pieces = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        byte_ids = {self.model.id_to_piece(i): i for i in ids if self.model.is_byte(i)}
        if len(byte_ids) < 256 or any(self.model.is_unused(i) for i in ids):
            raise ValueError("the model must fall back to bytes and have no unused pieces")
        self.bytes = [byte_ids[f"<0x{b:02X}>"] for b in range(256)]
        self.ids = {self.model.id_to_piece(i): i for i in pieces}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[0])
                        for piece in self.ids}
        self.runs = re.compile(self._run_pattern(), re.S)
        self.earlier: dict[str, list[int]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _run_pattern(self) -> str:
        """Matches runs that cannot merge with what is around them: characters of longer pieces, or any other one."""
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return f"[{re.escape(''.join(sorted(joined)))}]+|."
        letters = re.escape("".join(sorted(joined - {SPACE})))
        return f"{SPACE}*[{letters}]+|{SPACE}+|."

    def merge(self, text: str) -> list[str]:
        """Join the neighbours whose piece scores best, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[both], at) for at, both in enumerate(map("".join, zip(parts, parts[1:])))
                     if both in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging ``before`` and ``piece`` gives these two again; remembered for the next time."""
        if len(self.pairs) >= MOST_KEPT:
            self.pairs.clear()
        same = self.pairs[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return same

    def split(self, run: str) -> list[str]:
        """The pieces of ``run``, as merging would leave them."""
        longest = list(run)
        for end, (more, piece) in self.automaton.iter(run):
            longest[end - more] = piece  # ends only grow, so the longest piece is written last
        known, stop = self.pairs.get, len(run)
        failed = None  # one bit per position; most runs need none
        found: list[str] = []
        at, piece, before = 0, longest[0], ""
        while True:
            end = at + len(piece)
            fit = known((before, piece))
            if (self.fits(before, piece) if fit is None else fit) and not (failed and failed[end >> 3] >> (end & 7) & 1):
                found.append(piece)
                if end == stop:
                    return found
                at, before, piece = end, piece, longest[end]
            elif len(piece) > 1:
                piece = self.shorter[piece]
            else:
                failed = failed or bytearray(stop // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                before = found[-1] if found else ""

    def __missing__(self, run: str) -> list[int]:
        ids = self.earlier.get(run)
        if ids is None:
            ids = [i for piece in self.split(run)
                   for i in ((self.ids[piece],) if piece in self.ids else map(self.bytes.__getitem__, piece.encode()))]
        if len(run) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:  # forget the runs not met since the last time
                self.earlier = dict(self)
                self.clear()
            self[run] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text without begin or end marks; none for a null or empty text."""
        runs = self.runs.findall(self.model.normalize(text)) if text else []
        return list(chain.from_iterable(map(self.__getitem__, runs)))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of ``model``, built once per Python worker."""
    return PieceEncoder(model)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the piece ids of every whole text.

    Every row stays, repeated ones too; null and empty texts have no ids.
    """
    return _with_encoder(docs, model_file, key, text, "ids array<int>", lambda coder, ids: (ids,))


def digest_encodings(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_tokens, and SHA-256 of the ids (decimal, joined by commas) and of the text that they decode to."""
    return _with_encoder(docs, model_file, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                         lambda coder, ids: (len(ids), digest(",".join(map(str, ids))), digest(coder.decode(ids))))


def _with_encoder(docs: DataFrame, model_file: str, key: str, text: str, columns: str, describe) -> DataFrame:
    """``key`` and what ``describe`` makes of the ids of each text.  The model file is read where this is called."""
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    added = StructType.fromDDL(columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model.value)
        for batch in batches:
            rows = [describe(coder, coder.encode(t.as_py())) for t in batch.column(1)]
            made = [pa.array([row[i] for row in rows], ARROW[field.dataType.typeName()]) for i, field in enumerate(added)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=[key, *added.names])

    kept = docs.select(key, text)
    return kept.mapInArrow(encode, StructType([kept.schema[key], *added.fields]))


ARROW = {"array": pa.list_(pa.int32()), "long": pa.int64(), "string": pa.string()}


def document_pieces(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens and the digests of ids and decoded text.

    The model lies in the folder that TOKENIZER_DIR names, unless ``model_file`` names another.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return digest_encodings(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
