"""Byte-level BPE by sentencepiece, with token ids equal to a vocabulary's merge ranks.

A vocabulary file lists byte strings with their ranks.  From it a sentencepiece BPE model is written directly, without
any training: every byte string becomes a piece over an alphabet of 256 printable letters, one for each byte, scored
by its negative rank, so that the pair with the lowest rank merges first; normalisation is the identity.  Texts are
cut into pre-tokens, each pre-token is encoded by that model, and ids decode through the inverse mapping.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from parcelscope.llm.shared import as_text

# The split pattern that byte-level vocabularies of this family are made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_STRETCHES = 200_000
TOGETHER = 1_000_000
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
# Byte b is written as the letter U+0100 + b.
TO_LETTERS = {b: 0x100 + b for b in range(256)}


def read_vocabulary(path: str | None = None) -> bytes:
    """The content of a vocabulary file: lines of a base64 byte string and its rank.  Without a path, the
    multilingual vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def letters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(TO_LETTERS)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks; the id after the last is the unknown piece,
    which byte-mapped text never needs."""
    model = ModelProto()
    model.trainer_spec.model_type = 2  # BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    by_rank = {rank: piece for piece, rank in ranks.items()}
    for rank in range(max(by_rank) + 1):
        if rank in by_rank:
            model.pieces.add(piece=letters(by_rank[rank]), score=-float(rank), type=1)
        else:
            model.pieces.add(piece=f"<unused {rank}>", score=0.0, type=5)
    model.pieces.add(piece="<unknown>", score=0.0, type=2)
    return model.SerializeToString()


class Codec:
    """Encodes texts to little-endian 32-bit ids and back."""

    def __init__(self, vocabulary: bytes):
        lines = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self.pieces = np.array([b""] * (max(self.ranks.values()) + 1), dtype=object)
        for piece, rank in self.ranks.items():
            self.pieces[rank] = piece
        self.model = SentencePieceProcessor(model_proto=piece_model(self.ranks))
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text.  Texts are taken a few at a time, so that new words go to the model together."""
        held, chars = [], 0
        for text in texts:
            held.append(text)
            chars += len(text)
            if chars >= TOGETHER:
                yield from self.encode_some(held)
                held, chars = [], 0
        yield from self.encode_some(held)

    def encode_some(self, texts: list[str]) -> list[bytes]:
        """Pre-tokens never span a blank between two other characters, but begin with it.  So texts are cut there,
        and each stretch, with its leading blank, has the same ids wherever it occurs."""
        cut = [BETWEEN.split(text) for text in texts]
        if len(self.known) > CACHED_STRETCHES:
            self.known.clear()
        new = list(set().union(*(stretches[1:] for stretches in cut)).difference(self.known))
        firsts = [stretches[0] for stretches in cut]
        tokens = [self.split.findall(stretch) for stretch in [f" {s}" for s in new] + firsts]
        unique = list(set().union(*tokens))
        ids = dict(zip(unique, (array("i", x).tobytes() for x in self.encode_tokens(unique)), strict=True))
        encoded = [b"".join(map(ids.__getitem__, t)) for t in tokens]
        self.known.update(zip(new, encoded))
        return [first + b"".join(map(self.known.__getitem__, s[1:])) for first, s in zip(encoded[len(new) :], cut, strict=True)]

    def encode_tokens(self, tokens: list[str]) -> list[list[int]]:
        """Ids of pre-tokens; one that is itself a piece is that piece, however its merges would go."""
        raw = [token.encode("utf-8", "replace") for token in tokens]
        merged = self.model.encode([letters(r) for r in raw], out_type=int, num_threads=1)
        return [[self.ranks[r]] if r in self.ranks else ids for r, ids in zip(raw, merged, strict=True)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.pieces[ids].tolist())


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec per Python worker and vocabulary."""
    return Codec(vocabulary)


def _encoded(texts: pa.Array, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All ids of an Arrow column of texts, and where each text's ids end (from 0)."""
    ends, ids = [0], bytearray()
    for own in codec(vocabulary).encode(as_text(texts)):
        ids += own
        ends.append(len(ids) // 4)
    return np.frombuffer(ids, "<i4"), np.array(ends, np.int32)


def encode(text: Column | str, vocabulary: bytes) -> Column:
    """Token ids of each whole text, without special tokens; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found, ends = _encoded(texts, vocabulary)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found))

    # Marked so that Spark computes the ids once, however many columns are made from them.
    return ids.asNondeterministic()(text)


def round_trip(text: Column | str, vocabulary: bytes) -> Column:
    """A struct of a text's token ids, as by :func:`encode`, and ``decoded``, the bytes that these ids decode to.

    Both come from one Python worker, which takes half the memory of encoding and decoding in turn."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        found, ends = _encoded(texts, vocabulary)
        own = codec(vocabulary)
        decoded = pa.array((own.decode(found[a:b]) for a, b in itertools.pairwise(ends)), pa.binary())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(found)), decoded], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def decode(ids: Column | str, vocabulary: bytes) -> Column:
    """The bytes that token ids stand for; null ids decode to nothing.  An id outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def raw(lists: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        return pa.array([own.decode(x.values.to_numpy()) if x.is_valid else b"" for x in lists], pa.binary())

    return raw(ids)
