"""Byte-level BPE encoding and decoding with batched merge rounds.

The symbols of many words lie in one flat array. Every round looks up all
neighbouring pairs in the sorted merge table at once and merges, in each word, the
pair that was learned first; words without a mergeable pair leave the array.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.words import CachedEncoder, character_runs, spans
from staylens.session import ship_package

UNMERGED = np.iinfo(np.int64).max

#: The texts' name on their way to the encoder, beside the columns that are passed on.
TEXT = "_text_to_encode"


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others follow from code point 256 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class MergeTable:
    """A byte-level BPE vocabulary from the JSON text of its tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.size = max([*self.vocab.values(), *self.added.values()]) + 1
        self.byte_ids = np.array([self.vocab[c] for c in byte_characters()], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = np.array([self.vocab[a] * self.size + self.vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([self.vocab[a + b] for a, b in merges], np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word."""
        data = [w.encode() for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        owner = np.repeat(np.arange(len(data)), [len(d) for d in data])
        done = []
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            found = (self.pairs[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.full(len(symbols), UNMERGED)
            rank[:-1][found] = self.ranks[at[found]]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(first, append=len(symbols))
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            going = best != UNMERGED
            done.append((owner[~going], symbols[~going]))

            hit = np.flatnonzero(going & (rank == best))
            # In a run such as "aaaa" the pairs overlap: take every other one, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            hit = hit[place % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            going[hit + 1] = False
            symbols, owner = symbols[going], owner[going]
        owner, symbols = (np.concatenate(part) for part in zip(*done, strict=True)) if done else (owner, symbols)
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in id order, and where each token's bytes begin; unknown ids have none."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = [b""] * self.size
        for token, i in self.vocab.items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.added.items():
            tokens[i] = token.encode()
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


_encoders: dict[str, CachedEncoder] = {}


def worker_encoder(definition: str, runs: tuple[np.ndarray, np.ndarray]) -> CachedEncoder:
    """This Python process's encoder for a tokenizer, with the words it has met so far."""
    if definition not in _encoders:
        table = MergeTable(definition)
        _encoders[definition] = CachedEncoder(table.encode_words, table.added, runs)
    return _encoders[definition]


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> tuple[np.ndarray, np.ndarray]:
    return MergeTable(definition).token_bytes()


def encoded(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of every whole text as an array column, replacing a column of that name.

    ``tokenizer`` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library; added tokens that occur in a text are recognised. A null text
    is an empty one.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    runs = character_runs()

    kept = [field for field in docs.schema if field.name.lower() != ids.lower()]
    names = [field.name for field in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition, runs)
        try:
            for batch in batches:
                for begin, tokens, counts in encoder.encode_slices(batch[TEXT]):
                    ends = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
                    columns = batch.slice(begin, len(counts)).columns[: len(names)]
                    arrays = pa.ListArray.from_arrays(ends, pa.array(tokens, pa.int32()))
                    yield pa.RecordBatch.from_arrays([*columns, arrays], [*names, ids])
        finally:
            # Spark keeps the process for later tasks of any kind.
            encoder.forget()

    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return docs.select(*[F.col(f"`{name}`") for name in names], F.col(text).alias(TEXT)).mapInArrow(encode, schema)


def decoded(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Turns arrays of token ids back into texts, replacing a column of that name.

    Null arrays and null ids count as empty, unknown ids have no text, and bytes that
    are no valid UTF-8 become replacement characters.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        table, starts = _token_bytes(definition)
        texts = []
        for tokens in arrays:
            known = np.asarray(tokens.values.drop_null(), np.int64) if tokens.is_valid else np.empty(0, np.int64)
            known = known[(known >= 0) & (known < len(starts) - 1)]
            texts.append(table[spans(starts[known], starts[known + 1] - starts[known])].tobytes().decode(errors="replace"))
        return pa.array(texts, pa.string())

    return docs.withColumn(text, decode(F.col(ids)))
