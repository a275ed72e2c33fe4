"""Splits many texts into byte-level BPE words at once and encodes each distinct word once.

Byte-level BPE never merges across words, and a corpus repeats its words, so only
words that a worker has not met yet reach the actual encoder. Texts are laid out as
one flat array of code points, where splitting, hashing and gathering are array
operations.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

SPACE, LETTER, NUMBER, OTHER, MARK = range(5)

#: Lone surrogates cannot occur in valid texts: the first ends a text, the following ones stand for added tokens.
END = 0xD800

#: Bound what a worker holds: the arrays of one step, and the words it remembers with their ids.
CHARS_AT_ONCE = 500_000
CACHED_WORDS = 1_000_000

#: Longer words are hashed one by one: with enough letters, the quick hash lets two words be made equal.
QUICK_HASH_CHARS = 32

#: An odd number; its powers and those of its inverse modulo 2**64 hash any stretch of the flat array.
BASE = 0x9E3779B97F4A7C15

#: Returns the token ids of all given words in one array, and the number of ids of each word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def character_runs() -> tuple[np.ndarray, np.ndarray]:
    """Lengths and classes of the runs of code points that have the same class.

    The classes come from the tokenizers library, so that both follow the same Unicode
    version. That takes seconds: call it once and hand the small result to the tasks.
    """
    from tokenizers import Regex, pre_tokenizers

    points = np.r_[0:0xD800, 0xE000:0x110000]
    text = "".join(map(chr, points))
    classes = np.full(0x110000, MARK, np.uint8)
    classes[points] = OTHER
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        matched = np.ones(len(points), bool)
        for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(text):
            matched[start:end] = False
        classes[points[matched]] = kind
    begins = np.flatnonzero(np.diff(classes, prepend=255))
    return np.diff(begins, append=len(classes)), classes[begins]


def word_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where words begin.

    A word is a run of letters, of numbers or of other characters, with one blank
    before it if there is one; white space besides; or one of the endings 's 't 're
    've 'm 'll 'd. The last white space before a word stands alone if it is no blank.
    """
    kind = classes[codes]
    start = np.ones(len(codes), bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == MARK)
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != MARK))
    start[last_space] = True
    start[last_space[codes[last_space] == ord(" ")] + 1] = False

    quote = np.flatnonzero(codes[:-2] == ord("'"))
    quote = quote[start[quote] & (kind[quote + 1] == LETTER)]
    one, two = codes[quote + 1], codes[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for first, second in ("re", "ve", "ll"):
        long |= (one == ord(first)) & (two == ord(second))
    for chosen, length in ((short, 2), (long & ~short, 3)):
        at = quote[chosen]
        start[at + 1] = False
        rest = at + length
        start[rest[rest < len(codes)]] = True
    return np.flatnonzero(start)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class CachedEncoder:
    """Encodes texts word by word, asking ``encode_words`` only for words it has not met."""

    def __init__(self, encode_words: WordEncoder, added_tokens: dict[str, int], runs: tuple[np.ndarray, np.ndarray]):
        self.encode_words, self.classes = encode_words, np.repeat(runs[1], runs[0])
        self.added = sorted(added_tokens.items(), key=lambda item: -len(item[0]))
        self.powers = self.inverse = np.ones(1, np.uint64)
        self.forget()

    def forget(self) -> None:
        marks = np.arange(END, END + len(self.added) + 1, dtype=np.uint32)
        hashes = self.hashes(marks, np.arange(len(marks)))
        self.entry_of = np.argsort(hashes)
        self.known = hashes[self.entry_of]
        self.ids = np.array([token for _, token in self.added], np.int32)
        self.lengths = np.array([0] + [1] * len(self.added))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word from prefix sums of a polynomial over the code points."""
        if len(self.powers) <= len(codes):
            steps = np.full(len(codes) + 1, BASE, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self.inverse = np.cumprod(steps)
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mixed * self.powers[: len(codes)], out=sums[1:])
        ends = np.append(starts[1:], len(codes))
        hashes = (sums[ends] - sums[starts]) * self.inverse[starts]
        for word in np.flatnonzero(ends - starts > QUICK_HASH_CHARS):
            hashes[word] = xxhash.xxh64_intdigest(codes[starts[word] : ends[word]].tobytes())
        return hashes

    def encode_slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encodes an Arrow array in slices of about ``CHARS_AT_ONCE``: where each begins, its ids and their numbers.

        So the ids of a large batch are never held together.
        """
        begin, batch, chars = 0, [], 0
        for at, text in enumerate(texts, 1):
            batch.append(text.as_py() or "")
            chars += len(batch[-1])
            if chars >= CHARS_AT_ONCE or at == len(texts):
                yield begin, *self._encode(batch)
                begin, batch, chars = at, [], 0

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each text; null counts as empty."""
        ids, counts, batch, chars = [np.empty(0, np.int32)], [np.empty(0, np.int64)], [], 0
        for text in texts:
            batch.append(text or "")
            chars += len(batch[-1])
            if chars >= CHARS_AT_ONCE:
                for out, part in zip((ids, counts), self._encode(batch), strict=True):
                    out.append(part)
                batch, chars = [], 0
        if batch:
            for out, part in zip((ids, counts), self._encode(batch), strict=True):
                out.append(part)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = chr(END).join([*texts, ""])
        for mark, (content, _) in enumerate(self.added, END + 1):
            joined = joined.replace(content, chr(mark))
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = word_starts(codes, self.classes)
        distinct, first, word = np.unique(self.hashes(codes, starts), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        fresh = self.known[np.minimum(place, len(self.known) - 1)] != distinct
        if fresh.any():
            ends = np.append(starts[1:], len(codes))
            at = first[fresh]
            words = [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            ids, lengths = self.encode_words(words)
            self.known = np.insert(self.known, place[fresh], distinct[fresh])
            self.entry_of = np.insert(self.entry_of, place[fresh], len(self.lengths) + np.arange(len(words)))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        entry = self.entry_of[np.searchsorted(self.known, distinct)][word]
        lengths = self.lengths[entry]
        text_ends = np.cumsum(lengths)[codes[starts] == END]
        return self.ids[spans(self.starts[entry], lengths)], np.diff(text_ends, prepend=0)
