"""Document quality by weak supervision: simple rules vote, and their accuracies are learned.

No rule decides alone. Each votes good, bad or abstains; expectation-maximisation
finds how far each rule can be trusted from the rules' agreement over the whole
corpus, without labels, and a document stays when its posterior probability of
being good is high enough.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.common import SEPARATORS
from staylens.session import ship_package

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_symbol_words")
MEASURE_TYPE = T.StructType([T.StructField(name, T.LongType(), False) for name in MEASURES])

#: Characters that mark code, markup or debris in prose.
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_measures(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; a null text has no words."""
    if not text:
        return (0,) * len(MEASURES)
    data = text.encode()
    words = data.split()
    word_chars = len(text) - sum(text.count(c) for c in SEPARATORS)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    symbol_words = sum(len(w) > len(w.translate(None, SYMBOLS)) for w in words) if symbols else 0
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(words), symbol_words


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        seen = first.setdefault(window, at)
        if seen != at:
            covered[seen : seen + 3] = covered[at : at + 3] = b"\x01\x01\x01"
    return sum(covered)


@F.arrow_udf(MEASURE_TYPE)
def _measures(texts: pa.Array) -> pa.Array:
    rows = [text_measures(text.as_py()) for text in texts]
    columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures of every whole text as columns; columns of the same names are replaced."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in {*MEASURES, "_measures"}]
    return docs.select(*[F.col(f"`{c}`") for c in kept], _measures(F.col(text)).alias("_measures")).select(
        *[F.col(f"`{c}`") for c in kept], *[F.col(f"_measures.{name}") for name in MEASURES]
    )


def base_failed() -> Column:
    """Too short, or more than half of the words sit in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, 0).when(good, 2).otherwise(1)


def votes() -> list[Column]:
    """One vote per rule: 0 bad, 1 abstains, 2 good. Ratios are compared as products, so no division by zero."""
    words, chars = F.col("n_words"), F.col("word_chars")
    symbols, lines, repeats = F.col("n_symbols"), F.col("n_dup_lines"), F.col("n_repeat_words")
    marked = F.col("n_symbol_words")
    return [
        _vote((chars < 3 * words) | (chars > 7 * words), (chars >= 4 * words) & (2 * chars <= 13 * words)),
        _vote(10 * symbols > words, 100 * symbols <= words),
        _vote(10 * marked > words, 100 * marked <= words),
        _vote((lines >= 3) & (100 * lines > 2 * words), lines == 0),
        _vote(5 * repeats > words, 20 * repeats <= words),
    ]


def vote_pattern() -> Column:
    """All votes of a row as one number in base three."""
    code = F.lit(0)
    for vote in votes():
        code = code * 3 + vote
    return code.cast("int")


def learn_posteriors(patterns: dict[int, int], rules: int, rounds: int = 200) -> dict[int, float]:
    """Posterior probability of a good document for every possible vote pattern.

    ``patterns`` counts the documents of each pattern, so the cost does not depend
    on the corpus: there are at most ``3 ** rules``. A rule has two accuracies: how
    often its cast votes are right on good and on bad documents. Abstaining says
    nothing. Rules are written to spare good text, so learning starts from 95% and
    50%; pseudo-votes in that proportion keep rules that hardly vote near the start,
    and a bad vote always stays likelier on a bad document than on a good one.
    """
    cast = np.array(list(product((-1, 0, 1), repeat=rules)), dtype=np.float64)
    against, votes_cast = (cast < 0).astype(float), np.abs(cast)
    weight = np.zeros(len(cast))
    for code, count in patterns.items():
        weight[code] = count
    on_good, on_bad, prior = np.full(rules, 0.05), np.full(rules, 0.5), 0.8
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + against @ np.log(on_good / on_bad)
        odds += (votes_cast - against) @ np.log((1 - on_good) / (1 - on_bad))
        good = 1 / (1 + np.exp(-odds))
        on_good = ((weight * good) @ against + 1) / ((weight * good) @ votes_cast + 20)
        on_bad = ((weight * (1 - good)) @ against + 10) / ((weight * (1 - good)) @ votes_cast + 20)
        on_good = np.clip(on_good, 0.001, 0.45)
        on_bad = np.clip(on_bad, on_good + 0.05, 0.999)
        prior = np.clip((weight @ good + 8) / (weight.sum() + 10), 0.05, 0.95)
    return dict(enumerate(good.tolist()))


def judged(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (the posterior) and ``kept`` to measured documents.

    Reads the frame twice: once to count the vote patterns of documents that pass the
    base rule, once to judge. An empty
    table gives an empty result; rows with null texts fail the base rule.
    """
    kept = [c for c in docs.columns if c.lower() not in {"base_failed", "quality", "kept", "_pattern"}]
    voted = docs.select(*[F.col(f"`{c}`") for c in kept], vote_pattern().alias("_pattern"))
    patterns = voted.filter(~base_failed()).groupBy("_pattern").count()
    counts = {row["_pattern"]: row["count"] for row in patterns.collect()}
    posteriors = learn_posteriors(counts, len(votes()))
    quality = F.element_at(F.lit(list(posteriors.values())), F.col("_pattern") + 1)
    return voted.select(
        *[F.col(f"`{c}`") for c in kept], base_failed().alias("base_failed"), quality.alias("quality")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
