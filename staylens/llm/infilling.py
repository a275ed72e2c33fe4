"""Fill-in-the-middle examples: a part of the text moves to the end, where a model learns to write it.

A text is read as units, whole runs of letters or single other characters, so that no
cut falls inside a word. One match of the repeated unit over the whole text keeps the
end of every repetition. Their number and both cuts are looked up there.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import ship_package

#: Possessive: units never overlap, so there is nothing to go back to.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*+")

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

EXAMPLE_TYPE = "struct<n_units:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,example:string>"
EXAMPLE_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "example")


def rearranged(
    text: str, draws: tuple[int, int, int, int], plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> tuple[int, str, int | None, int | None, str]:
    """One text's values of ``EXAMPLE_COLUMNS``; ``draws`` decide on both cuts, on rearranging at all and on the order."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (ends[units - 1] if units else 0 for units in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infilling_examples(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Adds ``n_units``, ``form`` (plain, psm or spm), the lengths of prefix and middle, and the ``example``.

    Columns of these names are replaced. The cuts depend on ``seed`` and ``doc_id`` alone, so
    a repeated run gives the same examples and equal texts are cut at different places. Texts
    that contain one of the three marks stay plain, and so does a share of ``plain_percent``.
    A null text is an empty one, which stays plain; rows with a null ``doc_id`` are all cut by
    the same draws. Every text is matched whole, which takes about 100 bytes of memory per unit.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(EXAMPLE_TYPE)
    def rearrange(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = []
        for text, digest in zip(texts, digests, strict=True):
            hexes = digest.as_py()
            draws = tuple(int(hexes[at : at + 8], 16) for at in (0, 8, 16, 24))
            rows.append(rearranged(text.as_py() or "", draws, plain_percent, suffix_first_percent))
        columns = list(zip(*rows, strict=True)) or [()] * len(EXAMPLE_COLUMNS)
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=list(EXAMPLE_COLUMNS)
        )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {*EXAMPLE_COLUMNS, "_example"}]
    examples = docs.select(*kept, rearrange(F.col("text"), digest).alias("_example"))
    return examples.select(*kept, *[F.col(f"_example.{name}") for name in EXAMPLE_COLUMNS])


def original_text(example: Column | str = "example", form: Column | str = "form") -> Column:
    """The text that an example was made from. The marks cannot occur in its parts, so they part it safely."""
    example, form = (F.col(c) if isinstance(c, str) else c for c in (example, form))
    part = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(example)
    )
