"""Building blocks shared by the operators: deduplication, cohorts, rate columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import binary_label, expired


# Rows of more columns than this are not moved or held in memory just to find copies.
WIDE = 8

# Bits that repeated keys are hashed to, in words of 64: a million words at most.
MARK_BITS = 1 << 26


def repeated_ids(df: DataFrame, key: str = "encounter_id") -> DataFrame:
    """(key, occurrences) for every key on two or more rows."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def mark_repeated(df: DataFrame, key: str = "encounter_id", out: str = "_marked") -> DataFrame:
    """Adds ``out``: true on every row whose key is repeated or NULL, and on a few others.

    Only the keys are shuffled. Every repeated key sets one bit, and the words that have a bit
    set are sent to all tasks. A key that shares its bit with a repeated one is marked too.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARK_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = repeated_ids(df.select(key), key).groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    joined = df.join(F.broadcast(words), word == F.col("_word"), "left")
    is_set = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return joined.select(*df.columns, (F.col(key).isNull() | is_set).alias(out))


def distinct_encounters(df: DataFrame, key: str = "encounter_id", columns: Sequence[str | Column] = ()) -> DataFrame:
    """One row per stay. Copies repeat the whole row, so select the needed columns first.

    A hash aggregate combines copies before the shuffle, so a stay with a huge number
    of copies collapses early. Of wide rows only those whose key is repeated go through it.
    ``columns`` are what to return of a wide row, the key among them; costly ones are then computed once per row.
    """
    if not columns and (len(df.columns) <= WIDE or key not in df.columns):
        return df.distinct()
    columns = columns or df.columns
    marked = mark_repeated(df, key)
    single = marked.filter(~F.col("_marked")).select(*columns)
    return single.union(marked.filter("_marked").select(*columns).distinct())


def labelled(df: DataFrame, outcome: str = "readmitted", label: str = "y") -> DataFrame:
    """Adds the binary outcome label."""
    return df.withColumn(label, binary_label(outcome))


def alive(df: DataFrame, disposition: str = "discharge_disposition_id") -> DataFrame:
    """Rows of patients discharged alive; a NULL or unknown disposition counts as alive."""
    return df.filter(~expired(disposition))


def rate_aggregates(label: str = "y", entity: str = "patient_nbr") -> list[Column]:
    """Encounters with a known patient, positives over all encounters, and their ratio."""
    encounters = F.count(F.col(entity))
    positives = F.sum(F.col(label)).cast("bigint")
    return [
        encounters.alias("encounters"),
        positives.alias("positives"),
        F.try_divide(positives, encounters).cast("double").alias("readmitted_rate"),
    ]
