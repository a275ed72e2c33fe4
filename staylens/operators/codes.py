"""Diagnosis codes: slot counts, the code dictionary, categories and description words.

Encounters carry three code slots. Occurrences are first reduced to one row per
(slot, code) by a partially aggregated ``groupBy``; joins to the dictionary then
run on that small table, never on the raw rows, so heavy-tailed codes cost nothing
extra. Dictionary-derived tables are broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import code_prefix, normalize_code, tokens
from staylens.operators.common import alive, distinct_encounters

SLOTS = ("diag_1", "diag_2", "diag_3")


def code_occurrences(df: DataFrame, slots=SLOTS) -> DataFrame:
    """One row per non-NULL slot value: (slot, diag). A code in two slots counts twice."""
    long = df.select(*slots).unpivot([], list(slots), "slot", "diag")
    return long.filter(F.col("diag").isNotNull())


def code_frequency(encounters: DataFrame, slots=SLOTS) -> DataFrame:
    """Occurrences of each code per slot and in total, over distinct encounters."""
    stays = distinct_encounters(encounters.select("encounter_id", *slots))
    per_slot = [F.count_if(F.col("slot") == F.lit(s)).cast("bigint").alias(f"{s}_ct") for s in slots]
    return (
        code_occurrences(stays, slots)
        .groupBy("diag")
        .agg(*per_slot, F.count(F.lit(1)).cast("bigint").alias("total_ct"))
    )


def code_universe(encounters: DataFrame, slots=SLOTS) -> DataFrame:
    """Every distinct code in any slot: a union of the slots in one scan."""
    return code_occurrences(encounters, slots).select("diag").distinct()


def normalized_codes(encounters: DataFrame, slots=SLOTS) -> DataFrame:
    """Each distinct code with its punctuation-free spelling."""
    return (
        code_universe(encounters, slots)
        .select(F.col("diag").alias("code"), normalize_code("diag").alias("normalized"))
    )


def primary_code_prefixes(encounters: DataFrame, slot: str = "diag_1") -> DataFrame:
    """Each distinct primary code with its three-character category."""
    return (
        encounters.select(F.col(slot).alias("code"))
        .filter(F.col("code").isNotNull())
        .distinct()
        .withColumn("prefix", code_prefix("code"))
    )


def dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """(diagnosis, long, short) from a loaded dictionary or from the raw code table."""
    if "diagnosis" in dictionary.columns:
        return dictionary.select("diagnosis", "long", "short")
    return dictionary.select(
        F.col("icd_code").alias("diagnosis"), F.col("long_desc").alias("long"), F.col("short_desc").alias("short")
    )


def dictionary_join(encounters: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Code counts with the dictionary's descriptions, matched on the punctuation-free code.

    Repeated dictionary codes repeat the code's row; an unmatched code keeps one row
    with NULL descriptions; an empty key matches nothing. Most frequent first.
    """
    counts = code_frequency(encounters).withColumn("key", normalize_code("diag"))
    entries = dictionary_entries(dictionary).filter(F.col("diagnosis") != F.lit(""))
    joined = counts.join(entries.withColumnRenamed("diagnosis", "key"), "key", "left")
    return joined.select(
        "diag", "key", "diag_1_ct", "diag_2_ct", "diag_3_ct", "total_ct", "long", "short"
    ).orderBy(F.desc("total_ct"), F.asc("diag"))


def dictionary_coverage(encounters: DataFrame, dictionary: DataFrame, slots=SLOTS) -> DataFrame:
    """Per slot, the share of occurrences whose punctuation-free code is in the dictionary."""
    stays = distinct_encounters(encounters.select("encounter_id", *slots))
    per_code = code_occurrences(stays, slots).groupBy("slot", "diag").agg(F.count(F.lit(1)).alias("n"))
    known = dictionary_entries(dictionary).select(F.col("diagnosis").alias("key")).distinct().withColumn("known", F.lit(True))
    flagged = per_code.withColumn("key", normalize_code("diag")).join(known, "key", "left")
    matched = F.sum(F.when(F.col("known") & (F.col("key") != F.lit("")), F.col("n")).otherwise(F.lit(0)))
    counted = flagged.groupBy("slot").agg(F.sum("n").alias("occurrences"), matched.alias("matched"))
    # A slot without any code has a row too.
    every = encounters.sparkSession.range(1).select(F.explode(F.lit(list(slots))).alias("slot"))
    return every.join(counted, "slot", "left").select(
        "slot",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        (F.col("matched") / F.col("occurrences")).cast("double").alias("matched_share"),
    )


def category_label(dictionary: DataFrame) -> DataFrame:
    """Per three-character category, the description of its smallest code with a description."""
    entries = dictionary_entries(dictionary).filter(F.col("diagnosis").isNotNull())
    first = F.min(F.when(F.col("long").isNotNull(), F.struct("diagnosis", "long")))
    return (
        entries.groupBy(code_prefix("diagnosis").alias("first_three"))
        .agg(first.alias("_first"))
        .select("first_three", F.col("_first.long").alias("representative_term_first"))
    )


def description_tokens(dictionary: DataFrame) -> DataFrame:
    """One row per word of each description: (diagnosis, position, token)."""
    entries = dictionary_entries(dictionary)
    return entries.select(
        "diagnosis", F.posexplode(tokens("long")).alias("position", "token")
    ).withColumn("position", F.col("position").cast("bigint"))


def top_terms(dictionary: DataFrame, k: int = 2) -> DataFrame:
    """Per category, its most frequent description words joined by a blank (NULL without words)."""
    words = description_tokens(dictionary).withColumn("first_three", code_prefix("diagnosis"))
    counts = words.groupBy("first_three", "token").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("first_three").orderBy(F.desc("n"), F.asc("token"))
    top = (
        counts.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
        .groupBy("first_three")
        .agg(F.array_sort(F.collect_list(F.struct("_rank", "token"))).alias("_top"))
        .select("first_three", F.array_join(F.col("_top.token"), " ").alias("representative_term"))
    )
    categories = dictionary_entries(dictionary).select(code_prefix("diagnosis").alias("first_three")).distinct()
    return categories.join(top, "first_three", "left")


def top_codes(encounters: DataFrame, k: int = 100) -> DataFrame:
    """The k codes with the most occurrences, ties by code, ranked 1 to k."""
    totals = code_frequency(encounters).select("diag", "total_ct")
    best = totals.orderBy(F.desc("total_ct"), F.asc("diag")).limit(k)
    w = Window.orderBy(F.desc("total_ct"), F.asc("diag"))
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def prefix_join(encounters: DataFrame, dictionary: DataFrame, slot: str = "diag_1") -> DataFrame:
    """Each alive encounter with its primary code's category and the category's label."""
    stays = alive(distinct_encounters(encounters.select("encounter_id", "discharge_disposition_id", slot)))
    with_prefix = stays.select("encounter_id", code_prefix(slot).alias("first_three"))
    joined = with_prefix.join(category_label(dictionary), "first_three", "left")
    return joined.select("encounter_id", "first_three", "representative_term_first")


CODE_FREQUENCY_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
occ AS (
  SELECT 'diag_1' AS slot, diag_1 AS diag FROM e UNION ALL
  SELECT 'diag_2', diag_2 FROM e UNION ALL
  SELECT 'diag_3', diag_3 FROM e)
SELECT diag,
  CAST(count(*) FILTER (WHERE slot = 'diag_1') AS BIGINT) AS diag_1_ct,
  CAST(count(*) FILTER (WHERE slot = 'diag_2') AS BIGINT) AS diag_2_ct,
  CAST(count(*) FILTER (WHERE slot = 'diag_3') AS BIGINT) AS diag_3_ct,
  CAST(count(*) AS BIGINT) AS total_ct
FROM occ WHERE diag IS NOT NULL GROUP BY diag
"""

CODE_UNIVERSE_SQL = """
SELECT DISTINCT diag FROM (
  SELECT diag_1 AS diag FROM encounters UNION ALL
  SELECT diag_2 FROM encounters UNION ALL
  SELECT diag_3 FROM encounters) WHERE diag IS NOT NULL
"""

NORMALIZED_CODES_SQL = """
SELECT code, regexp_replace(code, '[^A-Za-z0-9]', '', 'g') AS normalized FROM (
  SELECT DISTINCT diag AS code FROM (
    SELECT diag_1 AS diag FROM encounters UNION ALL
    SELECT diag_2 FROM encounters UNION ALL
    SELECT diag_3 FROM encounters) WHERE diag IS NOT NULL)
"""

PRIMARY_CODE_PREFIXES_SQL = """
SELECT code, substring(code, 1, 3) AS prefix
FROM (SELECT DISTINCT diag_1 AS code FROM encounters WHERE diag_1 IS NOT NULL)
"""

DICTIONARY_JOIN_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
occ AS (
  SELECT 'diag_1' AS slot, diag_1 AS diag FROM e UNION ALL
  SELECT 'diag_2', diag_2 FROM e UNION ALL
  SELECT 'diag_3', diag_3 FROM e),
counts AS (
  SELECT diag, regexp_replace(diag, '[^A-Za-z0-9]', '', 'g') AS key,
    CAST(count(*) FILTER (WHERE slot = 'diag_1') AS BIGINT) AS diag_1_ct,
    CAST(count(*) FILTER (WHERE slot = 'diag_2') AS BIGINT) AS diag_2_ct,
    CAST(count(*) FILTER (WHERE slot = 'diag_3') AS BIGINT) AS diag_3_ct,
    CAST(count(*) AS BIGINT) AS total_ct
  FROM occ WHERE diag IS NOT NULL GROUP BY diag)
SELECT c.diag, c.key, c.diag_1_ct, c.diag_2_ct, c.diag_3_ct, c.total_ct,
  d.long_desc AS long, d.short_desc AS short
FROM counts c LEFT JOIN icd9_codes d ON d.icd_code = c.key AND c.key <> ''
"""

DICTIONARY_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
occ AS (
  SELECT 'diag_1' AS slot, diag_1 AS diag FROM e UNION ALL
  SELECT 'diag_2', diag_2 FROM e UNION ALL
  SELECT 'diag_3', diag_3 FROM e),
codes AS (SELECT DISTINCT icd_code FROM icd9_codes)
SELECT slot, CAST(count(*) AS BIGINT) AS occurrences,
  CAST(count(c.icd_code) AS BIGINT) AS matched,
  CAST(count(c.icd_code) AS DOUBLE) / count(*) AS matched_share
FROM occ LEFT JOIN codes c
  ON c.icd_code = regexp_replace(occ.diag, '[^A-Za-z0-9]', '', 'g')
  AND regexp_replace(occ.diag, '[^A-Za-z0-9]', '', 'g') <> ''
WHERE diag IS NOT NULL GROUP BY slot
"""

CATEGORY_LABEL_SQL = """
SELECT substring(icd_code, 1, 3) AS first_three,
  arg_min(long_desc, (icd_code, long_desc)) FILTER (WHERE long_desc IS NOT NULL) AS representative_term_first
FROM icd9_codes WHERE icd_code IS NOT NULL GROUP BY 1
"""

DESCRIPTION_TOKENS_SQL = """
SELECT icd_code AS diagnosis, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS position, unnest(t) AS token
FROM (SELECT icd_code, string_split(regexp_replace(long_desc, '[^A-Za-z0-9\\s]', '', 'g'), ' ') AS t
      FROM icd9_codes WHERE long_desc IS NOT NULL)
"""

TOP_TERMS_SQL = """
WITH t AS (
  SELECT substring(icd_code, 1, 3) AS first_three,
    unnest(string_split(regexp_replace(long_desc, '[^A-Za-z0-9\\s]', '', 'g'), ' ')) AS token
  FROM icd9_codes WHERE long_desc IS NOT NULL),
c AS (SELECT first_three, token, count(*) AS n FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY first_three ORDER BY n DESC, token ASC) AS rk FROM c),
top AS (SELECT first_three, string_agg(token, ' ' ORDER BY rk) AS representative_term FROM r WHERE rk <= 2 GROUP BY 1),
cats AS (SELECT DISTINCT substring(icd_code, 1, 3) AS first_three FROM icd9_codes)
SELECT cats.first_three, top.representative_term FROM cats LEFT JOIN top USING (first_three)
"""

TOP_CODES_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
occ AS (
  SELECT diag_1 AS diag FROM e UNION ALL SELECT diag_2 FROM e UNION ALL SELECT diag_3 FROM e),
t AS (SELECT diag, CAST(count(*) AS BIGINT) AS total_ct FROM occ WHERE diag IS NOT NULL GROUP BY diag)
SELECT diag, total_ct, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY total_ct DESC, diag ASC) AS rk FROM t) WHERE rk <= 100
"""

PREFIX_JOIN_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters
           WHERE coalesce(discharge_disposition_id NOT IN (11, 19, 20, 21), true)),
labels AS (
  SELECT substring(icd_code, 1, 3) AS first_three,
    arg_min(long_desc, (icd_code, long_desc)) FILTER (WHERE long_desc IS NOT NULL) AS representative_term_first
  FROM icd9_codes GROUP BY 1)
SELECT e.encounter_id, substring(e.diag_1, 1, 3) AS first_three, l.representative_term_first
FROM e LEFT JOIN labels l ON l.first_three = substring(e.diag_1, 1, 3)
"""
