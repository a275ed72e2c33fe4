"""Entity histories: earlier stays, running counts and repeating patients.

The rank of a stay within its patient is a window over the patient's stays. A
window keeps one partition key in one task, and a placeholder patient number can
hold a large share of all rows, so ``rank_within_entity`` splits any patient
larger than one task's budget into ordered sub-ranges (from approximate quantiles
of the order key), ranks each sub-range in its own task and adds the exact count
of the patient's rows in the sub-ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.common import distinct_encounters
from staylens.session import output_path


def rank_within_entity(df: DataFrame, entity: str, order: str, out: str = "rank", ranges: int | None = None) -> DataFrame:
    """Adds the 0-based position of each row within its entity, in ascending ``order``.

    ``df`` must hold one row per (entity, order) pair. Rows whose entity is NULL get
    NULL. Rows are dealt into even ranges of (entity, order) and stored with the number
    of their range. Each range ranks its own rows, and an entity that goes on over
    several ranges adds the rows it has in earlier ones, so no task ranks a whole hot
    entity, however large it is. Without ``ranges`` Spark chooses their number by size.
    """
    spark = df.sparkSession
    dealt = df.repartitionByRange(*([ranges] if ranges else []), entity, order)
    path = output_path(spark, "ranges")
    dealt.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    before = Window.partitionBy(entity).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only entities that cross a border have earlier rows: one per range at most.
    earlier = (
        ranged.filter(F.col(entity).isNotNull())
        .groupBy(entity, "_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_earlier", F.sum("_rows").over(before))
        .filter(F.col("_earlier") > 0)
        .drop("_rows")
    )
    own = F.row_number().over(Window.partitionBy(entity, "_range").orderBy(order)) - 1
    rank = F.when(F.col(entity).isNotNull(), own + F.coalesce("_earlier", F.lit(0)))
    return ranged.join(earlier, [entity, "_range"], "left").select(*df.columns, rank.cast("bigint").alias(out))


def entity_stays(df: DataFrame, key: str = "encounter_id", entity: str = "patient_nbr", carry=()) -> DataFrame:
    """Distinct (entity, key, carried columns) rows.

    Copies of a stay repeat the whole row, so this keeps one row per stay.
    """
    return df.select(entity, key, *carry).distinct()


def prior_count(
    df: DataFrame,
    key: str = "encounter_id",
    entity: str = "patient_nbr",
    out: str = "prior_readmissions",
    ranges: int | None = None,
    carry=(),
) -> DataFrame:
    """Number of the entity's distinct earlier stays for each stay, whatever their outcome.

    Returns (key, entity, out, carried columns); ``out`` is NULL when the entity is NULL.
    Carried columns must be equal on all copies of a stay.
    """
    stays = entity_stays(df, key, entity, carry)
    ranked = rank_within_entity(stays, entity, key, out, ranges=ranges)
    return ranked.select(key, entity, out, *carry)


def running_count(
    df: DataFrame,
    key: str = "encounter_id",
    entity: str = "patient_nbr",
    out: str = "running_count",
    ranges: int | None = None,
) -> DataFrame:
    """Number of the entity's distinct stays up to and including each stay."""
    ranked = prior_count(df, key, entity, "_prior", ranges)
    return ranked.select(key, entity, (F.col("_prior") + 1).alias(out))


def repeat_keys(df: DataFrame, key: str = "encounter_id", entity: str = "patient_nbr") -> DataFrame:
    """Entities with two or more distinct stays, and their number of stays."""
    return (
        entity_stays(df, key, entity)
        .filter(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.count(F.lit(1)).alias("encounters"))
        .filter(F.col("encounters") >= 2)
    )


def repeat_example(df: DataFrame, columns, key: str = "encounter_id", entity: str = "patient_nbr") -> DataFrame:
    """All stays of the repeating entity with the smallest id."""
    smallest = repeat_keys(df, key, entity).agg(F.min(entity).alias(entity))
    return patient_stays(df.join(F.broadcast(smallest), entity, "left_semi"), None, columns, key, entity)


def patient_stays(df: DataFrame, patient, columns, key: str = "encounter_id", entity: str = "patient_nbr") -> DataFrame:
    """All distinct stays of one entity (or of ``df`` when ``patient`` is None), chosen columns."""
    rows = df if patient is None else df.filter(F.col(entity) == F.lit(patient))
    return distinct_encounters(rows.select(*columns))


_DISTINCT = "(SELECT DISTINCT ON (encounter_id) * FROM encounters)"

PRIOR_COUNT_SQL = f"""
SELECT encounter_id, patient_nbr, CAST(CASE WHEN patient_nbr IS NULL THEN NULL
  ELSE row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) - 1 END AS BIGINT) AS prior_readmissions
FROM {_DISTINCT}
"""

RUNNING_COUNT_SQL = f"""
SELECT encounter_id, patient_nbr, CAST(CASE WHEN patient_nbr IS NULL THEN NULL
  ELSE count(*) OVER (PARTITION BY patient_nbr ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS BIGINT) AS running_count
FROM {_DISTINCT}
"""

REPEAT_KEYS_SQL = f"""
SELECT patient_nbr, CAST(count(*) AS BIGINT) AS encounters FROM {_DISTINCT}
WHERE patient_nbr IS NOT NULL GROUP BY patient_nbr HAVING count(*) >= 2
"""

REPEAT_EXAMPLE_SQL = f"""
SELECT encounter_id, patient_nbr, age, diag_1, readmitted FROM {_DISTINCT}
WHERE patient_nbr = (SELECT min(patient_nbr) FROM ({REPEAT_KEYS_SQL}))
"""

PATIENT_HISTORY_SQL = f"""
SELECT encounter_id, patient_nbr, admission_type_id, discharge_disposition_id, time_in_hospital, diag_1, readmitted
FROM {_DISTINCT} WHERE patient_nbr = 99999999
"""
