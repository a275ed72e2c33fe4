"""Champion records: the append-only run log, the current champion and the promotion decision.

Each run appends one JSON record ``{model_hash, recall, precision, confusion_matrix}``
with text metrics. The latest record of a model name decides its champion; an
unreadable latest record means there is none. Records are parsed as VARIANT so
that a JSON number, a text number, ``nan`` and a cut-short record are told
apart with column expressions.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators.metrics import precision_recall_columns
from staylens.sources.store import publish, published, published_count, read_or_none

# The smallest gain in the compared metric that promotes a challenger.
PROMOTION_MARGIN = 0.0001

RUN_SCHEMA = "run_id bigint, model_name string, recorded_at timestamp, record string"

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _metric(value: Column) -> Column:
    """A record field as a finite double: a JSON number or a text of a decimal number, else NULL."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    as_double = F.try_variant_get(value, "$", "double")
    from_text = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    number = (
        F.when(kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), as_double)
        .when(kind == F.lit("STRING"), from_text)
    )
    finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(finite, number)


def parse_record(record: str | Column = "record") -> Column:
    """struct(model_hash, precision, recall, readable) of one run record."""
    v = F.try_parse_json(F.col(record) if isinstance(record, str) else record)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    hash_value = F.variant_get(v, "$.model_hash", "variant")
    model_hash = F.when(~F.is_variant_null(hash_value), F.try_variant_get(hash_value, "$", "string"))
    precision = _metric(F.variant_get(v, "$.precision", "variant"))
    recall = _metric(F.variant_get(v, "$.recall", "variant"))
    readable = is_object & model_hash.isNotNull() & precision.isNotNull()
    return F.struct(
        model_hash.alias("model_hash"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.coalesce(readable, F.lit(False)).alias("readable"),
    )


def champion_current(runs: DataFrame, with_record: bool = False) -> DataFrame:
    """One row per model name: the latest run and, when it is readable, its champion metrics.

    The latest run has the greatest ``recorded_at``, ties by greater ``run_id``;
    earlier runs are never consulted. Repeated rows count once. ``with_record`` adds the
    champion's whole record.
    """
    latest = runs.groupBy("model_name").agg(
        F.max_by(F.struct("run_id", "record"), F.struct("recorded_at", "run_id")).alias("_latest")
    )
    parsed = latest.select(
        "model_name",
        F.col("_latest.run_id").alias("run_id"),
        F.col("_latest.record").alias("_record"),
        parse_record("_latest.record").alias("_r"),
    )
    has = F.col("_r.readable")
    return parsed.select(
        "model_name",
        "run_id",
        has.alias("has_champion"),
        F.when(has, F.col("_r.model_hash")).alias("model_hash"),
        F.when(has, F.col("_r.precision")).alias("precision"),
        F.when(has, F.col("_r.recall")).alias("recall"),
        *([F.when(has, F.col("_record")).alias("record")] if with_record else []),
    )


def champion_history(runs: DataFrame) -> DataFrame:
    """Per run: whether its record is readable, and the champion it met.

    The champion that a run met is the record directly before it under the same model
    name, by ``recorded_at`` and then ``run_id``, if that one is readable. The log has one
    row per training run, so a name's rows fit one sorted window.
    """
    parsed = runs.distinct().select("run_id", "model_name", "recorded_at", parse_record("record").alias("_r"))
    before = F.lag(F.struct("run_id", "_r")).over(Window.partitionBy("model_name").orderBy("recorded_at", "run_id"))
    met = parsed.withColumn("_before", before)
    champion = F.when(F.col("_before._r.readable"), F.col("_before"))
    return met.select(
        "run_id",
        "model_name",
        "recorded_at",
        F.col("_r.readable").alias("readable"),
        champion["run_id"].alias("champion_run_id"),
        champion["_r"]["model_hash"].alias("champion_hash"),
        champion["_r"]["precision"].alias("champion_precision"),
    )


def challenger_metrics(counts: DataFrame, model_name: str, model_hash: str | Column, settings: str | None = None) -> DataFrame:
    """(model_name, model_hash, settings, tn, fp, fn, tp, precision, recall) from one row of confusion counts.

    ``settings`` is a text from which the model can be trained again.
    """
    hash_col = model_hash if isinstance(model_hash, Column) else F.lit(model_hash)
    return counts.select(
        F.lit(model_name).alias("model_name"),
        hash_col.alias("model_hash"),
        F.lit(settings).cast("string").alias("settings"),
        "tn", "fp", "fn", "tp",
        *precision_recall_columns(),
    )


def champion_select(challenger: DataFrame, current: DataFrame, margin: float = PROMOTION_MARGIN) -> DataFrame:
    """The promotion decision per model name of the challenger.

    ``current`` comes from ``champion_current`` with the champions' records.
    The challenger wins when there is no champion or when champion minus
    challenger precision is at most ``-margin``; a tie keeps the champion.
    """
    champ = current.select(
        "model_name",
        F.when(F.col("has_champion"), F.col("precision")).alias("champion_precision"),
        F.col("record").alias("champion_record"),
    )
    joined = challenger.join(champ, "model_name", "left")
    promoted = F.col("champion_precision").isNull() | (
        (F.col("champion_precision") - F.col("precision")) <= F.lit(-margin)
    )
    return joined.select(
        "model_name",
        "champion_precision",
        F.col("precision").alias("challenger_precision"),
        promoted.alias("promoted"),
        "model_hash", "champion_record", "settings", "recall", "tn", "fp", "fn", "tp",
    )


def decision_record(decision: DataFrame) -> DataFrame:
    """(model_name, record): the champion record to append after a decision, metrics as text.

    A promoted challenger writes its own hash, metrics and settings; otherwise the
    champion's record is written again, unchanged.
    """
    matrix = F.format_string("[[%d, %d], [%d, %d]]", "tn", "fp", "fn", "tp")
    own = F.to_json(
        F.struct(
            "model_hash",
            F.col("recall").cast("string").alias("recall"),
            F.col("challenger_precision").cast("string").alias("precision"),
            matrix.alias("confusion_matrix"),
            "settings",
        )
    )
    record = F.when(F.col("promoted"), own).otherwise(F.col("champion_record"))
    return decision.select("model_name", record.alias("record"))


def latest_run(runs: DataFrame | None) -> int:
    """The greatest run id of a log, 0 for an empty one."""
    return (0 if runs is None else runs.agg(F.max("run_id")).first()[0]) or 0


def append_run(spark: SparkSession, run_log: str, records: DataFrame, after: int | None = None) -> bool:
    """Appends records (one per decided model name) with the next run ids and the current time.

    With ``after``, they are appended only if that is still the latest run; otherwise the
    result is False, and the decision must be taken again. The next run id is claimed first,
    together with the records. Whoever finds it claimed completes the other run's entry, in case
    that run was lost in between; an entry written twice counts once.
    """
    rows = [(row["model_name"], row["record"]) for row in records.collect()]
    while True:
        latest = latest_run(read_or_none(spark, run_log))
        if after is not None and latest != after:
            return False
        claim = f"{run_log}/_claims/{latest + 1}"
        claimed = publish(spark, claim, json.dumps([datetime.now(timezone.utc).isoformat(), rows]))
        recorded_at, entries = json.loads(published(spark, claim))
        at = datetime.fromisoformat(recorded_at)
        staged = [(latest + i, name, at, record) for i, (name, record) in enumerate(entries, 1)]
        spark.createDataFrame(staged, RUN_SCHEMA).write.mode("append").parquet(run_log)
        if claimed:
            return True


DECISION_SCHEMA = (
    "run_id bigint, model_name string, precision double, decision_no bigint, "
    "champion_run_id bigint, champion_precision double, promoted boolean"
)


def _decided(spark: SparkSession, log: str, model_name: str, run_id: int, precision: float, margin: float) -> None:
    """Records one challenger's decision under the next free number of its model name.

    Only one run can take a number. Whoever comes second reads what the first one
    recorded and compares again, so a decision always names the champion it replaced.
    """
    prefix = f"{log}/{hashlib.md5(model_name.encode('utf-8')).hexdigest()}"
    while True:
        number, champion = published_count(spark, f"{prefix}-*.json") + 1, (None, None)
        if number > 1:
            before = json.loads(published(spark, f"{prefix}-{number - 1}.json"))
            side = "" if before["promoted"] else "champion_"
            champion = before[f"{side}run_id"], before[f"{side}precision"]
        promoted = champion[0] is None or champion[1] - precision <= -margin
        values = (run_id, model_name, precision, number, *champion, promoted)
        names = ("run_id", "model_name", "precision", "decision_no", "champion_run_id", "champion_precision", "promoted")
        if publish(spark, f"{prefix}-{number}.json", json.dumps(dict(zip(names, values, strict=True)))):
            return


def champion_contest(challengers: DataFrame, log: str, margin: float = PROMOTION_MARGIN, at_once: int = 8) -> DataFrame:
    """Lets all challengers (run_id, model_name, precision) seek promotion at the same time; returns the log.

    There is one challenger per training run, so they fit the driver, where each decides on
    its own, as training runs of different applications do.
    """
    spark = challengers.sparkSession
    with ThreadPoolExecutor(at_once) as pool:
        for done in [pool.submit(_decided, spark, log, r["model_name"], r["run_id"], r["precision"], margin) for r in challengers.collect()]:
            done.result()
    return spark.read.schema(DECISION_SCHEMA).json(f"{log}/*.json")


def readable_challengers(runs: DataFrame) -> DataFrame:
    """(run_id, model_name, precision) of every run with a readable record."""
    parsed = runs.distinct().select("run_id", "model_name", parse_record("record").alias("_r"))
    return parsed.filter("_r.readable").select("run_id", "model_name", F.col("_r.precision").alias("precision"))


_RUNS_LATEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_runs),
latest AS (SELECT model_name, arg_max(run_id, (recorded_at, run_id)) AS run_id,
             arg_max(record, (recorded_at, run_id)) AS record FROM r GROUP BY model_name),
parsed AS (
  SELECT *, CASE WHEN json_valid(record) AND json_type(CASE WHEN json_valid(record) THEN record END) = 'OBJECT'
    THEN record END AS jr FROM latest),
fields AS (
  SELECT model_name, run_id,
    CASE WHEN json_type(jr, '$.model_hash') NOT IN ('NULL') THEN json_extract_string(jr, '$.model_hash') END AS model_hash,
    CASE WHEN json_type(jr, '$.precision') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jr, '$.precision') AS DOUBLE)
         WHEN json_type(jr, '$.precision') = 'VARCHAR' AND regexp_full_match(json_extract_string(jr, '$.precision'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(json_extract_string(jr, '$.precision') AS DOUBLE) END AS precision,
    CASE WHEN json_type(jr, '$.recall') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(jr, '$.recall') AS DOUBLE)
         WHEN json_type(jr, '$.recall') = 'VARCHAR' AND regexp_full_match(json_extract_string(jr, '$.recall'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(json_extract_string(jr, '$.recall') AS DOUBLE) END AS recall
  FROM parsed)
SELECT model_name, run_id, (model_hash IS NOT NULL AND precision IS NOT NULL AND isfinite(precision)) AS has_champion,
  CASE WHEN model_hash IS NOT NULL AND precision IS NOT NULL AND isfinite(precision) THEN model_hash END AS model_hash,
  CASE WHEN model_hash IS NOT NULL AND precision IS NOT NULL AND isfinite(precision) THEN precision END AS precision,
  CASE WHEN model_hash IS NOT NULL AND precision IS NOT NULL AND isfinite(precision) AND isfinite(recall) THEN recall END AS recall
FROM fields
"""

CHAMPION_CURRENT_SQL = _RUNS_LATEST_SQL


def champion_select_sql(challenger_counts_sql: str, model_name: str = "readmission_trees") -> str:
    """DuckDB statement of the decision for a challenger given by a one-row (tn, fp, fn, tp) query."""
    return f"""
WITH champ AS (SELECT * FROM ({CHAMPION_CURRENT_SQL}) WHERE model_name = '{model_name}'),
chall AS (SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS challenger_precision FROM ({challenger_counts_sql}))
SELECT '{model_name}' AS model_name, champ.precision AS champion_precision, chall.challenger_precision,
  champ.precision IS NULL OR champ.precision - chall.challenger_precision <= -0.0001 AS promoted
FROM chall LEFT JOIN champ ON true
"""
