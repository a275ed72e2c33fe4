"""Classification and calibration metrics of a scored table (label, score).

All metrics are aggregations: rows are reduced map-side to per-bin or per-score
sums, and only those small tables are combined. The scored set used by the
reports is a deliberately miscalibrated score from a salted hash of the key and
the label, so each metric can be checked exactly without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import binary_label, scored_probability
from staylens.operators.common import distinct_encounters
from staylens.session import output_path

# Equal-mass bins of the debiased calibration error.
EQUAL_MASS_BINS = 15


def scored_set(encounters: DataFrame, key: str = "encounter_id") -> DataFrame:
    """(encounter_id, y, p): one row per distinct encounter with its label and test score."""
    stays = distinct_encounters(encounters.select(key, "readmitted"))
    labelled = stays.select(key, binary_label("readmitted").alias("y"))
    return labelled.withColumn("p", scored_probability(key, "y"))


def confusion_counts(scored: DataFrame, label: str = "y", score: str = "p", threshold: float = 0.5) -> DataFrame:
    """One row: tn, fp, fn, tp of predicting 1 when the score is above the threshold."""
    pred = F.col(score) > F.lit(threshold)
    pos = F.col(label) == F.lit(1)
    return scored.agg(
        F.count_if(~pos & ~pred).cast("bigint").alias("tn"),
        F.count_if(~pos & pred).cast("bigint").alias("fp"),
        F.count_if(pos & ~pred).cast("bigint").alias("fn"),
        F.count_if(pos & pred).cast("bigint").alias("tp"),
    )


def precision_recall_columns():
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [
        F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).cast("double").alias("precision"),
        F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).cast("double").alias("recall"),
    ]


def precision_recall(scored: DataFrame, label: str = "y", score: str = "p", threshold: float = 0.5) -> DataFrame:
    """One row: precision and recall of the positive class, 0 when undefined."""
    return confusion_counts(scored, label, score, threshold).select(*precision_recall_columns())


def brier_score(scored: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """One row: rows and the mean squared gap between score and label."""
    gap = F.col(score) - F.col(label)
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(gap * gap).alias("brier_score"))


def _bin_of(value, bins: int):
    """Index i (1..bins) of the bin ((i-1)/bins, i/bins] holding the value."""
    total = None
    for j in range(bins):
        hit = F.when(value > F.lit(j / bins), F.lit(1)).otherwise(F.lit(0))
        total = hit if total is None else total + hit
    return total


def top_label_ece(scored: DataFrame, label: str = "y", probabilities: str | None = None, score: str = "p", bins: int = 10) -> DataFrame:
    """One row: expected calibration error of the top-class probability.

    ``probabilities`` names an array column of class probabilities; without it the
    classes are [1 - score, score]. Ties of the top probability go to the lower
    class, and correctness is compared row by row.
    """
    probs = F.col(probabilities) if probabilities else F.array(F.lit(1.0) - F.col(score), F.col(score))
    rows = scored.select(F.col(label).alias("_y"), probs.alias("_probs"))
    confidence = F.array_max("_probs")
    predicted = F.array_position(F.col("_probs"), confidence) - F.lit(1)
    binned = rows.select(
        confidence.alias("_conf"),
        (predicted == F.col("_y")).cast("double").alias("_correct"),
    ).withColumn("_bin", _bin_of(F.col("_conf"), bins))
    per_bin = binned.groupBy("_bin").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_conf").alias("_conf"), F.avg("_correct").alias("_acc")
    )
    return per_bin.agg(
        (F.sum(F.col("_n") * F.abs(F.col("_conf") - F.col("_acc"))) / F.sum("_n")).alias("ece")
    )


def decile_table(scored: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """Per tenth of the score: count, mean score, positives, observed rate, share and weighted gap."""
    decile = F.floor(F.col(score) * F.lit(100) / F.lit(10)).cast("bigint")
    per = scored.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.avg(score).alias("confidence"),
        F.sum(label).cast("bigint").alias("readmitted_dummy"),
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return (
        per.withColumn("accuracy", F.col("readmitted_dummy") / F.col("count"))
        .withColumn("percent_of_total", share)
        .withColumn("calibration_metric", F.col("percent_of_total") * F.abs(F.col("accuracy") - F.col("confidence")))
    )


def decile_error(scored: DataFrame, label: str = "y", score: str = "p") -> DataFrame:
    """One row: the sum of the decile table's weighted gaps."""
    return decile_table(scored, label, score).agg(F.sum("calibration_metric").alias("decile_error"))


def reliability_curve(scored: DataFrame, label: str = "y", score: str = "p", bins: int = 10) -> DataFrame:
    """Mean score and observed rate per non-empty bin (i/bins, (i+1)/bins], 0 in bin 0."""
    index = F.greatest(_bin_of(F.col(score), bins) - F.lit(1), F.lit(0)).cast("int")
    return scored.groupBy(index.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(score).alias("mean_p"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )


def _score_levels(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_sy"), F.sum(score).alias("_sp")
    )


def running_totals(rows: DataFrame, order: str, totals: dict[str, str], ranges: int | None = None) -> DataFrame:
    """Adds, for each (column, new column) pair, the column's sum up to and including the row.

    ``order`` must be unique. Rows are dealt into even ranges of it and stored with the
    number of their range; each range adds up its own rows and starts from the total of
    the ranges before it, so no task sees all rows.
    """
    spark = rows.sparkSession
    path = output_path(spark, "ranges")
    dealt = rows.repartitionByRange(*([ranges] if ranges else []), order)
    dealt.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    # One row per range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(*[F.sum(c).alias(out) for c, out in totals.items()])
    starts = sums.select("_range", *[F.coalesce(F.sum(out).over(before), F.lit(0)).alias(f"_from_{out}") for out in totals.values()])
    own = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(starts, "_range").select(
        *rows.columns, *[(F.sum(c).over(own) + F.col(f"_from_{out}")).alias(out) for c, out in totals.items()]
    )


def _exact_edges(levels: DataFrame, n: int, bins: int) -> list[float]:
    """Edge k (1..bins-1): the smallest score with at least k*n/bins rows at or below it."""
    cumulated = running_totals(levels.select("_p", "_n"), "_p", {"_n": "_cum"})
    edges = [F.min(F.when(F.col("_cum") >= F.lit(k * n / bins), F.col("_p"))) for k in range(1, bins)]
    return [float(edge) for edge in cumulated.agg(*edges).first()]


def threshold_curve(scored: DataFrame, label: str = "y", score: str = "p", ranges: int | None = None) -> DataFrame:
    """Per distinct score as cut-off: rows flagged, precision, recall, false alarms and ROC area so far.

    ``area`` lies under the straight lines that join the points of all higher cut-offs and
    this one, starting from (0, 0); at the lowest cut-off it is the whole area under the curve.
    """
    positive = F.col(label).cast("bigint")
    levels = scored.groupBy(F.col(score).alias("threshold")).agg(F.count(F.lit(1)).alias("_n"), F.sum(positive).alias("_pos"))
    falling = levels.withColumn("_order", -F.col("threshold"))
    counted = running_totals(falling, "_order", {"_n": "flagged", "_pos": "tp"}, ranges)
    # The trapezoid of a level, in rows: its negatives times the mean of the positives before and after it.
    strip = (F.col("_n") - F.col("_pos")) * (F.col("tp") - F.col("_pos") / F.lit(2.0))
    summed = running_totals(counted.withColumn("_strip", strip), "_order", {"_strip": "_strips"}, ranges)
    positives, negatives = (float(v or 0) for v in levels.agg(F.sum("_pos"), F.sum(F.col("_n") - F.col("_pos"))).first())

    def share(part, whole: float):
        return part / F.lit(whole) if whole else F.lit(0.0)

    return summed.select(
        "threshold",
        "flagged",
        "tp",
        (F.col("tp") / F.col("flagged")).alias("precision"),
        share(F.col("tp"), positives).alias("recall"),
        share(F.col("flagged") - F.col("tp"), negatives).alias("false_positive_rate"),
        share(F.col("_strips"), positives * negatives).alias("area"),
    )


def _debiased(levels_binned: DataFrame, n: int) -> DataFrame:
    per_bin = levels_binned.groupBy("_bin").agg(
        F.sum("_n").alias("nb"), F.sum("_sp").alias("sp"), F.sum("_sy").alias("sy")
    )
    mp = F.col("sp") / F.col("nb")
    my = F.col("sy") / F.col("nb")
    term = F.when(
        F.col("nb") >= F.lit(2),
        (F.col("nb") / F.lit(float(n))) * ((mp - my) * (mp - my) - my * (F.lit(1.0) - my) / (F.col("nb") - F.lit(1))),
    ).otherwise(F.lit(0.0))
    return per_bin.agg(F.count(F.lit(1)).alias("_bins"), F.sum(term).alias("_ce2"))


def debiased_calibration_error(scored: DataFrame, label: str = "y", score: str = "p", bins: int = EQUAL_MASS_BINS) -> DataFrame:
    """One row: bins used and the debiased L2 calibration error over equal-mass bins.

    With fewer than n/4 distinct scores each score is its own bin; otherwise the
    edges are exact order statistics and equal scores share a bin.
    """
    levels = _score_levels(scored, label, score)
    totals = levels.agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("d")).first()
    n, distinct = int(totals["n"] or 0), int(totals["d"] or 0)
    spark = scored.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None)], "n_bins bigint, calibration_error double")
    if distinct < n / 4:
        binned = levels.withColumn("_bin", F.col("_p"))
        n_bins = distinct
    else:
        edges = _exact_edges(levels, n, bins)
        binned = levels.withColumn("_bin", F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < F.col("_p"))))
        n_bins = bins
    ce2 = _debiased(binned, n)
    return ce2.select(
        F.lit(n_bins).cast("bigint").alias("n_bins"),
        F.sqrt(F.greatest(F.col("_ce2"), F.lit(0.0))).alias("calibration_error"),
    )


def debiased_calibration_error_approx(
    scored: DataFrame, label: str = "y", score: str = "p", bins: int = EQUAL_MASS_BINS, accuracy: int = 10000
) -> DataFrame:
    """One row: the debiased calibration error over equal-mass bins from approximate quantiles.

    ``percentile_approx`` places each edge within n/accuracy ranks of the exact one
    with one pass and bounded memory, whatever the number of distinct scores.
    """
    fractions = [k / bins for k in range(1, bins)]
    summary = scored.agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(score, fractions, accuracy).alias("edges")
    ).first()
    n = int(summary["n"])
    if n == 0:
        return scored.sparkSession.createDataFrame([(None,)], "calibration_error double")
    # bins - 1 edge values: a bounded literal, not a join.
    edges = F.array(*[F.lit(float(e)) for e in summary["edges"]])
    binned = _score_levels(scored, label, score).withColumn(
        "_bin", F.size(F.filter(edges, lambda e: e < F.col("_p")))
    )
    return _debiased(binned, n).select(F.sqrt(F.greatest(F.col("_ce2"), F.lit(0.0))).alias("calibration_error"))


def _bin_sql(value: str, bins: int) -> str:
    return " + ".join(f"CAST({value} > CAST({j / bins!r} AS DOUBLE) AS INTEGER)" for j in range(bins))


_SCORED_SQL = """(SELECT encounter_id, y,
    (floor(1000.0 * (0.6 * (CAST(('0x' || substring(md5('p:' || CAST(encounter_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) + 0.4 * y)) + 0.5) / 1000.0 AS p
  FROM (SELECT encounter_id, CASE WHEN readmitted IS NOT DISTINCT FROM 'NO' THEN 0 ELSE 1 END AS y
        FROM (SELECT DISTINCT ON (encounter_id) * FROM encounters)))"""

SCORED_SET_SQL = f"SELECT * FROM {_SCORED_SQL}"

CONFUSION_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE y = 0 AND p <= 0.5) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE y = 0 AND p > 0.5) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE y = 1 AND p <= 0.5) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE y = 1 AND p > 0.5) AS BIGINT) AS tp
FROM {_SCORED_SQL}
"""

PRECISION_RECALL_SQL = f"""
SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM ({CONFUSION_COUNTS_SQL})
"""

BRIER_SCORE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n, avg((p - y) * (p - y)) AS brier_score FROM {_SCORED_SQL}"

TOP_LABEL_ECE_SQL = f"""
WITH r AS (
  SELECT greatest(1 - p, p) AS conf, CASE WHEN p > 1 - p THEN 1 ELSE 0 END AS pred, y FROM {_SCORED_SQL}),
b AS (SELECT {_bin_sql("conf", 10)} AS bin, conf, CAST(pred = y AS DOUBLE) AS correct FROM r),
per AS (SELECT bin, count(*) AS n, avg(conf) AS conf, avg(correct) AS acc FROM b GROUP BY bin)
SELECT sum(n * abs(conf - acc)) / sum(n) AS ece FROM per
"""

DECILE_TABLE_SQL = f"""
WITH per AS (
  SELECT CAST(floor(p * 100 / 10) AS BIGINT) AS decile, CAST(count(*) AS BIGINT) AS count, avg(p) AS confidence,
    CAST(sum(y) AS BIGINT) AS readmitted_dummy
  FROM {_SCORED_SQL} GROUP BY 1)
SELECT decile, count, confidence, readmitted_dummy, readmitted_dummy / count AS accuracy,
  count / sum(count) OVER () AS percent_of_total,
  count / sum(count) OVER () * abs(readmitted_dummy / count - confidence) AS calibration_metric
FROM per
"""

DECILE_ERROR_SQL = f"SELECT sum(calibration_metric) AS decile_error FROM ({DECILE_TABLE_SQL})"

RELIABILITY_CURVE_SQL = f"""
SELECT CAST(greatest({_bin_sql("p", 10)} - 1, 0) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n,
  avg(p) AS mean_p, avg(CAST(y AS DOUBLE)) AS observed_rate
FROM {_SCORED_SQL} GROUP BY 1
"""

DEBIASED_CALIBRATION_ERROR_SQL = f"""
WITH s AS {_SCORED_SQL},
tot AS (SELECT count(*) AS n, count(DISTINCT p) AS d FROM s),
lv AS (SELECT p, count(*) AS c FROM s GROUP BY p),
cum AS (SELECT p, sum(c) OVER (ORDER BY p) AS cum FROM lv),
edges AS (SELECT k, (SELECT min(p) FROM cum, tot WHERE cum >= k * tot.n / 15.0) AS e FROM range(1, 15) t(k)),
binned AS (
  SELECT s.*, CASE WHEN (SELECT d FROM tot) < (SELECT n FROM tot) / 4.0 THEN p
    ELSE (SELECT count(*) FROM edges WHERE edges.e < s.p) END AS bin FROM s),
per AS (SELECT bin, count(*) AS nb, avg(p) AS mp, avg(CAST(y AS DOUBLE)) AS my FROM binned GROUP BY bin)
SELECT CAST(CASE WHEN (SELECT d FROM tot) < (SELECT n FROM tot) / 4.0 THEN (SELECT d FROM tot) ELSE 15 END AS BIGINT) AS n_bins,
  sqrt(greatest(sum(CASE WHEN nb >= 2 THEN nb / (SELECT n FROM tot) * ((mp - my) ^ 2 - my * (1 - my) / (nb - 1)) ELSE 0 END), 0)) AS calibration_error
FROM per
"""

THRESHOLD_CURVE_SQL = f"""
WITH l AS (SELECT p, count(*) AS n, sum(y) AS pos FROM {_SCORED_SQL} GROUP BY p),
c AS (SELECT p, sum(n) OVER w AS flagged, sum(pos) OVER w AS tp, (SELECT sum(pos) FROM l) AS all_pos,
        (SELECT sum(n - pos) FROM l) AS all_neg FROM l WINDOW w AS (ORDER BY p DESC)),
r AS (SELECT *, CASE WHEN all_pos = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / all_pos END AS recall,
        CASE WHEN all_neg = 0 THEN 0.0 ELSE CAST(flagged - tp AS DOUBLE) / all_neg END AS fpr FROM c),
s AS (SELECT *, (fpr - lag(fpr, 1, 0.0) OVER (ORDER BY p DESC)) * (recall + lag(recall, 1, 0.0) OVER (ORDER BY p DESC)) / 2 AS strip FROM r)
SELECT p AS threshold, CAST(flagged AS BIGINT) AS flagged, CAST(tp AS BIGINT) AS tp, CAST(tp AS DOUBLE) / flagged AS precision,
  recall, fpr AS false_positive_rate, sum(strip) OVER (ORDER BY p DESC) AS area FROM s
"""
