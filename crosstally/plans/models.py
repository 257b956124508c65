"""Fitted models over the reconciliation: volume forecast, EM attribution and
gap anomaly scoring.

Each model first reduces the inputs with Spark aggregates to a per-site (or
per ad group) summary, so whatever runs per group sees summaries, not rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crosstally.functions.expressions import as_date, date_lit
from crosstally.operators import crm as crm_ops
from crosstally.operators.analytics import ADS_TRIPLE, GA_TRIPLE, typed_report
from crosstally.session import materialize, run_folder

MIN_TRAINING_DAYS = 28


def _forecast_weights(first: dt.date, target: dt.date) -> list[float]:
    """Weights w of a day's features such that the forecast is the sum of count * (w . features).

    The features are 1, the days since ``target`` and six weekday indicators,
    Monday being the base. Least squares predicts x0' (X'X)^-1 X'y, and all
    sites share the training days X, so x0' (X'X)^-1 is the same for each.
    """
    days = np.arange((first - target).days, 1)
    weekday = (target.weekday() + days) % 7
    x = np.column_stack([np.ones(len(days)), days, *(weekday == k for k in range(1, 7))])
    return np.linalg.solve(x[:-1].T @ x[:-1], x[-1]).tolist()


def volume_forecast(spark: SparkSession, crm: DataFrame, as_of: dt.date | str,
                    factor: float = 0.7) -> DataFrame:
    """Per site: yesterday's paid CRM count against an OLS trend-and-weekday forecast.

    The model is count = a + b*t + weekday effects, fitted on each site's
    calendar days before yesterday, from the export's first day on; days
    without records count as 0. The forecast is a weighted sum of a site's
    records, so one aggregate yields it. Fewer than 28 training days give no
    forecast. Every site of the export has a row, also when yesterday has no records.
    """
    target = as_date(as_of) - dt.timedelta(days=1)
    first = crm.agg(F.min("date")).first()[0]
    predicted = F.lit(None).cast("double")
    if first is not None and (target - first).days >= MIN_TRAINING_DAYS:
        base, slope, *effects = _forecast_weights(first, target)
        weight = (F.lit(base) + slope * F.datediff("date", date_lit(target))
                  + F.get(F.array(*map(F.lit, [0.0, *effects])), F.weekday("date")))
        predicted = F.coalesce(F.sum(F.when(F.col("date") < date_lit(target), weight)), F.lit(0.0))
    out = crm_ops.paid_deals(crm).groupBy("hostname").agg(
        F.count_if(F.col("date") == date_lit(target)).alias("actual"), predicted.alias("predicted"))
    return out.select("hostname", date_lit(target).alias("date"), "actual", "predicted",
                      F.coalesce(F.col("actual") < factor * F.col("predicted"), F.lit(False)).alias("alert"))


def em_attribution(spark: SparkSession, crm: DataFrame, ga: DataFrame, ads: DataFrame,
                   tolerance: float = 1e-3, max_rounds: int = 50) -> DataFrame:
    """Allocate ad conversions to sites by expectation-maximisation.

    Each ad group may lead to several sites (those the analytics report
    shows with its ids). Its share per site starts at the report's event
    shares. In each round the conversions of a group on a day are split in
    proportion to share x the site's CRM deals that day (the expected deals
    explained), and each share is re-estimated as the group's allocated
    total over its total conversions. Rounds stop when no share moves by
    more than ``tolerance``, or after ``max_rounds``: then ``converged`` is false
    in every row.
    Groups without a site go to a NULL host, so totals are conserved.

    The candidate table (ad group, day, site, conversions, CRM deals) is
    built once. A round is then one shuffle: hash-partitioned by ad group,
    the per-(group, day) normalisation (a window) and the per-(group, site)
    sums need no further exchange. Every round's shares are written to the
    shared workspace and read back, which keeps each round's plan small and
    makes a lost executor redo only the current round.
    """
    folder = run_folder(spark, "em-attribution")
    typed = typed_report(ga).where(F.col("hostname").isNotNull())
    for c in GA_TRIPLE:
        typed = typed.where(F.col(c).isNotNull())
    prior = (typed.groupBy(*GA_TRIPLE, "hostname").agg(F.sum("totalEvents").alias("w"))
             .withColumnsRenamed(dict(zip(GA_TRIPLE, ADS_TRIPLE))))
    group_weight = W.partitionBy(*ADS_TRIPLE)
    share = materialize(
        prior.select(*ADS_TRIPLE, "hostname",
                     F.coalesce(F.col("w") / F.nullif(F.sum("w").over(group_weight), F.lit(0)),
                                F.lit(1.0) / F.count(F.lit(1)).over(group_weight)).alias("share")),
        f"{folder}/shares_0")
    conv = (ads.groupBy(*ADS_TRIPLE, "date").agg(F.sum(F.coalesce("conversions", F.lit(0.0))).alias("conv"))
            .withColumn("g", F.sum("conv").over(group_weight)))
    deals = crm_ops.site_day_deals(crm_ops.paid_deals(crm)).select("hostname", "date", "crm_deals")
    base = materialize(
        conv.join(share.select(*ADS_TRIPLE, "hostname"), ADS_TRIPLE)
        .join(deals, ["hostname", "date"], "left")
        .select(*ADS_TRIPLE, "date", "hostname", "conv", "g",
                F.coalesce(F.col("crm_deals"), F.lit(0)).cast("double").alias("crm")),
        f"{folder}/candidates")
    day = W.partitionBy(*ADS_TRIPLE, "date")

    def allocate(shares: DataFrame) -> DataFrame:
        scored = (base.join(shares, [*ADS_TRIPLE, "hostname"]).repartition(*ADS_TRIPLE)
                  .withColumn("score", F.col("share") * F.col("crm")))
        z, s = F.sum("score").over(day), F.sum("share").over(day)
        return scored.withColumn("alloc", F.col("conv") * F.when(z > 0, F.col("score") / z)
                                 .otherwise(F.col("share") / s))

    converged = False
    for rounds in range(1, max_rounds + 1):
        sums = allocate(share).groupBy(*ADS_TRIPLE, "hostname").agg(
            F.sum("alloc").alias("a"), F.first("g").alias("g"), F.first("share").alias("old"))
        new = F.when(F.col("g") > 0, F.col("a") / F.col("g")).otherwise(F.col("old"))
        updated = materialize(sums.select(*ADS_TRIPLE, "hostname", new.alias("share"),
                                          F.abs(new - F.col("old")).alias("moved")),
                              f"{folder}/shares_{rounds}")
        share = updated.select(*ADS_TRIPLE, "hostname", "share")
        converged = updated.where(F.col("moved") > tolerance).isEmpty()
        if converged:
            break
    placed = allocate(share).groupBy("hostname", "date").agg(F.sum("alloc").alias("em_conversions"))
    orphan = (conv.join(share.select(*ADS_TRIPLE).distinct(), ADS_TRIPLE, "left_anti")
              .groupBy("date").agg(F.sum("conv").alias("em_conversions"))
              .select(F.lit(None).cast("string").alias("hostname"), "date", "em_conversions"))
    return (placed.unionByName(orphan).join(deals, ["hostname", "date"], "left")
            .select("hostname", "date", "em_conversions",
                    F.coalesce("crm_deals", F.lit(0)).cast("long").alias("crm_deals"),
                    F.lit(converged).alias("converged")))


def gap_anomalies(stats: DataFrame, threshold: float = 3.5, accuracy: int = 10_000,
                  lasting_days: int = 2) -> DataFrame:
    """Score each site-day's ads-versus-CRM gap against the site's own history.

    The gap is log((ads + 1) / (crm + 1)). Per site, the median and the
    median absolute deviation (MAD) of the gap are learned with mergeable
    quantile sketches; the modified z-score 0.6745 * (gap - median) / MAD
    marks a site-day as an anomaly when it reaches ``threshold``. Where more
    than half of a site's gaps are equal, the MAD is 0 and the mean absolute
    deviation takes its place (gap - median over 1.2533 times it). Sites
    whose gap is steady (a standing attribution offset) thus stay quiet,
    while a break from the site's own pattern is flagged. ``run_days`` is
    the length of the run of consecutive anomalous days ending on the day,
    and ``incident`` marks runs of at least ``lasting_days``: a lasting
    integration fault rather than one day of noise.
    """
    gap = F.log((F.col("ads_deals") + 1.0) / (F.col("crm_deals") + 1.0))
    scored = stats.select("hostname", "date", "crm_deals", "ads_deals", gap.alias("gap"))
    centre = scored.groupBy("hostname").agg(F.percentile_approx("gap", 0.5, accuracy).alias("median_gap"))
    off = F.col("gap") - F.col("median_gap")
    spread = scored.join(centre, "hostname").groupBy("hostname").agg(
        F.percentile_approx(F.abs(off), 0.5, accuracy).alias("mad"), F.avg(F.abs(off)).alias("mean_off"))
    z = (F.when(F.col("mad") > 0, 0.6745 * off / F.col("mad"))
         .when(F.col("mean_off") > 0, off / (1.2533 * F.col("mean_off"))))
    flagged = (scored.join(centre.join(spread, "hostname"), "hostname")
               .withColumn("score", z)
               .withColumn("anomaly", F.coalesce(F.abs(F.col("score")) >= threshold, F.lit(False))))
    by_day = W.partitionBy("hostname").orderBy("date")
    runs = (flagged.where("anomaly")
            .withColumn("island", F.date_sub("date", F.row_number().over(by_day).cast("int")))
            .withColumn("run_days", F.row_number().over(W.partitionBy("hostname", "island").orderBy("date")))
            .select("hostname", "date", "run_days"))
    return (flagged.join(runs, ["hostname", "date"], "left")
            .select("hostname", "date", "crm_deals", "ads_deals", "gap", "median_gap", "mad", "score", "anomaly",
                    F.coalesce(F.col("run_days"), F.lit(0)).cast("int").alias("run_days"),
                    (F.coalesce(F.col("run_days"), F.lit(0)) >= lasting_days).alias("incident")))
