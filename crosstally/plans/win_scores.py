"""The chance that an open deal will be won, learned from closed deals."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.functions.expressions import strip_ws, url_host, usable_click
from crosstally.plans.deals import latest_per_deal
from crosstally.session import materialize, run_folder

# Known before a deal closes: nothing here follows from its outcome. Rare values of a text count as one.
TRAITS = ["host", "page", "channel", "contact", "click", "lead_days", "weekday"]
LEAST_SEEN = 20


def deal_traits(crm: DataFrame) -> DataFrame:
    """One row per deal with its outcome so far and its traits as texts."""
    contact = crm.groupBy("deal_id").agg(F.min("source").alias("source"), F.min("lead_date").alias("lead_date"))
    deals = latest_per_deal(crm).join(contact, "deal_id")
    traits = [
        F.lower(F.regexp_replace(url_host("url"), r"^(?i)www\.", "")), F.regexp_extract("url", r"^[^?#]*/([^/?#]*)", 1),
        F.lower(strip_ws("utm_source")), F.col("source"), usable_click("click_id").cast("string"),
        F.least(F.datediff("date", "lead_date"), F.lit(30)).cast("string"), F.dayofweek("date").cast("string")]
    won = F.when(F.col("current_stage") == "WON", True).when(F.col("current_stage") == "LOSE", False)
    return deals.select("deal_id", won.alias("won"), *(F.coalesce(F.nullif(t, F.lit("")), F.lit("none")).alias(name) for name, t in zip(TRAITS, traits)))


def win_scores(crm: DataFrame, held_out: str = "0", penalty: float = 0.02) -> DataFrame:
    """Score open deals, and those closed ones whose number ends in ``held_out``, which are not learned from.

    A logistic regression over the traits; the penalty draws it towards the overall share of won deals where
    there is little to learn from. Without closed deals all scores are null.
    """
    deals = materialize(deal_traits(crm), run_folder(crm.sparkSession, "win-scores") + "/deals")
    scored = F.col("won").isNull() | F.col("deal_id").endswith(held_out)
    learned = deals.where(~scored).withColumn("label", F.col("won").cast("double"))
    if learned.isEmpty():
        return deals.where(scored).select("deal_id", "won", F.lit(None).cast("double").alias("score"))
    for name in TRAITS:
        usual = learned.groupBy(name).agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= LEAST_SEEN).select(name, F.col(name).alias(f"{name}_usual"))
        deals, learned = (t.join(usual, name, "left").fillna("other", [f"{name}_usual"]) for t in (deals, learned))
    numbers, flags = ([f"{name}_{kind}" for name in TRAITS] for kind in ("number", "flags"))
    model = Pipeline(stages=[
        StringIndexer(inputCols=[f"{name}_usual" for name in TRAITS], outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"), VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(regParam=penalty, standardization=False)]).fit(learned)
    return model.transform(deals.where(scored)).select("deal_id", "won", vector_to_array("probability")[1].alias("score"))

