"""Models learned from page loads with Spark ML: user segments, checkout
propensity, and a daily volume forecast.  Training and scoring are
distributed Spark ML jobs over per-user or per-day feature rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.time import day_of_week, utc_date
from tidepool.operators.reports import SITE_PAGES, user_page_matrix
from tidepool.operators.sequences import user_loads

PAGE_FEATURES = list(SITE_PAGES) + ["other_pages"]


def user_page_shares(model: DataFrame) -> DataFrame:
    """Per user: page loads and the share of them on each site page (and other pages)."""
    m = user_page_matrix(model)
    total = sum((F.col(c) for c in PAGE_FEATURES), F.lit(0))
    return m.select("user_name", total.alias("num_page_loads"),
                    *[(F.col(c) / total).alias(f"{c}_share") for c in PAGE_FEATURES])


def kmeans_user_segments(shares: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Segment users by their page-share vectors with k-means (k-means|| start).

    ``shares`` is user_page_shares of the model; each k-means iteration
    passes over it, so callers store it first.  Returns user_name, segment
    (0..k-1), num_page_loads and the shares.
    """
    cols = [f"{c}_share" for c in PAGE_FEATURES]
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(shares)
    fitted = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    return fitted.transform(features).select("user_name", F.col("segment").cast("int"),
                                             "num_page_loads", *cols)


#: Pages counted as features of the checkout model (the target page is excluded).
PROPENSITY_PAGES = {"home": "/home", "about": "/about", "contact": "/contact",
                    "products": "/products", "cart": "/cart"}


def checkout_examples(model: DataFrame) -> DataFrame:
    """One row per (user, date): counts of that day's loads before its first checkout.

    label is 1 when the user reached '/checkout' that day; for such days only
    the loads strictly before the first checkout are counted, otherwise all.
    """
    loads = user_loads(model).withColumn("date", utc_date(F.col("event_ts")))
    first_checkout = (loads.where(F.col("page") == "/checkout").groupBy("user_name", "date")
                      .agg(F.min("event_ts").alias("checkout_ts")))
    joined = loads.join(first_checkout, ["user_name", "date"], "left")
    earlier = F.col("checkout_ts").isNull() | (F.col("event_ts") < F.col("checkout_ts"))
    aggs = [F.count_if(earlier & (F.col("page") == p)).alias(name) for name, p in PROPENSITY_PAGES.items()]
    aggs += [F.count_if(earlier).alias("loads_before"),
             F.max(F.col("checkout_ts").isNotNull().cast("int")).alias("label")]
    return joined.groupBy("user_name", "date").agg(*aggs).withColumn(
        "day_of_week", day_of_week(F.col("date")))


@dataclass
class PropensityModel:
    scores: DataFrame
    test_auc: float


def checkout_propensity(examples: DataFrame, test_share: float = 0.2, seed: int = 7) -> PropensityModel:
    """Fit gradient-boosted trees on a hash-split training part and score every (user, date).

    Trees capture the uneven effect of the number of earlier loads.  The
    split depends only on the user name, so no user is in both parts; the
    area under the ROC curve is measured on the held-out users.  ``examples``
    is checkout_examples of the model, stored by the caller since boosting
    passes over it many times.
    """
    feats = list(PROPENSITY_PAGES) + ["loads_before"]
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(
        examples.withColumns({c: F.col(c).cast("double") for c in feats})
    ).withColumn("label", F.col("label").cast("double"))
    held_out = F.pmod(F.xxhash64(F.lit(seed), "user_name"), F.lit(1000)) < int(test_share * 1000)
    train, test = data.where(~held_out), data.where(held_out)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=seed)
    fitted = gbt.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(fitted.transform(test))
    scored = fitted.transform(data).select(
        "user_name", "date", F.col("label").cast("int").alias("reached_checkout"),
        vector_to_array("probability")[1].alias("checkout_probability"),
        held_out.alias("held_out"))
    return PropensityModel(scored, auc)


def daily_counts(model: DataFrame) -> DataFrame:
    """Model rows per UTC event date (rows with a time only)."""
    return (model.where(F.col("event_ts").isNotNull())
            .groupBy(utc_date(F.col("event_ts")).alias("date")).agg(F.count(F.lit(1)).alias("n")))


def daily_load_forecast(per_day: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast page loads for the ``horizon`` days after the last event date.

    ``per_day`` is daily_counts of the model (one row per date, stored by the
    caller: the solver passes over it repeatedly).  A linear trend plus
    weekday effects is fitted to the whole history; days without loads in
    between count as 0.  Only at its edges days are left out, as they often
    hold strays or have not landed completely: at either end those with less
    than half the median of the seven days next to them, and at the start a
    run of days with a twentieth of all loads at most, each below a tenth of
    the median of the week that follows.  Forecasts are floored at 0.
    """
    def median(first: int, last: int) -> Column:
        near = F.sort_array(F.collect_list("n").over(by_date.rowsBetween(first, last)))
        return F.get(near, F.floor(F.size(near) / 2).cast("int"))

    by_date = Window.orderBy("date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    strays = ((F.count("n").over(by_date.rowsBetween(0, 6)) == 7) & (10 * F.max("n").over(before) < median(0, 6))
              & (20 * F.sum("n").over(before) <= F.sum("n").over(Window.partitionBy())))
    judged = per_day.select("date", strays.alias("strays"), (2 * F.col("n") >= F.coalesce(median(1, 7), F.lit(0))).alias("starts"),
                            (2 * F.col("n") >= F.coalesce(median(-7, -1), F.lit(0))).alias("ends"))
    judged = judged.withColumn("after", F.max(F.when(F.col("strays"), F.col("date"))).over(Window.partitionBy()))
    first = F.col("starts") & (F.col("after").isNull() | (F.col("date") >= F.col("after")))
    bounds = judged.agg(F.max("date").alias("last"), F.min(F.when(first, F.col("date"))).alias("from"),
                        F.max(F.when(F.col("ends"), F.col("date"))).alias("to"))
    days = bounds.select(F.explode(F.sequence("from", "to")).alias("date"), "last")
    hist = (days.join(per_day, "date", "left")
            .select("date", "last", F.coalesce("n", F.lit(0)).cast("double").alias("label")))
    future = bounds.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon)))
                           .alias("date"), "last")

    def features(df: DataFrame) -> DataFrame:
        dow = day_of_week(F.col("date"))
        cols = {"t": F.datediff("date", "last").cast("double")}
        cols.update({f"dow{i}": (dow == i).cast("double") for i in range(2, 8)})
        out = df.withColumns(cols)
        return VectorAssembler(inputCols=list(cols), outputCol="features").transform(out)

    fitted = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1).fit(features(hist))
    pred = fitted.transform(features(future))
    return pred.select("date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_page_loads"))
