"""Machine learning on Spark MLlib: churn classifiers and their tuning, sales
forecasting, customer segmentation and product recommendations.

Training and scoring run as Spark jobs; only metrics and small models reach
the Spark driver.  Splits are seeded hashes of the entity key, so they do not
depend on how the input happens to be partitioned.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator,
)
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.columns import ts_lit, utc_date
from mercata.operators.boosting import search_boosting
from mercata.operators.ranking import assign_sequence
from mercata.plans.common import latest_orders, sold_orders
from mercata.plans.features import rfm_table
from mercata.session import cut_lineage
from mercata.sources.tables import Tables


def seeded_split(df: DataFrame, key: str, train_share: float = 0.8, seed: int = 42):
    """Deterministic train/test split by a seeded hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000)) < int(train_share * 10_000)
    return df.filter(bucket), df.filter(~bucket)


# --------------------------------------------------------------------------- churn

USERS_PER_TASK = 25_000
CHURN_CATEGORICAL = ["vip_level", "gender_s"]
CHURN_NUMERIC = ["age", "days_registered", "orders", "spend", "days_since_last_order", "has_order", "events",
                 "active_days"]


def churn_features(t: Tables, cutoff: str = "2024-03-01 00:00:00") -> DataFrame:
    """Per labelled user, features from data before ``cutoff`` only."""
    at = ts_lit(cutoff)
    users = t.shoppers.filter(F.col("churned").isNotNull()).select(
        "user_id", F.col("churned").cast("double").alias("label"), "vip_level",
        F.coalesce(F.col("gender").cast("string"), F.lit("unknown")).alias("gender_s"),
        F.floor(F.months_between(at, F.col("birthday").cast("timestamp")) / 12).cast("double").alias("age"),
        F.datediff(at, "register_time").cast("double").alias("days_registered"))
    o = latest_orders(t.order_log, ["user_id", "create_time", "total_amount"]).filter(
        F.col("user_id").isNotNull() & (F.col("create_time") < at))
    o = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                 F.sum(F.col("total_amount").cast("double")).alias("spend"),
                                 F.max("create_time").alias("_last"))
    ev = t.behavior_log.filter(F.col("user_id").isNotNull() & (F.col("event_time") < at))
    ev = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"),
                                   F.countDistinct(utc_date("event_time")).alias("active_days"))
    f = users.join(o, "user_id", "left").join(ev, "user_id", "left")
    return f.select(
        "user_id", "label", "vip_level", "gender_s", "age", "days_registered",
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.datediff(at, "_last").cast("double").alias("days_since_last_order"),
        F.col("_last").isNotNull().cast("double").alias("has_order"),
        F.coalesce("events", F.lit(0)).cast("double").alias("events"),
        F.coalesce("active_days", F.lit(0)).cast("double").alias("active_days"))


def churn_preparation() -> list:
    """Index (unseen values kept), one-hot, impute, assemble, standardise."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CHURN_CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CHURN_CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CHURN_CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=["age", "days_since_last_order"], outputCols=["age_i", "days_since_last_order_i"],
                  strategy="median")
    nums = [c if c not in ("age", "days_since_last_order") else f"{c}_i" for c in CHURN_NUMERIC]
    num_vec = VectorAssembler(inputCols=nums, outputCol="num_raw", handleInvalid="keep")
    scale = StandardScaler(inputCol="num_raw", outputCol="num_scaled", withMean=True, withStd=True)
    final = VectorAssembler(inputCols=["num_scaled", *[f"{c}_vec" for c in CHURN_CATEGORICAL]],
                            outputCol="features")
    return [*idx, ohe, imp, num_vec, scale, final]


def churn_classifiers() -> dict:
    return {
        "gbt": GBTClassifier(maxIter=50, maxDepth=5, stepSize=0.1, seed=42),
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=8, seed=42),
        "logistic": LogisticRegression(regParam=0.01, maxIter=100),
    }


def train_churn(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the three classifiers, score the held-out users, and compare them.
    With ``out_dir``, each fitted pipeline and its test predictions are saved."""
    data = cut_lineage(churn_features(Tables(spark, base_dir)))
    # Every task of the hundreds of training steps reports to the Spark driver, so users are not spread thinner than needed.
    data = data.coalesce(1 + data.count() // USERS_PER_TASK)
    train, test = seeded_split(data, "user_id")
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC")
    f1 = MulticlassClassificationEvaluator(metricName="f1")
    acc = MulticlassClassificationEvaluator(metricName="accuracy")
    rows = []
    for name, clf in churn_classifiers().items():
        model = Pipeline(stages=[*churn_preparation(), clf]).fit(train)
        pred = model.transform(test)
        rows.append((name, auc.evaluate(pred), f1.evaluate(pred), acc.evaluate(pred)))
        if out_dir:
            model.write().overwrite().save(f"{out_dir}/models/{name}")
            (pred.select("user_id", "label", "prediction", F.col("probability").cast("string").alias("probability"))
             .write.mode("overwrite").parquet(f"{out_dir}/predictions/{name}"))
    best = max(rows, key=lambda r: r[1])[0]
    return spark.createDataFrame([(n, a, f, c, n == best) for n, a, f, c in rows],
                                 "model STRING, auc DOUBLE, f1 DOUBLE, accuracy DOUBLE, best BOOLEAN")


def churn_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test AUC, weighted F1 and accuracy of three churn classifiers; best by AUC."""
    return train_churn(spark, base_dir)


def churn_model_tuning(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated AUC of 27 boosted-tree settings of depth, rounds and
    step size; the best setting is flagged."""
    train, _ = seeded_split(churn_features(Tables(spark, base_dir)), "user_id")
    train = cut_lineage(train)
    prepared = Pipeline(stages=churn_preparation()).fit(train).transform(train)
    found = cut_lineage(search_boosting(prepared, "user_id", [3, 5, 7], [30, 50, 100], [0.05, 0.1, 0.2], folds))
    best = found.agg(F.max(F.struct("cv_auc", -F.col("rounds"), -F.col("max_depth"), "step_size")).alias("_best"))
    return found.join(F.broadcast(best)).withColumn("best", F.struct(
        "cv_auc", -F.col("rounds"), -F.col("max_depth"), "step_size") == F.col("_best")).drop("_best")


# --------------------------------------------------------------------------- sales forecast


def daily_category_sales(t: Tables, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """Sales per date and category, zero-filled over every date of the period."""
    cats = t.products.select("category").distinct()
    grid = cats.withColumn("dt", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    sold = (sold_orders(t.order_log, ["product_id", "create_time", "total_amount"]).join(t.products.select("product_id", "category"), "product_id")
            .groupBy(utc_date("create_time").alias("dt"), "category")
            .agg(F.sum(F.col("total_amount").cast("double")).alias("sales")))
    s = grid.join(sold, ["dt", "category"], "left").withColumn("sales", F.coalesce("sales", F.lit(0.0)))
    # One series per category, one row per day: a bounded group.
    prev = F.lag("sales").over(Window.partitionBy("category").orderBy("dt"))
    return s.withColumns({"prev_sales": F.coalesce(prev, F.lit(0.0)), "dow": F.dayofweek("dt").cast("double"),
                          "month": F.month("dt").cast("double"),
                          "weekend": F.dayofweek("dt").isin(1, 7).cast("double")})


def sales_forecast(spark: SparkSession, base_dir: str, split_date: str = "2024-03-15",
                   out_dir: str | None = None) -> DataFrame:
    """Test error of boosted-tree and elastic-net forecasts of daily category sales."""
    s = daily_category_sales(Tables(spark, base_dir))
    train = s.filter(F.col("dt") < F.lit(split_date).cast("date"))
    test = s.filter(F.col("dt") >= F.lit(split_date).cast("date"))
    prep = [StringIndexer(inputCol="category", outputCol="cat_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["cat_idx"], outputCols=["cat_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["dow", "month", "weekend", "prev_sales", "cat_vec"], outputCol="features")]
    models = {"gbt": GBTRegressor(labelCol="sales", maxIter=100, maxDepth=5, seed=42),
              "elastic_net": LinearRegression(labelCol="sales", regParam=0.01, elasticNetParam=0.5)}
    rows = []
    for name, reg in models.items():
        fitted = Pipeline(stages=[*prep, reg]).fit(train)
        pred = fitted.transform(test)
        def ev(m):
            return RegressionEvaluator(labelCol="sales", metricName=m).evaluate(pred)
        rows.append((name, ev("rmse"), ev("mae"), ev("r2")))
        if out_dir:
            fitted.write().overwrite().save(f"{out_dir}/{name}")
    return spark.createDataFrame(rows, "model STRING, rmse DOUBLE, mae DOUBLE, r2 DOUBLE")


# --------------------------------------------------------------------------- segmentation


def rfm_segments(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 7,
                 out_dir: str | None = None) -> DataFrame:
    """K-means segments on standardised recency, frequency and monetary value."""
    r = rfm_table(Tables(spark, base_dir).order_log).select(
        "user_id", F.col("recency_days").alias("recency"), "frequency", "monetary",
        F.col("recency_days").cast("double").alias("_r"), F.col("frequency").cast("double").alias("_f"),
        F.col("monetary").cast("double").alias("_m"))
    prep = Pipeline(stages=[VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
                            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)])
    scaled = prep.fit(r).transform(r).cache()
    model = KMeans(k=k, seed=seed, maxIter=100, predictionCol="segment").fit(scaled)
    out = model.transform(scaled).select("user_id", "recency", "frequency", "monetary",
                                         F.col("segment").cast("int"))
    if out_dir:
        costs = [(kk, KMeans(k=kk, seed=seed, maxIter=100).fit(scaled).summary.trainingCost) for kk in range(2, 9)]
        spark.createDataFrame(costs, "k INT, cost DOUBLE").write.mode("overwrite").parquet(f"{out_dir}/elbow")
        (out.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), F.avg("recency").alias("recency"),
                                    F.avg("frequency").alias("frequency"),
                                    F.avg(F.col("monetary").cast("double")).alias("monetary"))
         .write.mode("overwrite").parquet(f"{out_dir}/profiles"))
    return out


# --------------------------------------------------------------------------- recommendations


def review_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating per user and product over distinct reviews with a rating."""
    r = reviews.dropDuplicates(["review_id"]).filter(F.col("rating").isNotNull())
    return r.groupBy("user_id", "product_id").agg(F.avg(F.col("rating").cast("double")).alias("rating"))


def _als(seed: int = 42) -> ALS:
    return ALS(rank=10, maxIter=20, regParam=0.1, userCol="_u", itemCol="_i", ratingCol="rating",
               coldStartStrategy="drop", seed=seed)


def _int_ids(ratings: DataFrame) -> DataFrame:
    """Ratings with dense numbers for users and products, as the factorisation
    takes 32-bit ids only."""
    for key, number in (("user_id", "_u"), ("product_id", "_i")):
        ids = assign_sequence(ratings.select(key).distinct(), [F.col(key)], number)
        ratings = ratings.join(ids.withColumn(number, F.col(number).cast("int")), key)
    return cut_lineage(ratings)


def recommend(spark: SparkSession, base_dir: str, n: int = 5, out_dir: str | None = None) -> tuple[DataFrame, float]:
    """Top ``n`` products per user by matrix factorisation, and the test RMSE
    of the same model fitted on 80% of the ratings."""
    ratings = _int_ids(review_ratings(Tables(spark, base_dir).reviews))
    train, test = seeded_split(ratings.withColumn("_pair", F.concat_ws(":", "user_id", "product_id")), "_pair")
    held = _als().fit(train).transform(test)
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating").evaluate(held) if held.head(1) else float("nan")
    model = _als().fit(ratings)
    users, products = ratings.select("_u", "user_id").distinct(), ratings.select("_i", "product_id").distinct()
    recs = model.recommendForAllUsers(n).select("_u", F.posexplode("recommendations").alias("pos", "r"))
    recs = recs.select("_u", (F.col("pos") + 1).cast("int").alias("rank"), "r._i", F.col("r.rating").cast("float").alias(
        "score")).join(users, "_u").join(products, "_i").select("user_id", "rank", "product_id", "score")
    if out_dir:
        best = model.recommendForAllItems(n).select("_i", F.posexplode("recommendations").alias("pos", "r")).select(
            "_i", (F.col("pos") + 1).alias("rank"), "r._u", F.col("r.rating").alias("score"))
        best.join(users, "_u").join(products, "_i").select("product_id", "rank", "user_id", "score").write.mode("overwrite").parquet(f"{out_dir}/top_users")
        spark.createDataFrame([(rmse,)], "test_rmse DOUBLE").write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return recs, rmse


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five products per user from review ratings (ALS)."""
    return recommend(spark, base_dir)[0]


def feature_importance(model, features_col_metadata_df: DataFrame, features_col: str = "features") -> DataFrame:
    """Tree feature importances by feature name, named from the assembled
    vector's metadata."""
    meta = features_col_metadata_df.schema[features_col].metadata.get("ml_attr", {}).get("attrs", {})
    names = {a["idx"]: a["name"] for group in meta.values() for a in group}
    imp = model.featureImportances.toArray()
    spark = features_col_metadata_df.sparkSession
    return spark.createDataFrame([(names.get(i, f"f{i}"), float(v)) for i, v in enumerate(imp)],
                                 "feature STRING, importance DOUBLE")


def compare_variants(events: DataFrame, variant: str, metric: str, control: str) -> DataFrame:
    """Mean of a per-entity 0/1 ``metric`` per ``variant`` and lift over ``control``."""
    g = events.groupBy(variant).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(metric).cast("double")).alias("rate"))
    base = F.max(F.when(F.col(variant) == control, F.col("rate"))).over(Window.partitionBy(F.lit(1)))
    return g.withColumn("lift", F.when(F.col(variant) != control, F.col("rate") / base - 1.0))
