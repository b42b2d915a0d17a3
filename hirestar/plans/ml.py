"""Models trained with Spark ML on the feed and the warehouse.

Hold-out sets are a fixed 20% of postings chosen by a hash of ``job_id``, so
every run (and every version of a posting) lands on the same side.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar.operators.stage import Stager
from hirestar.plans import views
from hirestar.plans.load import Warehouse

HOLDOUT_BUCKETS = 5


def holdout(col: str = "job_id") -> F.Column:
    """True for the fixed 20% hold-out share of ``col`` values."""
    return F.pmod(F.xxhash64(F.col(col), F.lit("holdout")), F.lit(HOLDOUT_BUCKETS)) == 0


def _save_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    spark.createDataFrame([(json.dumps(metrics),)], "value string") \
        .write.mode("errorifexists").text(f"{path}/metrics")


def learn_sentiment_classifier(spark: SparkSession, postings: DataFrame,
                               sentiment_results: DataFrame, model_path: str) -> DataFrame:
    """Predict the service's label from the description: TF-IDF of words and
    a multinomial logistic regression.  Saves the model and the hold-out
    accuracy (with the majority-label baseline) under ``model_path``."""
    replies = (sentiment_results.where(F.col("error").isNull())
               .groupBy("job_id", "seq")
               .agg(F.max(F.struct("received_at", "label")).alias("_r"))
               .select("job_id", "seq", F.lower(F.col("_r.label")).alias("label"))
               .where(F.col("label").isNotNull()))
    # Written once: the training reads them a dozen times.
    examples = Stager(spark)(postings.dropDuplicates(["seq"])
                             .where(F.length("job_description") > 0)
                             .select("job_id", "seq", F.col("job_description").alias("text"))
                             .join(replies, ["job_id", "seq"]), "examples")
    train = examples.where(~holdout())
    test = examples.where(holdout())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01,
                           elasticNetParam=0.0, family="multinomial"),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test)
    out = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels) \
        .transform(scored).select("job_id", "seq", "label", "predicted")
    stats = out.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    baseline = out.agg(F.avg((F.col("label") == F.lit(top["label"])).cast("double"))).first()[0]
    model.write().save(f"{model_path}/model")
    _save_metrics(spark, model_path, {"holdout_accuracy": stats, "majority_label": top["label"],
                                      "majority_accuracy": baseline})
    return out


def salary_features(wh: Warehouse) -> DataFrame:
    """Posting attributes usable to predict pay (no salary columns)."""
    details = views.job_details(wh)
    skills = (wh["job_skill"].join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id")
              .groupBy("job_id").agg(F.collect_list(F.lower("skill_name")).alias("skills")))
    years = F.regexp_extract_all(F.coalesce("experience", F.lit("")), F.lit(r"(\d+)"), 1)
    return (details.join(skills, "job_id", "left").select(
        "job_id", F.col("salary_max").cast("double").alias("actual"),
        F.coalesce("role_name", F.lit("?")).alias("role"),
        F.coalesce("country", F.lit("?")).alias("country_f"),
        F.coalesce("work_type", F.lit("?")).alias("work_type_f"),
        F.split(F.lower(F.coalesce("job_title", F.lit(""))), r"[^\p{L}\p{N}]+").alias("title_words"),
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
        F.coalesce(F.get(years, 0).cast("double"), F.lit(-1.0)).alias("exp_min"),
        F.coalesce(F.get(years, 1).cast("double"), F.lit(-1.0)).alias("exp_max")))


def predict_salary(spark: SparkSession, wh: Warehouse, model_path: str) -> DataFrame:
    """A linear model of the logarithm of 1 + salary on role, title words, country,
    work type, experience and skills.

    The Huber loss treats large errors like a median does, so salaries that the
    parsing rule reads 1000 times too high hardly move the others; they stay among
    the examples.  Saves the model under ``model_path``, with the median error on the
    held-out postings and that of always guessing the median salary.
    """
    data = salary_features(wh).where("actual is not null").withColumn("log", F.log1p("actual"))
    train = data.where(~holdout())
    test = data.where(holdout())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["role", "country_f", "work_type_f"],
                      outputCols=["role_i", "country_i", "work_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["role_i", "country_i", "work_i"],
                      outputCols=["role_v", "country_v", "work_v"], handleInvalid="keep"),
        HashingTF(inputCol="title_words", outputCol="title_v", numFeatures=1024),
        HashingTF(inputCol="skills", outputCol="skills_v", numFeatures=1024),
        VectorAssembler(inputCols=["role_v", "country_v", "work_v", "title_v", "skills_v",
                                   "exp_min", "exp_max"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log", loss="huber", regParam=0.001),
    ])
    model = pipeline.fit(train)
    out = model.transform(test).select("job_id", "actual", F.expm1("prediction").alias("predicted"))

    def median(column):
        return F.percentile_approx(column, 0.5, 10_000)

    guess = train.agg(median("actual")).first()[0]
    err = out.agg(median(F.abs(F.col("predicted") - F.col("actual"))),
                  median(F.abs(F.lit(guess) - F.col("actual")))).first()
    model.write().save(f"{model_path}/model")
    _save_metrics(spark, model_path, dict(zip(("holdout_median_error", "median_guess_error"), err)))
    return out
