"""Member names: cleaning and splitting, and a name -> gender classifier.

The classifier is a ``pyspark.ml`` pipeline (token expression, hashing,
logistic regression) trained on labelled names; the token expression is part
of the saved pipeline, so scoring jobs load one self-contained model.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakbuku.functions import columns as C
from rakbuku.operators.ranking import top_one
from rakbuku.plans.audience import profiles
from rakbuku.sources.tables import Tables
from rakbuku.sources.workspace import new_run_dir, path_exists

VALID_NAME = r"^[A-Za-z0-9 .'\"-]*$"
SEED = 42
TEST_SHARE = 0.2
# Token expression over a lower-cased first name: boundary-marked character
# bigrams and trigrams plus suffixes and prefixes of up to four letters.
TOKENS_SQL = """
SELECT *, concat(
  transform(sequence(1, length(w) - 1), i -> concat('b:', substr(w, i, 2))),
  transform(sequence(1, length(w) - 2), i -> concat('t:', substr(w, i, 3))),
  transform(sequence(1, least(4, length(w) - 2)), k -> concat('s:', substr(w, length(w) - k, k))),
  transform(sequence(1, least(4, length(w) - 2)), k -> concat('p:', substr(w, 2, k)))
) AS tokens
FROM (SELECT *, concat('^', lower(first_name), '$') AS w FROM __THIS__)
"""


def clean_name(c) -> F.Column:
    s = C.without_brackets(c)
    s = F.trim(F.regexp_replace(s, r"(?U)[\s\p{Z}]+", " "))
    return F.initcap(s)


def split_name(df: DataFrame, col: str = "name_clean") -> DataFrame:
    words = F.when(F.col(col) == "", F.array().cast("array<string>")).otherwise(F.split(F.col(col), " "))
    w = F.col("_w")

    def part(i: int) -> Column:
        return F.when(F.size(w) >= i, F.element_at(w, i))

    return (df.withColumn("_w", words)
            .withColumn("first_name", part(1)).withColumn("second_name", part(2))
            .withColumn("third_name", part(3)).withColumn("fourth_name", part(4))
            .withColumn("last_name", F.when(F.size(w) >= 2, F.element_at(w, -1)))
            .withColumn("valid", F.col(col).rlike(VALID_NAME))
            .drop("_w"))


def name_table(t: Tables) -> DataFrame:
    acc = (t.member_accounts.where(F.col("customer_name").isNotNull() & C.non_blank("member_id"))
           .withColumn("member_id", F.trim("member_id")))
    one = top_one(acc, ["member_id"], [F.col("customer_id"), F.col("area_id")])
    out = split_name(one.select("member_id", clean_name(F.col("customer_name")).alias("name_clean")))
    return out.select("member_id", "name_clean", "first_name", "second_name", "third_name",
                      "fourth_name", "last_name", "valid")


def labelled(t: Tables) -> DataFrame:
    """Valid labelled names with label 1.0 for 'F' and 0.0 for 'M'."""
    g = F.upper(F.trim("gender"))
    rows = (t.labelled_names.where(F.col("customer_name").isNotNull() & g.isin("F", "M"))
            .select(clean_name(F.col("customer_name")).alias("name_clean"), g.alias("gender")))
    rows = split_name(rows).where(F.col("valid") & F.col("first_name").isNotNull())
    return rows.withColumn("label", F.when(F.col("gender") == "F", 1.0).otherwise(0.0))


def gender_pipeline() -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=TOKENS_SQL),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.02),
    ])


def forest_pipeline() -> Pipeline:
    """Fifty small trees, each on its own 80% of the names.

    Few hashed features, as every split chooses among the square root of their number.
    """
    return Pipeline(stages=[
        SQLTransformer(statement=TOKENS_SQL),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=256, binary=True),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=5, bootstrap=False,
                               subsamplingRate=0.8, featureSubsetStrategy="sqrt", minInstancesPerNode=10, seed=SEED),
    ])


def as_gender(c) -> F.Column:
    return F.when(c == 1.0, "F").otherwise("M")


def quality(scored: DataFrame) -> DataFrame:
    """Per label precision, recall, f1 and rows, plus 'overall' accuracy, from (label, prediction)."""
    s = scored.select(as_gender(F.col("label")).alias("y"), as_gender(F.col("prediction")).alias("p"))
    rows = []
    for lab in ("F", "M"):
        tp = F.sum(((F.col("y") == lab) & (F.col("p") == lab)).cast("long"))
        pp = F.sum((F.col("p") == lab).cast("long"))
        ap = F.sum((F.col("y") == lab).cast("long"))
        prec, rec = F.try_divide(tp, pp), F.try_divide(tp, ap)
        rows.append(s.agg(F.lit(lab).alias("label"), prec.cast("double").alias("precision"),
                          rec.cast("double").alias("recall"), ap.alias("test_rows"))
                    .withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                   F.col("precision") + F.col("recall"))))
    acc = F.avg((F.col("y") == F.col("p")).cast("double"))
    overall = s.agg(F.lit("overall").alias("label"), acc.alias("precision"), acc.alias("recall"),
                    F.count(F.lit(1)).alias("test_rows")).withColumn("f1", F.col("precision"))
    out = rows[0].unionByName(rows[1]).unionByName(overall)
    return out.select("label", "precision", "recall", "f1", "test_rows")


def train(t: Tables, model_path: str | None = None,
          pipeline: Pipeline | None = None) -> tuple[PipelineModel, DataFrame, str]:
    """Fit on 80% of the labelled names, save the model, return (model, held-out quality, path).

    The held-out names are the same for every ``pipeline``, so models can be compared.
    """
    data = labelled(t)
    train_rows, test_rows = data.randomSplit([1 - TEST_SHARE, TEST_SHARE], seed=SEED)
    model = (pipeline or gender_pipeline()).fit(train_rows)
    path = model_path or os.path.join(new_run_dir(t.spark, "gender-model"), "model")
    model.write().overwrite().save(path)
    return model, quality(model.transform(test_rows)), path


def load_or_train(t: Tables, model_path: str | None) -> PipelineModel:
    if model_path and path_exists(t.spark, model_path):
        return PipelineModel.load(model_path)
    return train(t, model_path)[0]


def confusion(t: Tables, model: PipelineModel) -> DataFrame:
    scored = model.transform(labelled(t))
    counts = (scored.groupBy(as_gender(F.col("label")).alias("label"),
                             as_gender(F.col("prediction")).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows").alias("_n"))
    return (counts.crossJoin(F.broadcast(total)).withColumn("share", F.col("rows") / F.col("_n"))
            .select("label", "prediction", "rows", "share"))


def train_forest(t: Tables, root: str) -> DataFrame:
    """Fits the forest, saves it and its confusion counts below ``root``, and returns its held-out quality."""
    model, held_out, _ = train(t, f"{root}/model", forest_pipeline())
    confusion(t, model).write.mode("overwrite").parquet(f"{root}/confusion")
    return held_out.na.fill(0)


def members_to_score(t: Tables) -> DataFrame:
    """Members whose profile gender is missing and whose cleaned name is valid."""
    prof = profiles(t).where(F.col("gender").isNull()).select("member_id")
    return name_table(t).where(F.col("valid") & F.col("first_name").isNotNull()).join(prof, "member_id")


def with_gender(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Rows that have a ``first_name``, with ``predicted_gender`` for it."""
    return model.transform(rows).withColumn("predicted_gender", as_gender(F.col("prediction")))


def predict(t: Tables, model: PipelineModel) -> DataFrame:
    return with_gender(members_to_score(t), model).select("member_id", F.col("name_clean").alias("name"), "predicted_gender")


def write_predictions(pred: DataFrame, path: str, sample_path: str | None = None, sample_rows: int = 100) -> None:
    """Bulk write keyed by member, and a sample export of the first members by id."""
    pred.repartition("member_id").write.mode("overwrite").parquet(path)
    if sample_path:
        (pred.orderBy("member_id").limit(sample_rows)
         .write.mode("overwrite").option("header", True).csv(sample_path))


# ---- registered queries ------------------------------------------------------

def name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_table(Tables(spark, data_dir))


def gender_model_train(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return train(Tables(spark, data_dir), model_path)[1]


def gender_model_forest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return train_forest(Tables(spark, data_dir), root or new_run_dir(spark, "gender-forest"))


def gender_model_metrics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return confusion(t, load_or_train(t, model_path))


def predicted_gender(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return predict(t, load_or_train(t, model_path))
