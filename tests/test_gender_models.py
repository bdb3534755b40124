"""The name models: quality on held-out names, confusion counts and predictions for members."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from rakbuku.plans import names
from rakbuku.sources.tables import Tables
from rakbuku.streaming import scoring


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def model_path(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("names") / "model")
    names.gender_model_train(spark, folder, path)
    return path


def counted(scored):
    """Precision, recall and f1 of each label and the accuracy, from (label, prediction) rows."""
    pairs = [("F" if r.label else "M", "F" if r.prediction else "M") for r in scored.collect()]
    out = {"overall": (sum(a == b for a, b in pairs) / len(pairs),) * 3 + (len(pairs),)}
    for label in "FM":
        hits = pairs.count((label, label))
        found, real = sum(b == label for _, b in pairs), sum(a == label for a, _ in pairs)
        precision, recall = hits / found if found else 0, hits / real if real else 0
        out[label] = (precision, recall, 2 * precision * recall / (precision + recall) if hits else 0, real)
    return out


@pytest.mark.parametrize("pipeline", [names.gender_pipeline, names.forest_pipeline])
def test_held_out_quality(spark, folder, scratch, pipeline):
    t = Tables(spark, folder)
    model, quality, _ = names.train(t, f"{scratch}/model", pipeline())
    rows = {r.label: (r.precision, r.recall, r.f1, r.test_rows) for r in quality.collect()}
    held_out = names.labelled(t).randomSplit([1 - names.TEST_SHARE, names.TEST_SHARE], seed=names.SEED)[1]
    for label, expected in counted(model.transform(held_out)).items():
        assert rows[label] == pytest.approx(expected)
    assert rows["overall"][0] >= 0.8 and rows["overall"][3] >= 100


def test_the_forest_is_repeatable_and_saved(spark, folder, scratch):
    first = names.gender_model_forest(spark, folder, f"{scratch}/a").collect()
    assert sorted(first) == sorted(names.gender_model_forest(spark, folder, f"{scratch}/b").collect())
    forest = PipelineModel.load(f"{scratch}/a/model").stages[-1]
    assert forest.getNumTrees == 50 and max(tree.depth for tree in forest.trees) <= 5
    assert spark.read.parquet(f"{scratch}/a/confusion").agg(F.sum("rows")).first()[0] == names.labelled(
        Tables(spark, folder)).count()


def test_confusion_counts_cover_all_labelled_names(spark, folder, model_path):
    rows = names.gender_model_metrics(spark, folder, model_path).collect()
    total = names.labelled(Tables(spark, folder)).count()
    assert sum(r.rows for r in rows) == total and sum(r.share for r in rows) == pytest.approx(1)
    assert sum(r.rows for r in rows if r.label == r.prediction) >= 0.8 * total


@pytest.mark.parametrize("place", ["sf0.01", "odd"])
def test_predictions_cover_members_without_a_gender_and_equal_the_stream(spark, data_root, odd_dir, model_path, place):
    folder = odd_dir if place == "odd" else os.path.join(data_root, place)
    members = {}
    for a in Tables(spark, folder).member_accounts.collect():
        if a.member_id and a.member_id.strip(" "):
            members.setdefault(a.member_id.strip(" "), []).append((a.gender or "").strip(" ").upper())
    without = {m for m, genders in members.items() if not {"F", "FEMALE", "M", "MALE"} & set(genders)}
    valid = {r.member_id for r in names.name_parts(spark, folder).where("valid and first_name is not null").collect()}
    predicted = {(r.member_id, r.predicted_gender) for r in names.predicted_gender(spark, folder, model_path).collect()}
    assert {m for m, _ in predicted} == without & valid and {g for _, g in predicted} <= {"F", "M"}
    stream = scoring.gender_scoring_stream(spark, folder, model_path)
    assert {tuple(r) for r in stream.collect()} == predicted


def test_predictions_written_with_a_sample(spark, scratch):
    rows = spark.createDataFrame([(f"m{i:03}", "Ann", "F") for i in range(150)], "member_id string, name string, "
                                 "predicted_gender string").repartition(4)
    names.write_predictions(rows, f"{scratch}/all", f"{scratch}/sample")
    assert spark.read.parquet(f"{scratch}/all").count() == 150
    sample = spark.read.option("header", True).csv(f"{scratch}/sample")
    assert {r.member_id for r in sample.collect()} == {f"m{i:03}" for i in range(100)}
