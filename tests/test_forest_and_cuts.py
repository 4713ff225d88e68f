"""The disaster forest's settings, cuts of pollutants and the comparison of regressors. All data is made up for the tests."""

from __future__ import annotations

import random
import threading

import pytest
from pyspark.sql import functions as F

from envpanel.constants import COUNT_LABEL, MEASURES
from envpanel.operators import models
from envpanel.operators import scenarios as sc
from envpanel.plans import inputs, learning, modeling, scenarios
from envpanel.session import beside

RNG = random.Random(17)
FEATURES = ", ".join(f"{m} double" for m in MEASURES)


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    for i in range(300):
        x = [RNG.random() if RNG.random() > 0.1 else None for _ in MEASURES]
        data.append((f"c{i}", "s", 2000, *x, round(10 * (x[4] or 0.5) + RNG.random())))
    return spark.createDataFrame(data, f"County_Name string, State_Name string, year int, {FEATURES}, {COUNT_LABEL} long")


def test_no_node_of_few_rows_splits(spark, rows, scratch):
    settings = models.ForestSettings(trees=23, max_depth=12)
    model = models.grow_forest(rows, f"{scratch}/fitting", settings=settings, at_once=2)
    model.write().save(f"{scratch}/saved")
    nodes = spark.read.parquet(f"{scratch}/saved/stages/2*/data").select("treeID", "nodeData.*")
    counts = nodes.agg(F.countDistinct("treeID"), F.min(F.when(F.col("leftChild") >= 0, F.col("rawCount"))), F.min("rawCount")).first()
    assert counts[0] == model.stages[-1].getNumTrees == 23 and counts[1] >= 10 and counts[2] >= 2
    left = nodes.where("leftChild < 0").groupBy("treeID").agg(F.sum("rawCount").alias("n")).collect()
    assert {r.n for r in left} == {300}  # the leaves of every tree hold each row once
    trees = {str(t.toDebugString).split("\n", 1)[1] for t in model.stages[-1].trees}
    assert len(trees) == 23  # no two shares grew the same trees
    scored = model.transform(rows)
    assert models.regression_metrics(scored, COUNT_LABEL, "prediction")["r2"] > 0.7


def test_jobs_end_without_training_rows(spark, sf0001):
    assert modeling.train_disaster_forest(spark, sf0001).count() == 0
    projected = modeling.score_projected_features(spark, sf0001)
    assert projected.count() > 0 and projected.where(F.col(COUNT_LABEL).isNotNull()).count() == 0
    avoided = scenarios.disasters_avoided_by_cuts(spark, sf0001)
    assert avoided.count() == scenarios.scenario_ramp(spark, sf0001).count() and avoided.where("avoided is not null").count() == 0


def test_each_cut_alone_reaches_its_target(spark):
    data = [("a", "s", year, *[100.0 if m == "NO" else None if m == "CO" and year == 2025 else 7.0 for m in MEASURES]) for year in range(2020, 2031)]
    got = sc.cut_each(spark.createDataFrame(data, f"County_Name string, State_Name string, year int, {FEATURES}"), ["NO", "CO", "so2"], 50.0, 2025).collect()
    assert {r.cut for r in got} == {None, "NO", "so2"}  # CO has no value in the target year
    assert {r.year: r.NO for r in got if r.cut == "NO"} == {y: pytest.approx(100 - 10 * min(y - 2020, 5)) for y in range(2020, 2031)}
    assert all(r.NO == 100 and r.WIND == 7 for r in got if r.cut != "NO")


def test_cuts_rank_by_what_they_avoid_and_ties_by_measure(spark):
    scored = [("a", "s", y, cut, p) for y in (2020, 2021) for cut, p in ((None, 5.1), ("NO", 5.1), ("CO", 4.0), ("so2", 5.1), ("LEAD", 6.0))]
    scored += [("b", "s", 2020, None, None), ("b", "s", 2020, "NO", None)]
    got = sc.rank_cuts(spark.createDataFrame(scored, "County_Name string, State_Name string, year int, cut string, p double"), ["NO", "CO", "so2", "LEAD"], "p")
    assert [(r.measure, r.years, r.baseline_disasters, r.avoided) for r in got.orderBy("rank").collect()] == [
        ("CO", 2, 10.2, 2.2), ("NO", 2, 10.2, 0.0), ("so2", 2, 10.2, 0.0), ("LEAD", 2, 10.2, -1.8)]


def test_regressors_are_fitted_on_the_train_part_alone(spark):
    data = [("train" if i % 3 else "test", *[float(i if m == "NO" else 1) for m in MEASURES], 2.0 * i + (0 if i % 3 else 60)) for i in range(60)]
    frame = spark.createDataFrame(data, f"part string, {FEATURES}, {COUNT_LABEL} double")
    regressors = {k: learning.REGRESSORS[k] for k in ("linear", "mean")}
    got = {(r.model, r.part): r for r in learning.compare_models(spark, "unused", frame, regressors).collect()}
    assert got["linear", "train"][2:] == (40, 1.0, 1.0) and got["mean", "train"][2:] == (40, 0.0, 0.0)
    assert got["linear", "test"].explained_variance == pytest.approx(1) and got["linear", "test"].r2 < 0  # the test part lies 60 higher
    assert got["mean", "test"].rows == 20 and got["mean", "test"].explained_variance == 0 > got["mean", "test"].r2
    assert learning.compare_models(spark, "unused", frame.where("part = 'test'"), regressors).count() == 0


def test_predictions_are_made_once_however_often_they_are_read(spark, rows, scratch):
    model = models.grow_forest(rows, f"{scratch}/fitting", settings=models.ForestSettings(trees=3, max_depth=4))
    assert "FlatMapGroups" not in model.transform(rows)._jdf.queryExecution().toString()


def test_an_explanation_makes_the_training_rows_once(spark, monkeypatch):
    made = []
    monkeypatch.setattr(modeling, "forest_training_rows", lambda *_: made.append("rows") or "rows")
    monkeypatch.setattr(modeling, "fit_and_save_forest", lambda spark, folder, rows: rows)
    monkeypatch.setattr(modeling, "feature_importance", lambda model, rows, *_: (model, rows))
    assert modeling.explain_disaster_forest(spark, "a folder without a forest") == ("rows", "rows") and made == ["rows"]


def test_jobs_side_by_side_meet_and_fail_together(spark):
    meet = threading.Barrier(2)
    with beside(spark, lambda: (meet.wait(20), spark.range(3).count())[1]) as other:
        meet.wait(20)  # only gets here if the job runs meanwhile
    assert other.result() == 3
    with pytest.raises(ZeroDivisionError), beside(spark, lambda: 1 / 0):
        pass


@pytest.mark.parametrize("name", ["what_if_predictions", "scenario_json_documents", "disasters_avoided_by_cuts", "rank_pollutant_cuts"])
def test_cuts_are_scored_while_the_forest_is_saved(spark, sf0001, monkeypatch, name):
    scoring, saved, score = threading.Event(), [], models.score
    monkeypatch.setattr(modeling, "_LOADED", {})
    monkeypatch.setattr(modeling, "is_complete", lambda *_: False)
    monkeypatch.setattr(modeling, "forest_training_rows", lambda *_: None)
    monkeypatch.setattr(modeling, "fit_forest", lambda *_: "a forest")
    monkeypatch.setattr(modeling, "save_forest", lambda _, folder, model: saved.append((model, scoring.wait(60))))
    monkeypatch.setattr(models, "score", lambda model, *args, **named: scoring.set() or score(None, *args, **named))
    getattr(scenarios, name)(spark, sf0001)
    assert saved == [("a forest", True)] and list(modeling._LOADED.values()) == ["a forest"]


def test_forecasts_and_training_rows_share_one_monthly_panel(spark, sf0001, monkeypatch):
    read, panel_rows = [], inputs.panel_rows
    monkeypatch.setattr(modeling, "_LOADED", {})
    monkeypatch.setattr(modeling, "is_complete", lambda *_: False)
    monkeypatch.setattr(inputs, "panel_rows", lambda *args: read.append("rows") or panel_rows(*args))
    modeling.history_to_predicted_disasters(spark, sf0001)
    assert read == ["rows"]
