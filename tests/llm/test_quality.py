import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, struct, when

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tidewatch.llm import queries
from tidewatch.llm.quality import fit_quality_rules, score_quality
from tidewatch.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    lasso_logistic,
)
from tidewatch.llm.tables import held_out

LABELS_SCHEMA = "doc_id long, quality int"


def test_lasso_weights_satisfy_kkt_conditions():
    rng = np.random.default_rng(1)
    design = rng.random((3000, 12)) < 0.4
    labels = (rng.random(3000) < 0.2 + 0.5 * design[:, 0] - 0.15 * design[:, 1]).astype(
        int
    )
    intercept, weights = lasso_logistic(design, labels, penalty=0.015)
    residuals = 1 / (1 + np.exp(-intercept - design @ weights)) - labels
    gradient = residuals @ design / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.015, 0.015], abs=1e-4)
    assert np.abs(gradient[2:]).max() < 0.015 and abs(residuals.mean()) < 1e-4


def test_learns_conjunction_with_few_rules_and_compiles_to_spark(spark):
    samples = pd.DataFrame(
        np.random.default_rng(2).random((2000, 3)), columns=["x", "y", "noise"]
    )
    samples["label"] = ((samples.x > 0.3) & (samples.y <= 0.6)).astype(int)
    features = {name: samples[name].to_numpy()[:1500] for name in ("x", "y", "noise")}
    model = fit_rule_ensemble(features, samples.label.to_numpy()[:1500])
    assert len(model.weights) < 15
    assert {condition.feature for condition in next(iter(model.weights))} == {"x", "y"}
    is_correct = (model.probability(struct("*")) > 0.5) == (col("label") == 1)
    assert spark.createDataFrame(samples[1500:]).where(is_correct).count() >= 495


def test_compiles_ensemble_with_max_rule_count(spark):
    weights = {(Condition("id", True, float(n)),): 0.01 for n in range(560)}
    scores = spark.range(100, 101).select(
        RuleEnsemble(-1.0, weights).probability(struct("id"))
    )
    assert scores.first()[0] == pytest.approx(0.5)


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark):
    # Synthetic low-quality text: ordinary words with symbols appended.
    low_quality = [
        random_text(seed, 30 + seed).replace(" ", "### ") for seed in range(30)
    ]
    rows = list(
        enumerate(low_quality + [random_text(seed, 30 + seed) for seed in range(30)])
    )
    label_rows = [(doc_id, int(doc_id >= 30)) for doc_id, _ in rows]
    label_rows += [label_rows[0], (None, 1), (1, None), (2, 7), (99, 1)]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    docs = with_conflicting_columns(documents(spark, [*rows, rows[0], (None, "text")]))
    rules = fit_quality_rules(docs, with_conflicting_columns(labels), max_examples=50)

    noisy_tail_text = (
        f"{random_text(1, 5000)} {random_text(2, 100_000).replace(' ', '### ')}"
    )
    texts = [random_text(3, 100_000), noisy_tail_text, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts] * 2)
    )
    scored = score_quality(docs, rules).collect()
    assert len(scored) == 2 * len(texts) and all(0 <= row.score <= 1 for row in scored)
    by_text = {row.text: row for row in scored}
    assert [by_text[text].predicted for text in texts[:2]] == [1, 0]
    assert by_text[None].score == by_text[""].score


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, [(1, "text")])
    rules = fit_quality_rules(docs, spark.createDataFrame(marks, LABELS_SCHEMA))
    assert score_quality(docs, rules).first().score == pytest.approx(score)
    assert score_quality(documents(spark, []), rules).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = queries.quality_classifier(spark, data_dir)
    is_correct = (col("predicted") == col("quality")).cast("int")
    assert (
        scores.where("held_out").join(labels, "doc_id").agg(avg(is_correct)).first()[0]
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(queries.quality_classifier(spark, str(tmp_path)), scores)
