"""Tests for model training jobs: holdout accuracy, data leakage and saved artifacts.

The jobs run on their full input tables, using models with only a few trees to keep the tests fast.
"""

import numpy as np
import pytest

from backbeat.ml.boosting import BoostingConfig
from backbeat.plans.catalog import load_sql
from backbeat.plans.monitoring.model import (
    model_file_parity,
    served_outcome_join,
    shadow_model_comparison,
)
from backbeat.plans.workspace import Workspace
from tests.support import (
    roc_auc,
    assert_rows,
    at,
    mean_log_loss,
    run_sql,
    collect_sorted_rows,
)

SMALL_BOOSTING_CONFIG = BoostingConfig(n_trees=4, max_depth=4, step_size=0.3)


@pytest.fixture(scope="module")
def labels(medium_dir):
    plays_pdf = run_sql(load_sql("utc_plays"), medium_dir).to_pandas()
    return plays_pdf.dropna(subset=["skipped", "event_timestamp"])


def test_shadow_and_logged_scores_are_evaluated_on_same_labels(spark, awkward_dir):
    labelled_df = served_outcome_join(spark, awkward_dir).where("label IS NOT NULL")
    scored_pdf = (
        Workspace(spark, awkward_dir)
        .model_file()
        .score(labelled_df, "shadow")
        .toPandas()
    )
    expected = [
        (
            name,
            len(scored_pdf),
            mean_log_loss(scored_pdf.label, scores, 1e-6),
            roc_auc(scored_pdf.label, scores),
        )
        for name, scores in [
            ("logged", scored_pdf.p_skip),
            ("shadow", scored_pdf.shadow),
        ]
    ]
    report_df = shadow_model_comparison(spark, awkward_dir)
    assert_rows(report_df.select("model", "n_labelled", "log_loss", "auc"), expected)


def test_model_file_parity_detects_feature_order_mismatch(
    spark, small_dir, monkeypatch
):
    report_pdf = model_file_parity(spark, small_dir).toPandas()
    assert (
        report_pdf.n_requests.sum()
        == run_sql("FROM served_features", small_dir).num_rows
    )
    assert report_pdf.n_different.sum() == 0

    misordered_model = Workspace(spark, small_dir).model_file()
    misordered_model.feature_names = misordered_model.feature_names[::-1]
    monkeypatch.setattr(Workspace, "model_file", lambda _: misordered_model)
    assert (
        model_file_parity(spark, small_dir).toPandas().n_different.sum()
        > report_pdf.n_requests.sum() / 2
    )
