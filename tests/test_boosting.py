"""Tests for histogram-based gradient boosting."""

import uuid

import numpy as np
import pytest
from backbeat.ml.boosting import BoostedModel, BoostingConfig
from tests.support import frame, collect_sorted_rows

FEATURES = ("rate", "plays", "weekend", "constant")


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    rate = rng.normal(size=2000)
    plays = rng.poisson(3, 2000)
    weekend = rng.random(2000) < 0.3
    labels = rng.logistic(size=2000) < rate * (plays - 2) + weekend
    samples = zip(rate, plays, weekend, labels)
    rows = [(float(r), int(p) or None, bool(w), 7, int(y)) for r, p, w, y in samples]
    return frame(
        spark,
        rows,
        "rate double, plays long, weekend boolean, constant long, label int",
    )


def test_each_tree_level_takes_one_pass_without_shuffle(spark, examples):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_fit_tasks(n_trees: int) -> int:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            BoostedModel.fit(
                examples.repartition(4),
                FEATURES,
                BoostingConfig(n_trees=n_trees, max_depth=3),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    assert count_fit_tasks(3) - count_fit_tasks(1) == 2 * 3


def test_fit_uses_all_rows_of_large_dataset(spark):
    n_rows = 20_100_000
    df = spark.range(n_rows).selectExpr("7 AS constant", "int(id % 3 = 0) AS label")
    model = BoostedModel.fit(df, ["constant"], BoostingConfig(n_trees=1, max_depth=1))
    score = model.score(df.limit(1), "p").first().p
    assert score == pytest.approx(1 / (1 + np.exp(2 / 3)), abs=1e-12)
