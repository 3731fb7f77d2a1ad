"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from backbeat.plans.catalog import jobs
from backbeat.plans.workspace import Workspace

ROOT = Path(__file__).resolve().parent.parent


def test_readme_feature_view_example_runs(spark, awkward_dir, work_dir):
    snippet = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )[-1]
    namespace = {
        "spark": spark,
        "work": work_dir,
        "plays": Workspace(spark, awkward_dir).read("plays"),
    }
    exec(snippet, namespace)
    assert namespace["examples"].count() == namespace["plays"].count()
    assert (
        namespace["current"].where("user_id IS NOT NULL AND n_events IS NULL").isEmpty()
    )
