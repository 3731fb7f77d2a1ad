"""Pipeline that turns raw documents into shuffled training shards."""

from pyspark.sql import DataFrame, SparkSession

from backbeat.llm import jobs
from backbeat.llm.frames import materialize

STAGES = [
    ("toxicity", jobs.toxicity_stage),
    ("near_duplicates", jobs.near_duplicate_stage),
    ("decontamination", jobs.decontamination_stage),
    ("mixing", jobs.mixing_stage),
    ("sharding", jobs.shard_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return it with shard and slot assignments.

    Each stage's output is materialized as Parquet in the shared directory and read back by the next stage.
    """
    docs = jobs.read_table(spark, sf_dir)
    for _, run_stage in STAGES:
        docs = materialize(run_stage(spark, docs, sf_dir))
    return docs
