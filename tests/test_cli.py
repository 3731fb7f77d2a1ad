"""Tests for the CLI, from demo data generation to predictions."""

import pytest
from pyspark.errors import AnalysisException

from backbeat.cli import build_parser, main
from backbeat.sources.demo_data import synthesize_plays
from tests.support import assert_rows, at, collect_sorted_rows


def test_job_options_are_parsed_as_typed_flags():
    parse = build_parser().parse_args
    args = parse(
        "materialize_incremental --data in --ends 2024-06-01 2024-06-02T02:00+02:00".split()
    )
    assert args.ends == [at("2024-06-01"), at("2024-06-02")]
    args = parse(
        "score_request_stream --data in --files-per-batch 3 --model-dir m".split()
    )
    assert (args.files_per_batch, args.model_dir, args.interval) == (3, "m", None)
    args = parse(
        "train_skip_model --data in --service other --offline-url jdbc:x --zoned-timestamps".split()
    )
    assert (args.service, args.offline_url, args.zoned_timestamps) == (
        "other",
        "jdbc:x",
        True,
    )


def test_demo_plays_are_independent_of_partitioning(spark, configure):
    plays = collect_sorted_rows(synthesize_plays(spark, at("2024-06-16"), n_plays=500))
    configure("spark.sql.leafNodeDefaultParallelism", "3")
    assert_rows(synthesize_plays(spark, at("2024-06-16"), n_plays=500), plays)
    for *_, event_time, played_ms, track_len_ms, skipped, _ in plays:
        assert at("2024-04-17") < event_time <= at("2024-06-16")
        assert skipped == (played_ms < 30_000) and played_ms < track_len_ms


def test_demo_pipeline_runs_end_to_end(spark, tmp_path):
    dir_args = ["--data", str(tmp_path / "data"), "--work", str(tmp_path / "work")]
    seed_args = [
        "seed_demo_inputs",
        *dir_args,
        "--n-plays",
        "20000",
        "--n-tracks",
        "40",
    ]
    main(seed_args, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(seed_args, spark)

    output_path = str(tmp_path / "predictions")
    main(
        [
            "history_to_predictions",
            *dir_args,
            "--n-trees=2",
            "--max-depth=3",
            "--output",
            output_path,
        ],
        spark,
    )
    predictions = spark.read.parquet(output_path)
    assert (
        predictions.count()
        == spark.read.parquet(str(tmp_path / "work/served/log")).count()
        == 1000
    )
    assert predictions.corr("p_skip", "track_lifetime_skip_rate") > 0.9
