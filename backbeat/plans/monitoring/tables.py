"""Data quality checks for the offline feature tables and the play history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from backbeat.definitions import EVENT_TIME, FeatureView
from backbeat.functions import utc
from backbeat.functions.encoding import encode_category
from backbeat.functions.logic import any_of, first_matching_case, present
from backbeat.operators.calendar import Calendar
from backbeat.operators.frames import union_all
from backbeat.operators.sketches import approximate_percentiles
from backbeat.operators.skew import frequent_values
from backbeat.operators.windows import MODE, cumulative_sums
from backbeat.plans.features import GENRE_CODES, DEFAULT_GENRE_CODE, track_hourly
from backbeat.plans.service import SKIP_V1, TRACK_REALTIME
from backbeat.plans.workspace import Workspace
from backbeat.session import map_concurrently


def validate_feature_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count nulls, duplicates, conflicts, misaligned timestamps and out-of-range values per offline table.

    A conflict is a key and timestamp with differing rows. A row can count toward several metrics.
    """
    offline_store = Workspace(spark, data_dir, work_dir).offline
    return union_all(
        _audit_feature_table(view, offline_store.read(view))
        for view in SKIP_V1.stored_views
    )


def missed_load_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report row and key counts for every scheduled load between each view's first and last load.

    A missed load has zero counts, and a partial load has lower counts than usual. Rows whose
    timestamps are not aligned to the view's cadence are excluded.
    """
    offline_store = Workspace(spark, data_dir, work_dir).offline

    def summarise_loads(view: FeatureView) -> DataFrame:
        aligned = offline_store.read(view).where(
            utc.is_period_start(EVENT_TIME, view.cadence)
        )
        load_counts = aligned.groupBy(col(EVENT_TIME).alias("snapshot")).agg(
            count("*").alias("n_rows"), count_distinct(*view.keys).alias("n_keys")
        )
        schedule = Calendar.spanning(aligned, view.cadence).snapshots(spark)
        return schedule.join(load_counts, "snapshot", "left").select(
            lit(view.name).alias("view_name"),
            col("snapshot").alias("due_at"),
            "n_rows",
            "n_keys",
        )

    return union_all(
        map_concurrently(spark, summarise_loads, SKIP_V1.stored_views)
    ).fillna(0, ["n_rows", "n_keys"])


def reconcile_hourly_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the hourly rows that a rebuild from plays would add (``missing``), drop (``extra``) or change."""
    ws = Workspace(spark, data_dir, work_dir)
    keys = ["track_id", EVENT_TIME]
    counts = struct(*TRACK_REALTIME.feature_names)
    stored = ws.offline.read(TRACK_REALTIME).where(present(*keys))
    rebuilt = track_hourly(ws.read("plays").where(present(*keys)))
    joined = (
        stored.groupBy(*keys)
        .agg(F.max(counts).alias("stored"))
        .join(rebuilt.select(*keys, counts.alias("rebuilt")), keys, "full")
    )
    diff_cases = {"missing": isnull("stored"), "extra": isnull("rebuilt")}
    return joined.where(~col("stored").eqNullSafe(col("rebuilt"))).select(
        *keys,
        first_matching_case(diff_cases, otherwise="changed").alias("difference"),
        *[
            col(f"{side}.track_{metric}_last_1h").alias(f"{side}_{metric}")
            for side in ("stored", "rebuilt")
            for metric in ("plays", "skips")
        ],
    )


def genre_code_coverage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    codes: Mapping[str, int] = GENRE_CODES,
    default_code: int = DEFAULT_GENRE_CODE,
) -> DataFrame:
    """Report each raw genre tag's code and play volume, showing which tags fall back to the default code."""
    plays = Workspace(spark, data_dir, work_dir).read("plays")
    return (
        plays.groupBy("genre")
        .agg(
            encode_category(col("genre"), codes, default_code).alias("genre_code"),
            count("*").alias("n_plays"),
            count_distinct("track_id").alias("n_tracks"),
        )
        .withColumn("play_share", col("n_plays") / plays.groupBy().count().scalar())
    )


def track_genre_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the daily snapshots in which a track's most frequent genre tag changed.

    ``code_changed`` is true when the new tag also changed the model's input for that track.
    """
    plays = Workspace(spark, data_dir, work_dir).read("plays")
    tagged_plays = plays.where(present("track_id", "genre"))
    genre_modes = cumulative_sums(
        tagged_plays, ["track_id"], {}, Calendar.spanning(plays), mode_of="genre"
    )
    previous_genre = lag(MODE).over(Window.partitionBy("track_id").orderBy(EVENT_TIME))
    old_code, new_code = (
        encode_category(col(name), GENRE_CODES, DEFAULT_GENRE_CODE)
        for name in ("old_genre", "new_genre")
    )
    return (
        genre_modes.withColumns({"old_genre": previous_genre, "new_genre": col(MODE)})
        .where("old_genre <> new_genre")
        .select("track_id", EVENT_TIME, "old_genre", "new_genre")
        .withColumn("code_changed", old_code != new_code)
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate daily percentiles of each stored feature to help detect bad loads."""
    offline_store = Workspace(spark, data_dir, work_dir).offline

    def compute_daily_percentiles(view: FeatureView) -> DataFrame:
        features = offline_store.read(view).where(isnotnull(EVENT_TIME))
        with_date = features.withColumn("feature_date", utc.utc_date(EVENT_TIME))
        return approximate_percentiles(
            with_date, view.feature_names, ["feature_date"], percents
        )

    return union_all(map(compute_daily_percentiles, SKIP_V1.stored_views))


def approx_hot_keys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    share: float = 0.01,
) -> DataFrame:
    """Estimate which users and tracks have at least ``share`` of all plays, without grouping every key."""
    plays = Workspace(spark, data_dir, work_dir).read("plays")
    entity_ids = plays.select(
        *[col(entity.key).alias(entity.name) for entity in SKIP_V1.entities]
    )
    hot_keys = frequent_values(entity_ids, entity_ids.columns, share)
    return hot_keys.toDF("entity", "entity_id", "estimated_plays", "total_plays")


def _audit_feature_table(view: FeatureView, df: DataFrame) -> DataFrame:
    violations = {
        "n_null_key": ~present(*view.keys),
        "n_null_time": isnull(EVENT_TIME),
        "n_null_feature": ~present(*view.feature_names),
        "n_off_grid": ~utc.is_period_start(EVENT_TIME, view.cadence),
        "n_out_of_range": _out_of_range(view),
    }
    per_key_and_time = (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*view.keys, EVENT_TIME)
        .agg(
            F.sum("count").alias("n_rows"),
            (F.sum("count") - count("*")).alias("n_repeats"),
            (present(*view.keys, EVENT_TIME) & (count("*") > 1))
            .cast("long")
            .alias("n_conflicts"),
            *[
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in violations.items()
            ],
        )
    )
    null_metrics = ["n_null_key", "n_null_time", "n_null_feature"]
    metrics = [
        "n_rows",
        *null_metrics,
        "n_repeats",
        "n_conflicts",
        "n_off_grid",
        "n_out_of_range",
    ]
    totals = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
    return per_key_and_time.agg(lit(view.name).alias("view_name"), *totals)


def _out_of_range(view: FeatureView) -> Column:
    violations = [
        col(field.name) < field.low for field in view.features if field.low is not None
    ]
    violations += [
        col(field.name) > field.high
        for field in view.features
        if field.high is not None
    ]
    if view is TRACK_REALTIME:
        violations.append(col("track_skips_last_1h") > col("track_plays_last_1h"))
    return any_of(violations)
