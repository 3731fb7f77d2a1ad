"""Feature retrieval: point-in-time joins for labels and online lookups for requests."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StringType

from backbeat.definitions import (
    EVENT_TIME,
    FeatureService,
    FeatureView,
    Field,
    build_schema,
)
from backbeat.functions import utc
from backbeat.functions.logic import first_matching_case, present
from backbeat.operators.asof import History, asof_join
from backbeat.operators.frames import greatest_per_key
from backbeat.operators.lookup import lookup_join_all
from backbeat.operators.on_demand import apply_on_demand
from backbeat.schema import SchemaError, check_columns

type ViewReader = Callable[[FeatureView], DataFrame]


def get_latest_rows(history: DataFrame, view: FeatureView) -> DataFrame:
    """Return the latest row for each key, ignoring rows with a null key or timestamp."""
    return greatest_per_key(
        history.where(present(*view.keys, EVENT_TIME)), view.keys, [EVENT_TIME]
    )


def join_views_as_of(
    entity_df: DataFrame,
    views: Iterable[FeatureView],
    read_view: ViewReader,
    time_col: Column | str = EVENT_TIME,
) -> DataFrame:
    """Add one struct column per view, named after it, holding the row valid as of ``time_col``."""
    histories = [
        History(view.name, read_view(view), view.keys, view.ttl) for view in views
    ]
    return asof_join(entity_df, histories, time_col)


def join_current_views(
    entity_df: DataFrame,
    views: Iterable[FeatureView],
    read_view: ViewReader,
    prefix: str = "",
) -> DataFrame:
    """Join each view as a struct column ``prefix + view.name``. Tables must have one row per key."""

    def read_as_struct(view: FeatureView) -> DataFrame:
        view_struct = struct(EVENT_TIME, *view.feature_names).alias(prefix + view.name)
        return read_view(view).select(*view.keys, view_struct)

    return lookup_join_all(
        entity_df, [(read_as_struct(view), view.keys) for view in views]
    )


def get_historical_features(
    labels: DataFrame,
    service: FeatureService,
    read_view: ViewReader,
    time_col: Column | str = EVENT_TIME,
) -> DataFrame:
    """Add the service's point-in-time correct features to each label, in model input order."""
    _check_probes(labels, service, "labels")
    joined = join_views_as_of(labels, service.stored_views, read_view, time_col)
    return _expand_features(joined, service).select(
        *labels.columns, *service.feature_names
    )


def get_online_features(
    requests: DataFrame,
    service: FeatureService,
    read_view: ViewReader,
    fresh_at: Column | None = None,
) -> DataFrame:
    """Add the service's current features to each request, in model input order. Unknown keys get nulls.

    TTLs are enforced only if ``fresh_at`` provides a reference time. In that case, features from
    expired rows are set to null, and ``<view>_status`` reports ``present``, ``expired`` or
    ``not_found``.
    """
    _check_probes(requests, service, "requests")
    joined = join_current_views(requests, service.stored_views, read_view)
    status_cols = {}
    if fresh_at is not None:
        fresh_structs = {}
        for view in service.stored_views:
            view_struct = col(view.name)
            is_fresh = utc.shift(view_struct[EVENT_TIME], view.ttl) >= fresh_at
            cases = {"not_found": view_struct.isNull(), "present": is_fresh}
            status_cols[f"{view.name}_status"] = first_matching_case(
                cases, otherwise="expired"
            )
            fresh_structs[view.name] = when(is_fresh, view_struct)
        joined = joined.withColumns(status_cols | fresh_structs)
    return _expand_features(joined, service).select(
        *requests.columns, *service.feature_names, *status_cols
    )


def _check_probes(df: DataFrame, service: FeatureService, subject: str) -> None:
    """Validate that ``df`` has every entity key and no column that a view or feature would overwrite."""
    key_schema = build_schema(
        Field(entity.key, StringType()) for entity in service.entities
    )
    check_columns(
        df.schema, key_schema, f"{subject} for {service.name}", allow_extra=True
    )
    conflicts = sorted(
        {*df.columns} & {*service.feature_names, *[view.name for view in service.views]}
    )
    if conflicts:
        raise SchemaError(
            f"{subject} for {service.name} already have the columns {', '.join(conflicts)}"
        )


def _expand_features(df: DataFrame, service: FeatureService) -> DataFrame:
    """Flatten stored features into columns, then compute on-demand features, which may depend on them."""
    df = df.withColumns(
        {
            name: col(f"{view.name}.{name}")
            for view in service.stored_views
            for name in view.feature_names
        }
    )
    for view in service.on_demand_views:
        df = apply_on_demand(df, view)
    return df
