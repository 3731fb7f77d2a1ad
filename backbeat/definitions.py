"""Definitions of entities, feature views and feature services.

A view is defined once. Its table schema, pre-write validation, joins and position in a model's
input vector are all derived from that definition, which prevents training-serving skew.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_TIME = "event_timestamp"
LABEL = "label"


@dataclass(frozen=True)
class Entity:
    """A domain object that features describe, identified by a string join key column."""

    name: str
    key: str


@dataclass(frozen=True)
class Field:
    """A typed column. ``low`` and ``high`` define the expected value range that audits check."""

    name: str
    dtype: DataType
    low: float | None = None
    high: float | None = None


def build_schema(fields: Iterable[Field]) -> StructType:
    """Build a Spark schema from the given fields, all nullable."""
    return StructType([StructField(field.name, field.dtype) for field in fields])


@dataclass(frozen=True)
class FeatureView:
    """A stored time series of features per key.

    Each row is timestamped with the end of its aggregation window and is valid for ``ttl`` after that,
    both bounds inclusive. ``cadence`` is how often the batch build is expected to produce a row.
    """

    name: str
    entities: tuple[Entity, ...]
    features: tuple[Field, ...]
    ttl: timedelta
    cadence: timedelta = timedelta(days=1)

    def __post_init__(self) -> None:
        if not self.entities or min(self.ttl, self.cadence) <= timedelta():
            raise ValueError(
                f"view {self.name} needs an entity, and a positive TTL and cadence"
            )
        _check_unique(self.schema.names, f"view {self.name}")

    @property
    def keys(self) -> list[str]:
        return [entity.key for entity in self.entities]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def schema(self) -> StructType:
        """The schema of the view's tables: entity keys, event timestamp and features."""
        key_fields = [Field(key, StringType()) for key in self.keys]
        return build_schema(
            [*key_fields, Field(EVENT_TIME, TimestampType()), *self.features]
        )


@dataclass(frozen=True)
class OnDemandView:
    """Features computed from the columns of a label or request and never stored.

    ``transform`` takes one Spark column per input and returns a mapping from feature name to
    column. With ``uses_pandas`` it maps a pandas DataFrame of inputs to a DataFrame of features.
    """

    name: str
    inputs: tuple[Field, ...]
    features: tuple[Field, ...]
    transform: Callable
    uses_pandas: bool = False

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]


@dataclass(frozen=True)
class FeatureService:
    """The feature views used by one model. View order determines the order of the model's inputs."""

    name: str
    views: tuple[FeatureView | OnDemandView, ...]

    def __post_init__(self) -> None:
        _check_unique(
            [view.name for view in self.views] + self.feature_names,
            f"service {self.name}",
        )

    @property
    def stored_views(self) -> list[FeatureView]:
        return [view for view in self.views if isinstance(view, FeatureView)]

    def stored_view(self, name: str) -> FeatureView:
        views = {view.name: view for view in self.stored_views}
        if name not in views:
            raise LookupError(
                f"service {self.name} stores no view {name}; it stores {list(views)}"
            )
        return views[name]

    @property
    def on_demand_views(self) -> list[OnDemandView]:
        return [view for view in self.views if isinstance(view, OnDemandView)]

    @property
    def entities(self) -> list[Entity]:
        return list(
            dict.fromkeys(
                entity for view in self.stored_views for entity in view.entities
            )
        )

    @property
    def features(self) -> list[Field]:
        """All features, in model input order."""
        return [feature for view in self.views for feature in view.features]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]


def _check_unique(names: Iterable[str], context: str) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"{context} declares these names twice: {duplicates}")
