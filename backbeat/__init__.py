"""Feature pipelines on Spark: build, retrieve, publish, train on and monitor timestamped features."""

from backbeat.definitions import (
    Entity,
    FeatureService,
    FeatureView,
    Field,
    OnDemandView,
)
from backbeat.schema import SchemaError

__all__ = [
    "Entity",
    "FeatureService",
    "FeatureView",
    "Field",
    "OnDemandView",
    "SchemaError",
]
