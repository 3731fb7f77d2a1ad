"""Entity, feature view and feature service definitions for the skip model."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.types import BooleanType, FloatType, IntegerType, LongType

from backbeat.definitions import (
    Entity,
    FeatureService,
    FeatureView,
    Field,
    OnDemandView,
)
from backbeat.functions import utc
from backbeat.sources.served import REQUEST_EPOCH

USER = Entity("user", "user_id")
TRACK = Entity("track", "track_id")

USER_STATS = FeatureView(
    name="user_stats",
    entities=(USER,),
    features=(
        Field("user_skip_rate_7d", FloatType(), low=0, high=1),
        Field("user_plays_7d", LongType(), low=1),
        Field("user_avg_play_ms", FloatType()),
    ),
    ttl=timedelta(days=2),
)

TRACK_STATS = FeatureView(
    name="track_stats",
    entities=(TRACK,),
    features=(
        Field("track_lifetime_plays", LongType(), low=1),
        Field("track_lifetime_skip_rate", FloatType(), low=0, high=1),
        Field("genre", IntegerType(), low=-1, high=5),
        Field("tempo", FloatType(), low=60, high=179),
    ),
    ttl=timedelta(days=2),
)

TRACK_REALTIME = FeatureView(
    name="track_realtime",
    entities=(TRACK,),
    features=(
        Field("track_plays_last_1h", LongType(), low=1),
        Field("track_skips_last_1h", LongType(), low=0),
    ),
    ttl=timedelta(hours=2),
    cadence=timedelta(hours=1),
)


def clock_features(epoch_seconds: Column) -> dict[str, Column]:
    """Derive the UTC hour of day and weekend flag from the request time."""
    return {
        "hour_of_day": utc.hour_of_day(epoch_seconds),
        "is_weekend": utc.is_weekend(epoch_seconds),
    }


REQUEST_FEATURES = OnDemandView(
    name="request_features",
    inputs=(Field(REQUEST_EPOCH, LongType()),),
    features=(Field("hour_of_day", IntegerType()), Field("is_weekend", BooleanType())),
    transform=clock_features,
)

SKIP_V1 = FeatureService(
    "skip_v1", (USER_STATS, TRACK_STATS, TRACK_REALTIME, REQUEST_FEATURES)
)

SERVICES = {SKIP_V1.name: SKIP_V1}


def get_service(
    name: str, services: Mapping[str, FeatureService] = SERVICES
) -> FeatureService:
    if name not in services:
        raise LookupError(f"unknown service {name}; known are {sorted(services)}")
    return services[name]
