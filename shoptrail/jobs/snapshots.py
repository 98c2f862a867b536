"""Weekly user profile snapshots, used for targeting and for backtesting models."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.profiles import get_snapshot_days, user_profiles
from shoptrail.sources.tables import read_validated_actions
from shoptrail.storage.batches import BatchStore, Table
from shoptrail.storage.scratch import scratch_scope

USER_PROFILES = Table(
    "user_profiles",
    "snapshot_day date, user_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "active_days bigint, longest_streak bigint, sessions_28d bigint, clicks_28d bigint, "
    "top_category_id bigint, home_city_id bigint",
    day_column="snapshot_day",
    replaces=True,
)


def snapshot_user_profiles(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write pending weekly user profile snapshots, leaving finalized snapshots unchanged.

    The latest stored snapshot was taken before its week ended, so it is recomputed.
    """
    store = BatchStore(spark, output_dir)
    actions = read_validated_actions(spark, input_path)
    finalized_days = sorted(store.days(USER_PROFILES))[:-1]
    due_days = [
        day
        for day in get_snapshot_days(actions)
        if day.isoformat() not in finalized_days
    ]
    with scratch_scope(spark), store.commit(store.next_batch_no()) as batch:
        batch.write(USER_PROFILES, user_profiles(actions, due_days))
    return store.read(USER_PROFILES)
