"""Hourly traffic metrics for monitoring feedback ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import hour_start
from tillhouse.operators.merge import upsert
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.session import settings
from tillhouse.sources.pushes import validate_pushes
from tillhouse.sources.store import Store, Transaction
from tillhouse.streaming.runner import start_stream
from tillhouse.tables import Table

STREAM_NAME = "push_traffic"

PUSH_TRAFFIC = Table(
    "push_traffic",
    "gold",
    {
        "hour_start": "timestamp_ntz",
        "pushes": "bigint",
        "not_json": "bigint",
        "bad_record": "bigint",
        "records": "bigint",
        "backdated_records": "bigint",
        "max_days_back": "int",
    },
    not_null=("hour_start",),
)

# Duplicates can arrive at any time, so the deduplication state holds every push_id. Keep it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def aggregate_hourly_traffic(pushes: DataFrame) -> DataFrame:
    """Count distinct pushes, rejections by reason, records and backdated records per hour of arrival.

    Supports batch and streaming input. There is no watermark, because late pushes must not be dropped.
    """
    days_back = "transform(records, record -> datediff(CAST(received_at AS date), record.feedback_date))"
    summaries = (
        validate_pushes(pushes)
        .withColumns(
            {
                "hour_start": hour_start("received_at"),
                "late": F.expr(f"filter({days_back}, d -> d > 0)"),
            }
        )
        .selectExpr(
            "push_id",
            "hour_start",
            "reason",
            "record_count",
            "greatest(size(late), 0) AS backdated",
            "array_max(late) AS days_back",
        )
    )
    return (
        summaries.dropDuplicates(["push_id"])
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS pushes"),
            F.expr("count_if(reason = 'not_json') AS not_json"),
            F.expr("count_if(reason = 'bad_record') AS bad_record"),
            F.expr("sum(record_count) AS records"),
            F.expr("sum(backdated) AS backdated_records"),
            F.expr("max(days_back) AS max_days_back"),
        )
    )


def stream_push_traffic(
    store: Store, pushes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Stream upserts into the hourly table. Each micro-batch has full totals for its hours, so replay is idempotent."""
    store.create(PUSH_TRAFFIC)

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.replace(
            PUSH_TRAFFIC, upsert(txn.read(PUSH_TRAFFIC), batch_df, ["hour_start"])
        )

    # Repartition first: parsing costs far more than a shuffle, and the batch's file count would limit parallelism.
    hourly_traffic = aggregate_hourly_traffic(
        pushes.repartition(get_shuffle_partitions(store.spark))
    )
    with settings(store.spark, _STATE_SETTINGS):
        return start_stream(
            hourly_traffic,
            store,
            STREAM_NAME,
            PUSH_TRAFFIC,
            upsert_batch,
            interval,
            output_mode="update",
        )
