"""Storage of translation replies, and processing of the backlog through a caller-supplied translation service.

The replies table is seeded with the scorer's replies. From then on, builds use the stored replies for scoring.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.merge import assign_missing_ids
from tillhouse.shipping import ship_library
from tillhouse.sources.store import Store, Transaction
from tillhouse.tables import Table, to_ddl
from tillhouse.text.scoring import Scorer
from tillhouse.text.translation import REPLY_COLUMNS, get_translation_backlog
from tillhouse.text.translator import Translator

TRANSLATION_REPLIES = Table(
    "translation_replies", "model", REPLY_COLUMNS, not_null=("reply_id", "source_text")
)
TEXTS_PER_COMMIT = 50_000


def with_saved_replies(txn: Transaction, scorer: Scorer) -> Scorer:
    """Return a copy of the scorer that uses the stored replies, or the scorer itself if none are stored."""
    return (
        scorer
        if txn.is_empty(TRANSLATION_REPLIES)
        else replace(scorer, replies=txn.read(TRANSLATION_REPLIES))
    )


def last_reply_id(replies_df: DataFrame, default: int) -> int:
    max_id = replies_df.agg(F.max("reply_id")).first()[0]
    return default if max_id is None else max_id


def save_replies(store: Store, scorer: Scorer, replies_df: DataFrame) -> int:
    """Append replies with ids above all stored ones, preserving ``reply_id`` order, and return the number appended."""
    store.create(TRANSLATION_REPLIES)
    first_id = replies_df.agg(F.min("reply_id")).first()[0] or 0

    def append_replies(txn: Transaction) -> int:
        if txn.is_empty(TRANSLATION_REPLIES):
            txn.append(TRANSLATION_REPLIES, scorer.replies)
        id_offset = max(
            last_reply_id(txn.read(TRANSLATION_REPLIES), default=0) + 1 - first_id, 0
        )
        return txn.append(
            TRANSLATION_REPLIES,
            replies_df.withColumn("reply_id", F.col("reply_id") + id_offset),
        ).count

    return store.transact(append_replies)


def request_translations(
    store: Store,
    texts_df: DataFrame,
    scorer: Scorer,
    translator: Translator,
    max_attempts: int | None = None,
    texts_per_commit: int = TEXTS_PER_COMMIT,
) -> int:
    """Translate each distinct foreign text without a usable reply, save the replies, and return the number sent.

    A failed translation is saved with a null reply, so scoring falls back to the original text and later calls retry
    it, up to ``max_attempts`` failures. Replies are committed in batches of about ``texts_per_commit`` to limit the
    work lost in a crash. If the service is unavailable, the job stops and the remaining backlog stays pending.
    """
    ship_library(store.spark)
    sent_count = 0
    with scratch.scope():
        backlog_df = get_translation_backlog(
            texts_df,
            scorer.profiles,
            with_saved_replies(store.transaction(), scorer).replies,
        )
        if max_attempts is not None:
            backlog_df = backlog_df.filter(f"failed_replies < {max_attempts}")
        pending_df = backlog_df.selectExpr("CAST(NULL AS bigint) AS id", "source_text")
        requests_df = scratch.materialize(
            assign_missing_ids(pending_df, ["source_text"], after=0).orderBy("id")
        )
        for first_id in range(
            1, (requests_df.agg(F.max("id")).first()[0] or 0) + 1, texts_per_commit
        ):
            batch_df = requests_df.filter(
                F.col("id").between(first_id, first_id + texts_per_commit - 1)
            )
            saved_count = save_replies(
                store, scorer, scratch.materialize(_ask(batch_df, translator))
            )
            sent_count += saved_count
            if saved_count < batch_df.count():
                break
    return sent_count


def _ask(requests_df: DataFrame, translator: Translator) -> DataFrame:
    def translate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        id_by_text = {
            row["source_text"]: row["id"]
            for batch in batches
            for row in batch.to_pylist()
        }
        for pairs in batched(translator.replies(id_by_text), 1000):
            texts, replies = zip(*pairs, strict=True)
            columns = [
                [id_by_text[text] for text in texts],
                texts,
                pa.array(replies, pa.string()),
            ]
            yield pa.record_batch(columns, names=list(REPLY_COLUMNS))

    return requests_df.repartition(translator.connections, "id").mapInArrow(
        translate_partition, to_ddl(REPLY_COLUMNS)
    )
