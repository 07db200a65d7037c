"""Translation to English using cached replies from an external translation service.

A reply is usable if its ``english_text`` is neither null nor empty; the latest usable reply for each text is used.
Texts in English or an undetected language are never translated, and texts without a usable reply are left unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    BUCKET_COLUMN,
    hot_keys,
    replicate_to_buckets,
    assign_bucket,
    bucketed_join,
    prefilter_by_keys,
)
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.scratch import materialize
from tillhouse.text.language import ENGLISH, detect_languages

REPLY_COLUMNS = {
    "reply_id": "bigint",
    "source_text": "string",
    "english_text": "string",
}

_IS_USABLE_REPLY = "english_text <> ''"
_IS_NON_ENGLISH = f"lang <> '{ENGLISH}'"


def translate(texts: DataFrame, profiles: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the detected ``lang``, ``english_text`` and translation ``outcome`` for each (``id``, ``text``)."""
    texts = texts.select("id", "text")
    with_replies = join_latest_replies(texts, replies)
    outcome_sql = f"""
        CASE WHEN lang IS NULL THEN 'undetected'
             WHEN NOT {_IS_NON_ENGLISH} THEN 'english'
             WHEN reply IS NOT NULL THEN 'translated'
             ELSE 'untranslated' END"""
    return with_replies.join(detect_languages(texts, profiles), "id").selectExpr(
        "id",
        "lang",
        f"{outcome_sql} AS outcome",
        f"if({_IS_NON_ENGLISH}, coalesce(reply, text), text) AS english_text",
    )


def translate_to_english(
    texts: DataFrame, profiles: DataFrame, replies: DataFrame
) -> DataFrame:
    """Replace ``text`` with its English translation where available. Rows must have a unique ``id``.

    Use this instead of ``translate`` when only the text is needed. A text's language matters only if it has a reply,
    so language detection runs on the replies rather than on the input rows.
    """
    with_replies = join_latest_replies(texts, replies, profiles)
    return with_replies.withColumn("text", F.coalesce("reply", "text")).drop(
        "reply", BUCKET_COLUMN
    )


def join_latest_replies(
    texts: DataFrame,
    replies: DataFrame,
    profiles: DataFrame | None = None,
    hot_hashes: list[int] | None = None,
) -> DataFrame:
    """Add the latest usable ``reply`` to each (``id``, ``text``), or only to non-English ones if given ``profiles``.

    Replies too large to broadcast are shuffled only once, into the same buckets as their texts. The result then
    includes ``BUCKET_COLUMN`` and is partitioned by it. Pass the texts' ``hot_keys`` as ``hot_hashes`` if known.
    """
    usable_replies = replies.filter(_IS_USABLE_REPLY)
    if fits_broadcast(usable_replies):
        latest_replies = (
            _newest(usable_replies)
            if profiles is None
            else get_latest_translations(profiles, replies)
        )
        return texts.join(F.broadcast(latest_replies), "text", "left")
    hot_hashes = hot_keys(texts, ["text"])[0] if hot_hashes is None else hot_hashes
    usable_replies = usable_replies.withColumn("text_hash", F.xxhash64("source_text"))
    latest_replies = (
        replicate_to_buckets(usable_replies, "text_hash", hot_hashes)
        .repartition(BUCKET_COLUMN)
        .groupBy(BUCKET_COLUMN, F.expr("source_text AS text"))
        .agg(
            F.expr("max_by(english_text, reply_id) AS reply"),
            F.expr("max(reply_id) AS reply_id"),
        )
    )
    if profiles is not None:
        non_english = detect_languages(
            usable_replies, profiles, "reply_id", "source_text", keep=["text_hash"]
        ).filter(_IS_NON_ENGLISH)
        latest_replies = bucketed_join(
            latest_replies,
            replicate_to_buckets(non_english, "text_hash", hot_hashes).hint("merge"),
            "reply_id",
            "left_semi",
        )
    return bucketed_join(
        assign_bucket(texts, "xxhash64(text)", "id", hot_hashes),
        latest_replies.drop("reply_id"),
        "text",
        "left",
    )


def get_latest_translations(profiles: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the latest usable ``reply`` for each non-English ``text`` that has one."""
    usable_replies = replies.filter(_IS_USABLE_REPLY)
    non_english = detect_languages(
        usable_replies, profiles, "reply_id", "source_text"
    ).filter(_IS_NON_ENGLISH)
    return _newest(usable_replies.join(non_english, "reply_id", "left_semi"))


def find_retranslated_texts(
    profiles: DataFrame, replies: DataFrame, after_reply_id: int
) -> DataFrame:
    """Return each ``text`` whose English version was changed by a reply with an id above ``after_reply_id``."""
    new_translations = materialize(
        get_latest_translations(
            profiles, replies.filter(F.col("reply_id") > after_reply_id)
        )
    )
    old_replies = replies.filter(_IS_USABLE_REPLY).filter(
        F.col("reply_id") <= after_reply_id
    )
    old_translations = _newest(
        prefilter_by_keys(
            old_replies,
            new_translations.selectExpr("text AS source_text"),
            ["source_text"],
        )
    )
    joined = new_translations.join(
        old_translations.withColumnRenamed("reply", "earlier"), "text", "left"
    )
    return joined.filter("reply <> coalesce(earlier, text)").select("text")


def get_translation_backlog(
    texts: DataFrame, profiles: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return distinct non-English texts without a usable reply, with counts of their rows and failed attempts."""
    source_texts = texts.selectExpr("text AS source_text", "id", "NULL AS usable")
    attempts = replies.selectExpr(
        "source_text", "NULL AS id", f"coalesce({_IS_USABLE_REPLY}, false) AS usable"
    )
    untranslated = materialize(
        source_texts.unionByName(attempts)
        .groupBy("source_text")
        .agg(
            F.expr("min(id) AS id"),
            F.expr("count(id) AS feedback_rows"),
            F.expr("count(usable) AS failed_replies"),
            F.expr("count_if(usable) AS usable_replies"),
        )
        .filter("feedback_rows > 0 AND usable_replies = 0")
    )
    non_english = detect_languages(untranslated, profiles, "id", "source_text").filter(
        _IS_NON_ENGLISH
    )
    return untranslated.join(non_english, "id").selectExpr(
        "source_text",
        "lang",
        "feedback_rows",
        "length(source_text) AS text_length",
        "failed_replies",
    )


def _newest(replies: DataFrame) -> DataFrame:
    return replies.groupBy(F.expr("source_text AS text")).agg(
        F.expr("max_by(english_text, reply_id) AS reply")
    )
