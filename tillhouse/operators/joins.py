"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
)
from tillhouse.scratch import materialize

# The minimum support that Spark's freqItems accepts.
_MIN_HOT_SHARE = 1e-4
_MAX_SALTS = 2048
# Hot keys only affect load balancing, so they are detected on a sample small enough for a few tasks to process.
_SAMPLE_BYTES = 256 << 20
_SAMPLE_TASKS = 16
# Keys per 64-bit Bloom filter word. The false positive rate is near zero at the target and about 1/6 at the maximum.
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16

# Combines a key's hash and salt. Rows partitioned by it can be joined and grouped repeatedly without another shuffle.
BUCKET_COLUMN = "_lane"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with at most one row per key; ``how`` is ``inner`` or a left join.

    A lookup that is known to be small is broadcast. Otherwise, one pass over the join keys of ``facts`` detects hot
    keys for a ``salted_join``. That pass evaluates ``facts`` a second time, so materialize it first if it is expensive.
    """
    hot = [] if fits_broadcast(lookup) else hot_keys(facts, on)[0]
    return salted_join(facts, lookup, on, how, spread_by, hot).drop(
        _salt_column_name(on)
    )


def hot_keys(facts: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """Return, for each key, the hashes of the values that would skew a shuffle partition, using a single pass."""
    hashes = facts.selectExpr(
        *(f"{_key_hash_sql(key)} AS key_{i}" for i, key in enumerate(keys))
    )
    if (input_bytes := estimate_input_bytes(facts) or 0) > _SAMPLE_BYTES:
        hashes = hashes.sample(_SAMPLE_BYTES / input_bytes, seed=0).repartition(
            _SAMPLE_TASKS
        )
    share = max(0.5 / get_shuffle_partitions(facts.sparkSession), _MIN_HOT_SHARE)
    return list(hashes.freqItems(hashes.columns, share).first())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot: list[int] | None,
) -> DataFrame:
    """Run a ``lookup_join`` with precomputed ``hot_keys``. Any salt column stays in the result and its partitioning.

    Rows with a hot key are salted by a hash of the ``spread_by`` columns, which should distinguish them. Only lookup
    rows for hot keys are replicated per salt. Null keys are salted like any other. If ``hot`` is ``None``, all keys are
    salted.
    """
    can_broadcast = fits_broadcast(lookup)
    if can_broadcast or hot == []:
        return facts.join(
            F.broadcast(lookup) if can_broadcast else lookup, list(on), how
        )
    n_salts = _num_salts(facts)
    is_hot = "true" if hot is None else _is_hot_key_sql(_key_hash_sql(on), hot)
    fact_salt = F.expr(
        f"if({is_hot}, pmod(hash({', '.join(spread_by)}), {n_salts}), 0)"
    )
    lookup_salts = F.expr(f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))")
    return facts.withColumn(_salt_column_name(on), fact_salt).join(
        lookup.withColumn(_salt_column_name(on), lookup_salts),
        [*on, _salt_column_name(on)],
        how,
    )


def assign_bucket(
    facts: DataFrame, key_hash: str, spread_by: str, hot: list[int]
) -> DataFrame:
    """Add ``BUCKET_COLUMN``. Rows with the same ``key_hash`` share a bucket; ``hot_keys`` are salted across several."""
    salt = f"if({_is_hot_key_sql(key_hash, hot)}, pmod(hash({spread_by}), {_num_salts(facts)}), 0)"
    return facts.withColumn(BUCKET_COLUMN, F.expr(f"{key_hash} ^ {salt}"))


def replicate_to_buckets(lookup: DataFrame, key_hash: str, hot: list[int]) -> DataFrame:
    """Replicate each row for every ``BUCKET_COLUMN`` value that ``assign_bucket`` can assign to its key."""
    lookup_salts = F.expr(
        f"explode(sequence(0, if({_is_hot_key_sql(key_hash, hot)}, {_num_salts(lookup) - 1}, 0)))"
    )
    return lookup.withColumn(BUCKET_COLUMN, lookup_salts).withColumn(
        BUCKET_COLUMN, F.expr(f"{key_hash} ^ {BUCKET_COLUMN}")
    )


def bucketed_join(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
    """Join within buckets. ``on`` is compared with a range predicate to keep it out of the shuffle key."""
    right = right.withColumnsRenamed({BUCKET_COLUMN: "_right_lane", on: "_entry"})
    join_condition = F.expr(
        f"{BUCKET_COLUMN} = _right_lane AND {on} >= _entry AND {on} <= _entry"
    )
    return left.join(right, join_condition, how).drop("_right_lane", "_entry")


def dictionary_join(
    words: DataFrame, dictionary: DataFrame, on: str, how: str, spread_by: str
) -> DataFrame:
    """Run a ``lookup_join`` on one string column, for text processing hot paths; ``how`` is ``inner`` or ``left``.

    Spark probes a broadcast table about twice as fast with a long key as with a string, so the join key is the word's
    hash. The words themselves are then compared with a range predicate, which keeps them out of the join key.

    If the dictionary is too large to broadcast, all keys are salted: some words are always hot, and detecting them
    would require splitting all texts a second time.
    """
    if estimate_input_bytes(dictionary) is None:
        dictionary = materialize(dictionary)
    if not fits_broadcast(dictionary):
        return salted_join(words, dictionary, [on], how, [spread_by], hot=None).drop(
            _salt_column_name([on])
        )
    join_condition = F.expr(
        f"xxhash64({on}) = xxhash64(_entry) AND {on} >= _entry AND {on} <= _entry"
    )
    return words.join(
        F.broadcast(dictionary.withColumnRenamed(on, "_entry")), join_condition, how
    ).drop("_entry")


def find_frequent_values(df: DataFrame, value_sql: str, share: float) -> list:
    """Return at most ``1 / share`` values of an expression, including all whose share of the rows exceeds ``share``."""
    return df.selectExpr(f"{value_sql} AS value").freqItems(["value"], share).first()[0]


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter out, at scan time, rows of a large ``table`` whose join key cannot match any row of ``batch``.

    This avoids shuffling unmatched rows in the subsequent join. Depending on what fits, the batch's keys, their hashes,
    or a Bloom filter of the hashes is broadcast. Filtering is best effort: some unmatched rows may remain, and if even
    the Bloom filter would be too large, ``table`` is returned unfiltered.
    """
    if fits_broadcast(batch):
        return table.join(F.broadcast(batch.select(*on)), list(on), "left_semi")
    if fits_broadcast(table):
        return table
    hashes = materialize(batch.selectExpr(f"{_key_hash_sql(on)} AS _wanted").distinct())
    if not fits_broadcast(hashes):
        return _apply_bloom_filter(table, _key_hash_sql(on), hashes)
    return table.join(
        F.broadcast(hashes), F.expr(f"{_key_hash_sql(on)} = _wanted"), "left_semi"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of each key column in the result."""
    renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in on})
    joined = left.join(
        renamed, F.expr(" AND ".join(f"{name} <=> _right_{name}" for name in on)), how
    )
    non_key_columns = [
        name for name in (*left.columns, *right.columns) if name not in on
    ]
    return joined.selectExpr(
        *(f"coalesce({name}, _right_{name}) AS {name}" for name in on), *non_key_columns
    )


def _apply_bloom_filter(
    table: DataFrame, key_hash: str, hashes: DataFrame
) -> DataFrame:
    """Keep rows whose ``key_hash`` may be among the ``_wanted`` hashes. Each hash sets three bits of one word."""
    n_keys = hashes.count()
    n_words = min(
        n_keys // _TARGET_KEYS_PER_WORD + 1,
        get_broadcast_threshold(table.sparkSession) // 8,
    )
    if n_keys >= n_words * _MAX_KEYS_PER_WORD:
        return table

    def bitmask_sql(hash_sql: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )

    word_index = F.expr(f"pmod(_wanted, {n_words}) AS _word")
    bloom_filter = hashes.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask_sql('_wanted')}) AS _bits")
    )
    may_match = F.expr(
        f"pmod({key_hash}, {n_words}) = _word AND (({bitmask_sql(key_hash)}) & ~_bits) = 0"
    )
    return table.join(F.broadcast(bloom_filter), may_match, "left_semi")


def _num_salts(df: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)


def _is_hot_key_sql(key_hash: str, hot: list[int]) -> str:
    return (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hot)})" if hot else "false"
    )


def _salt_column_name(key: Sequence[str]) -> str:
    return f"_salt_of_{'_'.join(key)}"


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"
