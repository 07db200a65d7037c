from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows
from tillhouse import scratch
from tillhouse.operators.constraints import ConstraintViolationError
from tillhouse.sources import store as store_module
from tillhouse.sources.store import Store, WriteConflict
from tillhouse.tables import Table, to_ddl

PEOPLE = Table(
    "people",
    "silver",
    {"id": "bigint", "name": "string", "town": "string"},
    ("id", "town"),
    ("name",),
)
OTHER = Table("other", "silver", PEOPLE.columns)


@pytest.fixture
def people(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "id bigint, name string, town string"
    ).coalesce(1)


def test_create_adds_empty_tables_with_schema_and_skips_existing(store, people):
    store.save(OTHER, people((1, "ann", "x")))
    assert store.create(PEOPLE, OTHER) == [PEOPLE]
    assert store.create(PEOPLE, OTHER) == []
    assert store.read(PEOPLE).dtypes == list(PEOPLE.columns.items())
    assert (store.read(PEOPLE).count(), store.read(OTHER).count()) == (0, 1)


@pytest.mark.parametrize("write", ["append", "replace"])
@pytest.mark.parametrize(
    "rows",
    [[(2, "bo", None)], [(2, "bo", "x"), (3, "bo", "y")]],
    ids=["null", "repeat"],
)
def test_write_rejects_constraint_violations(store, people, write, rows):
    store.save(PEOPLE, people((1, "ann", "x")))
    with pytest.raises(ConstraintViolationError), store.transaction() as txn:
        getattr(txn, write)(PEOPLE, people(*rows))
    assert_same_rows(store.read(PEOPLE), [(1, "ann", "x")])
    assert store.superseded_folders() == []


def test_append_rejects_existing_key_but_allows_multiple_null_keys(store, people):
    store.save(PEOPLE, people((1, "ann", "x"), (2, None, "x")))
    with pytest.raises(ConstraintViolationError), store.transaction() as txn:
        txn.append(PEOPLE, people((3, "ann", "y")))
    with store.transaction() as txn:
        txn.append(PEOPLE, people((3, None, "y"), (4, None, "y")))
    assert store.read(PEOPLE).count() == 4


def test_commit_is_atomic_and_readers_keep_their_snapshot(store, people):
    store.save(PEOPLE, people((1, "ann", "x")))
    store.create(OTHER)
    snapshot_df = store.read(PEOPLE)
    with store.transaction() as txn:
        txn.replace(PEOPLE, people((2, "bo", "y")))
        txn.append(OTHER, txn.read(PEOPLE))
        txn.set_marker("done", True)
        assert (store.read(OTHER).count(), store.marker("done")) == (0, None)
    assert_same_rows(store.read(OTHER), [(2, "bo", "y")])
    assert_same_rows(snapshot_df, [(1, "ann", "x")])
    assert store.marker("done")
    assert len(store.superseded_folders()) == 1


def test_concurrent_write_raises_conflict_on_later_commit(spark, store, people):
    store.create(PEOPLE)
    with pytest.raises(WriteConflict), store.transaction() as txn:
        txn.append(PEOPLE, people((1, "ann", "x")))
        Store(spark, store.root).save(PEOPLE, people((1, "bo", "y")))
    assert_same_rows(store.read(PEOPLE), [(1, "bo", "y")])


def test_transact_retries_from_latest_snapshot_after_conflict(spark, store, people):
    store.create(PEOPLE)

    def append_with_conflict(txn) -> None:
        if store.is_empty(PEOPLE):
            Store(spark, store.root).save(PEOPLE, people((1, "bo", "y")))
        txn.append(PEOPLE, people((txn.last_id(PEOPLE) + 1, "ann", "x")))

    store.transact(append_with_conflict)
    assert_same_rows(store.read(PEOPLE), [(1, "bo", "y"), (2, "ann", "x")])


def test_registering_external_data_requires_empty_table(store, people, tmp_path):
    people((1, "ann", "x")).write.parquet(str(tmp_path / "given"))
    store.create(PEOPLE)
    store.adopt(PEOPLE, str(tmp_path / "given"))
    with pytest.raises(ValueError):
        store.adopt(PEOPLE, str(tmp_path / "given"))
    assert store.read(PEOPLE).count() == 1


def test_update_rewrites_only_affected_months_and_preserves_external_files(
    spark, store, as_if_large, tmp_path
):
    visits = Table(
        "visits",
        "bronze",
        {"id": "bigint", "day": "date", "note": "string"},
        dated_by="day",
    )
    rows = [(n, date(2025, 1 + n % 12, 9) if n else None, "old") for n in range(48)]
    external_dir = tmp_path / "given"
    spark.createDataFrame(rows, to_ddl(visits.columns)).write.parquet(str(external_dir))
    contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    store.adopt(visits, f"file:{external_dir}")

    for updated_id in (0, 14):
        previous_parts = set(store.snapshot(visits).parts)
        with store.transaction() as txn:
            old_df = txn.read(visits).filter(f"id IN ({updated_id}, 47)")
            txn.update(
                visits,
                old_df,
                old_df.filter("id < 47").selectExpr("id", "day", "'new' AS note"),
            )
    assert (
        len(previous_parts),
        len(previous_parts - set(store.snapshot(visits).parts)),
    ) == (13, 1)
    assert store.transaction().read(visits, months_of=old_df).count() == 4
    assert_same_rows(
        store.read(visits),
        [(n, day, "new" if n in (0, 14) else "old") for n, day, _ in rows[:47]],
    )
    assert store.transaction().last_id(visits) == 47
    assert {file: file.read_bytes() for file in external_dir.iterdir()} == contents


def test_small_parts_are_compacted(store, people, monkeypatch):
    monkeypatch.setattr(store_module, "SMALL_PARTS_LIMIT", 3)
    store.create(OTHER)
    for row_id in range(7):
        with store.transaction() as txn:
            txn.append(OTHER, people((row_id, "ann", "x")))
    assert len(store.snapshot(OTHER).parts) <= 3
    assert sorted(row.id for row in store.read(OTHER).collect()) == list(range(7))


def test_store_can_be_moved(spark, store, people, tmp_path):
    store.save(PEOPLE, people((1, "ann", "x")))
    new_root = Path(store.root).rename(tmp_path / "elsewhere")
    assert_same_rows(Store(spark, new_root.as_uri()).read(PEOPLE), [(1, "ann", "x")])


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope():
        inner_dir = Path(
            scratch.new_scratch_folder(spark, "test").removeprefix("file:")
        )
        inner_dir.mkdir()
    assert not inner_dir.exists()
    assert outer_df.count() == 3
