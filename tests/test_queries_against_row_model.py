"""Check that loads, merges, runs and streams match a row-by-row reference implementation."""

from collections import Counter, defaultdict

import pytest

from tests.row_model import (
    InMemoryStore,
    get_added_rows,
    flatten_rows,
    round_half_up,
    route,
)
from tests.support import assert_same_rows, read_table
from tillhouse.queries import audits, ingestion, layers


@pytest.fixture
def model(data_dir) -> InMemoryStore:
    return InMemoryStore(data_dir)


def assert_new_ids(result_df, model_rows: dict, origin_cols: tuple[str, str]) -> None:
    """Assert that inserted rows have unique IDs that exceed the existing IDs and increase in arrival order."""
    ids = [
        row.id
        for row in sorted(result_df.select(*origin_cols, "id").collect())
        if row[0] != "stored"
    ]
    max_existing_id = max(
        (row_id for source, row_id in model_rows if source == "stored"), default=0
    )
    assert ids == sorted(set(ids))
    assert all(new_id > max_existing_id for new_id in ids)


def assert_ids_preserved(result_df) -> None:
    rows = result_df.select("outcome", "id", "earlier_id").collect()
    max_previous_id = max(
        (row.earlier_id for row in rows if row.earlier_id is not None), default=0
    )
    assert len({row.id for row in rows}) == len(rows)
    for outcome, new_id, previous_id in rows:
        assert (
            (previous_id is None and new_id > max_previous_id)
            if outcome == "inserted"
            else new_id == previous_id
        )


def test_route_files(spark, data_dir):
    expected = [
        (folder, name, route(folder, name), len(text.encode()))
        for folder, table in (("csv", "csv_files"), ("feedbacks", "feedback_files"))
        for name, _, text in read_table(data_dir, table)
    ]
    assert_same_rows(ingestion.route_files(spark, data_dir), expected)


def test_validate_csv_files(spark, data_dir, model):
    expected = [
        (name, table, *validation.summary())
        for table in ("sales", "campaign_product")
        for name, validation in model.files(table).items()
    ]
    assert_same_rows(ingestion.validate_csv_files(spark, data_dir), expected)


def test_validate_feedback_files(spark, data_dir, model):
    expected = [
        (name, *validation.summary())
        for name, validation in model.files("feedback").items()
    ]
    assert_same_rows(ingestion.validate_feedback_files(spark, data_dir), expected)


def test_pushes_are_split_into_receipts_records_and_rejections(spark, data_dir, model):
    pushes = model.pushes()
    payloads = {
        push_id: payload
        for push_id, _, payload in read_table(data_dir, "feedback_pushes")
    }
    assert_same_rows(
        ingestion.validate_feedback_pushes(spark, data_dir),
        [
            (push_id, *validation.summary("stored", "rejected"))
            for push_id, _, validation in pushes
        ],
    )
    assert_same_rows(
        ingestion.parse_feedback_payloads(spark, data_dir),
        [
            (push_id, ts, n, *record)
            for push_id, ts, push in pushes
            for n, record in enumerate(push.records, 1)
        ],
    )
    assert_same_rows(
        ingestion.rejected_feedback_pushes(spark, data_dir),
        [
            (push_id, ts, push.reason, push.first_bad, payloads[push_id])
            for push_id, ts, push in pushes
            if push.reason
        ],
    )


def test_load_sales_files(spark, data_dir, model):
    model.load_sales()
    result_df = ingestion.load_sales_files(spark, data_dir)
    assert_same_rows(result_df.drop("id"), get_added_rows(model.sales))
    assert_new_ids(result_df, model.sales, ("file_name", "record_no"))


def test_load_campaign_files(spark, data_dir, model):
    model.load_campaigns()
    result_df = ingestion.load_campaign_files(spark, data_dir)
    assert_same_rows(result_df.drop("id"), get_added_rows(model.mapping))
    assert_new_ids(result_df, model.mapping, ("file_name", "record_no"))


def test_load_feedback_files(spark, data_dir, model):
    model.load_feedback()
    result_df = ingestion.load_feedback_files(spark, data_dir)
    assert_same_rows(result_df.drop("id"), flatten_rows(model.feedback))
    assert_new_ids(result_df, model.feedback, ("origin", "origin_no"))


def test_ingest_feedback_pushes(spark, data_dir, model):
    model.ingest_pushes()
    result_df = ingestion.ingest_feedback_pushes(spark, data_dir)
    assert_same_rows(result_df.drop("id"), get_added_rows(model.feedback))
    assert_new_ids(result_df, model.feedback, ("push_id", "record_no"))


def test_feedback_comment_history(spark, data_dir, model):
    channels = {
        "stored": model.feedback.values(),
        "push": [
            record
            for _, _, validation in model.pushes()
            for record in validation.records
        ],
        "file": [
            record
            for validation in model.files("feedback").values()
            for record in validation.records
        ],
    }
    histories = defaultdict(list)
    for channel, records in channels.items():
        for user, day, campaign, comment in records:
            history = histories[user, campaign, day]
            effect = (
                {"stored": "inserted", "push": "ignored", "file": "overwrote"}[channel]
                if history
                else "inserted"
            )
            history.append((len(history) + 1, channel, comment, effect))
    expected = [
        (
            *key,
            *version,
            version == [entry for entry in history if entry[3] != "ignored"][-1],
        )
        for key, history in histories.items()
        if None not in key and len(history) > 1
        for version in history
    ]
    assert_same_rows(audits.feedback_comment_history(spark, data_dir), expected)


def test_merge_silver_sales(spark, data_dir, model):
    model.build_silver_sales()
    previous = set(model.silver_sales)
    model.load_sales()
    model.build_silver_sales()
    expected = [
        (*key, "updated" if key in previous else "inserted", *row)
        for key, row in model.silver_sales.items()
    ]
    result_df = layers.merge_silver_sales(spark, data_dir)
    assert_same_rows(result_df.drop("id", "earlier_id"), expected)
    assert_ids_preserved(result_df)


def test_merge_silver_feedback(spark, data_dir, model):
    previous = model.build_silver_feedback()
    model.load_campaigns()
    model.load_feedback()
    current = model.build_silver_feedback()
    expected = [
        (
            *key,
            (
                "stale"
                if key not in current
                else "updated" if key in previous else "inserted"
            ),
            *row,
        )
        for key, row in model.silver_feedback.items()
    ]
    result_df = layers.merge_silver_feedback(spark, data_dir)
    assert_same_rows(result_df.drop("id", "earlier_id"), expected)
    assert_ids_preserved(result_df)


def test_merge_gold_sales(spark, data_dir, model):
    model.build_silver_sales()
    previous = {key: row[-1] for key, row in model.gold_sales_by_month().items()}
    model.load_sales()
    model.build_silver_sales()
    expected = [
        (
            *key,
            *row,
            previous.get(key),
            {None: "inserted", row[-1]: "unchanged"}.get(previous.get(key), "changed"),
        )
        for key, row in model.gold_sales_by_month().items()
    ]
    result_df = layers.merge_gold_sales(spark, data_dir)
    assert_same_rows(result_df.drop("id", "earlier_id"), expected)
    assert_ids_preserved(result_df)


def test_merge_gold_feedback(spark, data_dir, model):
    model.build_silver_feedback()
    previous = {key: count for key, (count, _) in model.gold_feedback().items()}
    model.load_campaigns()
    model.load_feedback()
    model.build_silver_feedback()
    current = model.gold_feedback()
    expected = [
        (*key, *row, previous.get(key), "updated" if key in previous else "inserted")
        for key, row in current.items()
    ]
    expected += [
        (*key, 0, None, count, "vanished")
        for key, count in previous.items()
        if key not in current
    ]
    result_df = layers.merge_gold_feedback(spark, data_dir)
    assert_same_rows(result_df.drop("id", "earlier_id"), expected)
    assert_ids_preserved(result_df)


def test_load_changed_files(spark, data_dir, model):
    batches = defaultdict(list, {0: model.dropped})
    versions = Counter()
    expected = []
    for file in model.redelivered:
        versions[file[1]] += 1
        batches[versions[file[1]]].append(file)
    for batch_no, model.dropped in sorted(batches.items()):
        model.log = []
        model.load_all()
        expected += [
            (name, batch_no, *rest, rest[-1] == "SUCCESS") for name, *rest in model.log
        ]
    result_df = ingestion.load_changed_files(spark, data_dir)
    assert_same_rows(
        result_df.selectExpr("* EXCEPT (error_message)", "error_message IS NULL"),
        expected,
    )


def test_load_named_files(spark, data_dir, model):
    def make_routable_name(index: int, folder: str, name: str) -> str:
        suffix = "campaign_product.csv" if "campaign_product" in name else "sales.csv"
        return f"{index}.{suffix if folder == 'csv' else 'json'}"

    names = {
        make_routable_name(index, *file[:2]): file[1]
        for index, file in enumerate(model.dropped)
    }
    model.dropped = [
        (folder, alias, *rest)
        for alias, (folder, _, *rest) in zip(names, model.dropped, strict=True)
    ]
    model.load_all()
    expected = [
        (names[alias], table, names[alias].split("/")[-1], *rest)
        for alias, table, *rest in model.log
    ]
    assert_same_rows(
        ingestion.load_named_files(spark, data_dir).drop("error_message"), expected
    )


def test_rescore_changed_feedback(spark, data_dir, model):
    def get_tracked_values() -> dict:
        return {
            origin: (row[4], model.english(row[4]), row[3])
            for origin, row in model.silver_feedback.items()
        }

    model.build_silver_feedback()
    previous = get_tracked_values()
    old_scores = {origin: row[5] for origin, row in model.silver_feedback.items()}
    model.load_all()
    model.replies |= {
        text: new
        for _, text, new in sorted(read_table(data_dir, "new_translation_replies"))
        if new
    }
    rebuilt = model.build_silver_feedback()
    gold = model.gold_feedback()
    expected = []
    for origin, values in get_tracked_values().items():
        if origin in rebuilt and values != previous.get(origin):
            changes = zip(
                ("comment", "translation", "product"), values, previous.get(origin, ())
            )
            cause = next((cause for cause, new, old in changes if new != old), "new")
            _, _, campaign, product, _, score, label = model.silver_feedback[origin]
            aggregates = gold.get((campaign, product), (None, None))
            expected.append(
                (
                    *origin,
                    cause,
                    campaign,
                    product,
                    old_scores.get(origin),
                    score,
                    label,
                    *aggregates,
                )
            )
    assert_same_rows(layers.rescore_changed_feedback(spark, data_dir), expected)
