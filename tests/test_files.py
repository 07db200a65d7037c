"""Tests for large files, unreadable files and archiving. Inputs are synthetic and some are deliberately malformed."""

import json
import os
import re
from random import Random

import pytest

from tests import row_model
from tests.awkward import (
    BOM,
    JSON_EDGE_CASES,
    SALES_CSV_EDGE_CASES,
    VALID_SALE_LINE,
    make_feedback_json,
    make_sales_csv,
)
from tests.support import assert_same_rows, drop_folder, read_table
from tillhouse.queries.dataset import Dataset
from tillhouse.session import settings
from tillhouse.sources import csv_files, json_cuts
from tillhouse.sources.archive import archive_feedback, read_archive
from tillhouse.sources.csv_files import parse_sales_files
from tillhouse.sources.drop_folder import CSV, FEEDBACKS
from tillhouse.sources.feedback_files import parse_feedback_files
from tillhouse.sources.pieces import SPLIT_BYTES_SETTING, read_splits


def corrupt_text(text: str, rng: Random, characters: str) -> str:
    position = rng.randrange(len(text))
    return (
        text[:position] + rng.choice(characters) + text[position + rng.randrange(2) :]
    )


def assert_parsed_as(parsed, expected: dict[str, row_model.ParseResult]) -> None:
    assert_same_rows(
        parsed.verdicts().drop("file_no", "table_name"),
        [(name, *result.summary()) for name, result in expected.items()],
    )
    records_df = parsed.records().orderBy("arrival").drop("modified_at", "arrival")
    assert [tuple(row) for row in records_df.collect()] == [
        (name, record_no, *record)
        for name in sorted(expected)
        for record_no, record in enumerate(expected[name].records, 1)
    ]


@pytest.mark.parametrize("piece_bytes", [7, 150])
def test_split_csv_parsing_matches_whole_file_parsing(spark, tmp_path, piece_bytes):
    rng = Random(piece_bytes)
    usernames = [
        "zoë",
        'a"b',
        '"x\ny"',
        '"\n\n"',
        '"""\n"",\r\n"',
        '","',
        f'"\n{VALID_SALE_LINE}\n{VALID_SALE_LINE}\n"',
        '"\n,"',
    ]
    long_texts = [
        make_sales_csv(
            *(rng.choice(usernames) + VALID_SALE_LINE[3:] for _ in range(30))
        )
        for _ in range(10)
    ]
    texts = [*long_texts, BOM + long_texts[0], *SALES_CSV_EDGE_CASES]
    texts += [corrupt_text(rng.choice(long_texts), rng, '"\n,') for _ in range(60)]
    files = {f"sales{file_no}.csv": text for file_no, text in enumerate(texts)}
    with settings(spark, {SPLIT_BYTES_SETTING: str(piece_bytes)}):
        parsed = parse_sales_files(
            drop_folder(spark, tmp_path, CSV, files).contents()
        ).staged()
    assert (
        parsed.rows.filter("file_name = 'sales0.csv'")
        .select("start")
        .distinct()
        .count()
        > 4
    )
    assert_parsed_as(
        parsed,
        {name: row_model.read_csv(text, "sales") for name, text in files.items()},
    )


@pytest.mark.parametrize("piece_bytes", [7, 300])
def test_split_json_parsing_matches_whole_file_parsing(spark, tmp_path, piece_bytes):
    rng = Random(piece_bytes)
    records = [
        make_feedback_json(comment=comment)
        for comment in ("]", "[{", '},{"a":', "\\", '"', None)
    ]
    records.append('{"event-id": [1, 2], ' + make_feedback_json()[1:])
    records.append(
        make_feedback_json(tags=[{"a": 1}, {"b": [{}, {"c": 2}]}]).replace("ann", "zoë")
    )
    long_texts = [
        "[" + rng.choice([",", " ,\r\n "]).join(rng.choices(records, k=25)) + "]"
        for _ in range(10)
    ]
    texts = [
        *long_texts,
        long_texts[0] * 2,
        f'{{"rows": {long_texts[0]}}}',
        f"[{long_texts[0]}]",
        *JSON_EDGE_CASES,
    ]
    texts += [
        corrupt_text(f'{{"rows": {long_texts[0]}}}', rng, '"[]{},:') for _ in range(15)
    ]
    texts += [corrupt_text(rng.choice(long_texts), rng, '"[]{},\\') for _ in range(60)]
    files = {f"{file_no}.json": text for file_no, text in enumerate(texts)}
    with settings(spark, {SPLIT_BYTES_SETTING: str(piece_bytes)}):
        parsed = parse_feedback_files(
            drop_folder(spark, tmp_path, FEEDBACKS, files).contents()
        ).staged()
    assert (
        parsed.rows.filter("file_name = '0.json'").select("start").distinct().count()
        > 4
    )
    assert_parsed_as(
        parsed,
        {name: row_model.read_feedback_file(text) for name, text in files.items()},
    )


def test_split_size_is_bounded_regardless_of_file_size(spark, tmp_path):
    json_array = (
        "[" + ",".join(['{"event-id": 1, ' + make_feedback_json()[1:]] * 300) + "]"
    )
    feedback_files = {
        "a.json": json_array,
        "b.json": f'{{"rows": {json_array}}}',
        "c.json": '["' + json_array,
    }
    sales_files = {
        "sales_a.csv": make_sales_csv(VALID_SALE_LINE, '"', *[VALID_SALE_LINE] * 999),
        "sales_b.csv": make_sales_csv('"', *[VALID_SALE_LINE] * 999, '"x'),
    }
    with settings(spark, {SPLIT_BYTES_SETTING: "1000"}):
        contents = drop_folder(
            spark, tmp_path / "json", FEEDBACKS, feedback_files
        ).contents()
        assert (
            read_splits(contents, "feedback", json_cuts.SPLITTING)
            .filter("length(text) > 1200")
            .isEmpty()
        )
        results_df = (
            parse_feedback_files(contents).verdicts().select("reason", "record_count")
        )
        assert_same_rows(results_df, [(None, 300), ("not_array", 0), ("not_json", 0)])
        contents = drop_folder(spark, tmp_path / "csv", CSV, sales_files).contents()
        assert (
            read_splits(contents, "sales", csv_files.SPLITTING)
            .filter("length(text) > 1200")
            .isEmpty()
        )
        results_df = (
            parse_sales_files(contents).verdicts().select("reason", "first_bad_record")
        )
        assert_same_rows(results_df, [("bad_record", 2), ("bad_record", 1)])


def test_ordinary_files_are_read_without_python_workers(spark, tmp_path, capsys):
    files = {
        "sales (1).csv": make_sales_csv(VALID_SALE_LINE),
        "sales.csv": "",
        "day=1/sales (1).csv": make_sales_csv(VALID_SALE_LINE),
    }
    folder = drop_folder(spark, tmp_path / "é [drop] 5%", CSV, files)
    # This sparse file is too large for Spark to read, so the scan fails unless it is filtered out by path.
    os.truncate(f"{folder.location}/day=1/sales (1).csv", 3 << 30)
    results_df = parse_sales_files(folder.contents()).verdicts()
    results_df.explain()
    assert "binaryFile" in (plan := capsys.readouterr().out) and not re.search(
        "Python|Arrow", plan
    )
    assert_same_rows(
        results_df.select("reason", "record_count"), [(None, 1), ("empty", 0)]
    )


def test_large_listing_is_partitioned_and_numbered_across_tasks(
    spark, tmp_path, as_if_large
):
    sizes = {f"sales{file_no:02}.csv": file_no % 7 for file_no in range(60)}
    files = {name: "x" * size for name, size in sizes.items()} | {
        "campaign_product.csv": "xyz"
    }
    folder = drop_folder(spark, tmp_path, CSV, files)
    listing_df = folder.contents().listing
    assert (
        listing_df.filter("table_name = 'sales'")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        > 1
    )
    assert folder.files().selectExpr("spark_partition_id()").distinct().count() > 1
    expected = [
        (name, n + 1, sum(list(sizes.values())[:n])) for n, name in enumerate(sizes)
    ]
    expected.append(("campaign_product.csv", 1, 0))
    assert_same_rows(
        listing_df.select("file_name", "file_no", "bytes_before"), expected
    )


def test_unreadable_file_does_not_fail_other_files(spark, tmp_path):
    valid_csv = make_sales_csv(VALID_SALE_LINE.replace("ann", "zoë"))
    files = {
        "sales_good.csv": valid_csv,
        "sales_gone.csv": valid_csv,
        "sales_latin.csv": valid_csv.encode("latin-1"),
    }
    contents = drop_folder(spark, tmp_path, CSV, files).contents()
    (tmp_path / "sales_gone.csv").unlink()
    assert_same_rows(
        parse_sales_files(contents)
        .verdicts()
        .select("file_name", "reason", "record_count"),
        [
            ("sales_good.csv", None, 1),
            ("sales_gone.csv", "unreadable", 0),
            ("sales_latin.csv", "not_utf8", 0),
        ],
    )


def test_archive_round_trips_all_rows_and_never_overwrites(
    spark, awkward_dir, as_if_large, tmp_path
):
    (tmp_path / "feedbacks_raw2.json").write_text("[]")
    feedback_df = Dataset(spark, awkward_dir).feedback()
    rows = [row[1:] for row in sorted(read_table(awkward_dir, "bronze_feedback"))]

    file_names = archive_feedback(feedback_df, str(tmp_path), rows_per_file=37)
    assert file_names == [
        f"feedbacks_raw{file_no}.json" for file_no in (1, *range(3, 13))
    ]
    assert_same_rows(
        read_archive(spark, str(tmp_path)).drop("file_name"),
        [(n, *row) for n, row in enumerate(rows, 1)],
    )

    texts = {file.name: file.read_text() for file in tmp_path.iterdir()}
    assert texts["feedbacks_raw2.json"] == "[]"
    assert "👍" in "".join(texts.values())
    assert all(
        list(record) == row_model.FEEDBACK_COLUMNS
        for name in file_names
        for record in json.loads(texts[name])
    )

    assert archive_feedback(feedback_df, str(tmp_path)) == ["feedbacks_raw13.json"]
    assert archive_feedback(feedback_df.limit(0), str(tmp_path)) == []
    assert all((tmp_path / name).read_text() == text for name, text in texts.items())
