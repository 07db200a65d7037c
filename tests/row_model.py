"""Row-by-row Python reference implementation of the loading and cleaning rules, used as a test oracle."""

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import cache
from pathlib import Path

import regex

from tests.support import read_table

SALE_COLUMNS = [
    "username",
    "sale_date",
    "country",
    "product",
    "quantity",
    "unit_price",
    "total_amount",
]
FEEDBACK_COLUMNS = ["username", "feedback_date", "campaign_id", "comment"]


@dataclass
class ParseResult:
    reason: str | None = None
    first_bad: int | None = None
    records: list[tuple] = field(default_factory=list)

    def summary(
        self, success_status: str = "SUCCESS", failure_status: str = "FAILED"
    ) -> tuple:
        return (
            failure_status if self.reason else success_status,
            self.reason,
            self.first_bad,
            len(self.records),
        )


def round_half_up(value: Fraction | Decimal, scale: int) -> Decimal:
    unscaled = math.floor(abs(Fraction(value)) * 10**scale + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}e-{scale}")


def route(folder: str, file_name: str) -> str:
    if "/" not in file_name and folder == "csv" and file_name.endswith(".csv"):
        return next(
            (table for table in ("campaign_product", "sales") if table in file_name),
            "ignored",
        )
    return (
        "feedback"
        if "/" not in file_name
        and folder == "feedbacks"
        and file_name.endswith(".json")
        else "ignored"
    )


def _convert_all(items: list, convert) -> ParseResult:
    records = []
    for record_number, item in enumerate(items, 1):
        try:
            records.append(convert(item))
        except (ValueError, KeyError, TypeError):
            return ParseResult("bad_record", record_number)
    return ParseResult(records=records)


def _require(condition: object) -> None:
    if not condition:
        raise ValueError


def _parse_date(text: str) -> date:
    _require(regex.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text))
    return date.fromisoformat(text)


def _parse_number(text: str) -> Fraction:
    match = regex.fullmatch(
        r" *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))? *", text
    )
    _require(match)
    return Fraction(Decimal(match[1])) * Fraction(10) ** max(
        -5000, min(5000, int(match[2] or 0))
    )


def quantity(text: str) -> int:
    value = math.trunc(_parse_number(text))
    _require(-(2**31) <= value < 2**31)
    return value


def amount(text: str) -> Decimal | None:
    if text in ("", "NA", "N/A", "NaN", "null", "NULL"):
        return None
    value = (
        round_half_up(_parse_number(text), 6)
        if abs(_parse_number(text)) < 10**13
        else 10**13
    )
    _require(abs(value) < 10**12)
    return value


def split_csv(text: str) -> list[list[str] | None]:
    """Split CSV text into records. On malformed quoting, emit ``None`` for that record and stop parsing."""
    records, cells, cell, state = [], [], "", "start"
    for char in regex.findall(
        r"(?s)\r\n|.", text.removeprefix("\N{BYTE ORDER MARK}")
    ) + [""]:
        if state == "quoted":
            if not char:
                return [*records, None]
            state, cell = ("closed", cell) if char == '"' else (state, cell + char)
        elif char == '"' and state != "plain":
            state, cell = "quoted", cell + ('"' if state == "closed" else "")
        elif char == ",":
            cells, cell, state = [*cells, cell], "", "start"
        elif char in ("\r\n", "\n", ""):
            if cells or state != "start":
                records.append([*cells, cell])
            cells, cell, state = [], "", "start"
        elif state == "closed":
            return [*records, None]
        else:
            state, cell = "plain", cell + char
    return records


def read_csv(text: str, table: str) -> ParseResult:
    columns = SALE_COLUMNS if table == "sales" else ["campaign_id", "product"]
    converters = {
        "sale_date": _parse_date,
        "quantity": quantity,
        "unit_price": amount,
        "total_amount": amount,
    }
    records = split_csv(text)
    if not records:
        return ParseResult("empty")
    header = records[0] or []
    if not set(columns) <= set(header):
        return ParseResult("missing_column")

    def parse_record(cells: list[str] | None) -> tuple:
        _require(cells is not None and len(cells) <= len(header))
        cells = cells + [""] * len(header)
        return tuple(
            converters.get(name, lambda cell: cell or None)(cells[header.index(name)])
            for name in columns
        )

    return _convert_all(records[1:], parse_record)


def _parse_json(text: str | None) -> object:
    return json.loads(text or "", parse_constant=lambda _: _require(False))


def read_feedback_file(text: str) -> ParseResult:
    def parse_field(name: str, raw_value: object) -> object:
        if raw_value is None:
            return None
        _require(type(raw_value) in (str, int))
        return _parse_date(raw_value) if name == "feedback_date" else str(raw_value)

    try:
        items = _parse_json(text)
    except ValueError:
        return ParseResult("not_json")
    if not isinstance(items, list):
        return ParseResult("not_array")
    return _convert_all(
        items,
        lambda item: tuple(parse_field(name, item[name]) for name in FEEDBACK_COLUMNS),
    )


def read_push(payload: str | None) -> ParseResult:
    def parse_record(item: dict) -> tuple:
        _require(all(isinstance(item[name], str) for name in FEEDBACK_COLUMNS))
        return (
            item["username"],
            _parse_date(item["feedback_date"]),
            item["campaign_id"],
            item["comment"],
        )

    try:
        items = _parse_json(payload)
    except ValueError:
        return ParseResult("not_json")
    return _convert_all(items if isinstance(items, list) else [items], parse_record)


def label(score: Decimal) -> str:
    return (
        "positive"
        if score >= Decimal("0.05")
        else "negative" if score <= Decimal("-0.05") else "neutral"
    )


class InMemoryStore:
    """In-memory model of the store. Bronze tables map each row's lineage key to its values, in ingestion order."""

    def __init__(self, dataset_dir: str | Path):
        self.folder = dataset_dir
        self.sales, self.feedback, self.mapping = (
            {
                ("stored", row[0]): row[1:]
                for row in sorted(read_table(dataset_dir, table))
            }
            for table in ("bronze_sales", "bronze_feedback", "bronze_campaign_product")
        )
        self.silver_sales: dict[tuple, tuple] = {}
        self.silver_feedback: dict[tuple, tuple] = {}
        self.log: list[tuple] = []
        self.lexicon = {
            term: (kind, weight)
            for term, kind, weight in read_table(dataset_dir, "sentiment_lexicon")
        }
        self.replies = {
            text: reply
            for _, text, reply in sorted(read_table(dataset_dir, "translation_replies"))
            if reply
        }
        self.profiles = defaultdict(dict)
        for trigram, lang, weight in read_table(dataset_dir, "language_profiles"):
            self.profiles[trigram][lang] = weight
        self.score = cache(self._score)
        # Input files as (folder, name, timestamp, text) tuples, in load order.
        self.dropped = [
            ("csv", *file) for file in sorted(read_table(dataset_dir, "csv_files"))
        ]
        self.dropped += [
            ("feedbacks", *file)
            for file in sorted(read_table(dataset_dir, "feedback_files"))
        ]
        redelivered_files = sorted(read_table(dataset_dir, "redelivered_files"))
        self.redelivered = [
            ("feedbacks" if file[0].endswith(".json") else "csv", *file)
            for file in redelivered_files
        ]

    def files(self, table: str) -> dict[str, ParseResult]:
        return {
            file_name: (
                read_feedback_file(text)
                if table == "feedback"
                else read_csv(text, table)
            )
            for folder, file_name, _, text in self.dropped
            if route(folder, file_name) == table
        }

    def pushes(self) -> list[tuple]:
        distinct_pushes = sorted(set(read_table(self.folder, "feedback_pushes")))
        return [
            (push_id, received_at, read_push(payload))
            for push_id, received_at, payload in distinct_pushes
        ]

    def load_sales(self) -> None:
        self._load("sales", self.sales, lambda lineage_key, record: "inserted")

    def load_campaigns(self) -> None:
        seen_pairs = set(self.mapping.values())

        def deduplicate_pair(_lineage_key: tuple, pair: tuple) -> str:
            action = (
                "skipped" if None not in pair and pair in seen_pairs else "inserted"
            )
            seen_pairs.add(pair)
            return action

        self._load("campaign_product", self.mapping, deduplicate_pair)

    def load_feedback(self) -> None:
        merge_key_index = defaultdict(list)
        for lineage_key, row in self.feedback.items():
            merge_key_index[row[:3]].append(lineage_key)

        def upsert_record(lineage_key: tuple, record: tuple) -> str:
            if None in record[:3] or not merge_key_index[record[:3]]:
                merge_key_index[record[:3]].append(lineage_key)
                return "inserted"
            self.feedback.update(dict.fromkeys(merge_key_index[record[:3]], record))
            return "updated"

        self._load("feedback", self.feedback, upsert_record)

    def _load(self, table: str, rows: dict, merge_record) -> None:
        for name, result in self.files(table).items():
            counts = Counter()
            for record_number, record in enumerate(result.records, 1):
                action = merge_record((name, record_number), record)
                counts[action] += 1
                if action == "inserted":
                    rows[
                        (
                            (name, record_number, len(rows))
                            if (name, record_number) in rows
                            else (name, record_number)
                        )
                    ] = record
            self.log.append(
                (
                    name,
                    table,
                    counts["inserted"],
                    counts["updated"],
                    counts["skipped"],
                    result.summary()[0],
                )
            )

    def ingest_pushes(self) -> None:
        seen_keys = {row[:3] for row in self.feedback.values()}
        for push_id, _, result in self.pushes():
            for record_number, record in enumerate(result.records, 1):
                if record[:3] not in seen_keys:
                    seen_keys.add(record[:3])
                    self.feedback[push_id, record_number] = record

    def build_silver_sales(self) -> None:
        seen_keys = set()
        for lineage_key, row in self.sales.items():
            username, sale_date, country, product, qty, unit_price, reported_total = row
            if (
                None not in row[:6]
                and qty > 0
                and unit_price > 0
                and row[:6] not in seen_keys
            ):
                seen_keys.add(row[:6])
                computed_total = qty * Fraction(unit_price)
                discrepancy = (
                    None
                    if reported_total is None
                    else round_half_up(
                        abs(Fraction(reported_total) - computed_total), 2
                    )
                )
                dimensions = (
                    username.strip(" "),
                    sale_date,
                    country.strip(" "),
                    product.strip(" "),
                )
                self.silver_sales[lineage_key] = (
                    *dimensions,
                    qty,
                    unit_price,
                    reported_total,
                    round_half_up(computed_total, 2),
                    discrepancy,
                )

    def build_silver_feedback(self) -> set[tuple]:
        """Build and upsert silver feedback rows, returning the lineage keys of the upserted rows."""
        products = dict(reversed(self.mapping.values())) | {None: None}
        updates = {}
        for lineage_key, (
            username,
            feedback_date,
            campaign_id,
            comment,
        ) in self.feedback.items():
            if username is not None and comment:
                text = comment.strip(" ")
                score = self.score(self.english(text))
                updates[lineage_key] = (
                    username.strip(" "),
                    feedback_date,
                    campaign_id,
                    products.get(campaign_id),
                    text,
                    score,
                    label(score),
                )
        self.silver_feedback |= updates
        return set(updates)

    def gold_sales_by_month(self) -> dict[tuple, tuple]:
        return self._sales_groups(
            lambda row: (row[1].year, row[1].month, row[2], row[3])
        )

    def gold_sales_by_product(self) -> dict[tuple, tuple]:
        return self._sales_groups(lambda row: (row[3],))

    def _sales_groups(self, key_fn) -> dict[tuple, tuple]:
        groups = defaultdict(list)
        for row in self.silver_sales.values():
            groups[key_fn(row)].append(row)
        return {
            group_key: (
                sum(row[7] for row in rows),
                sum(row[4] for row in rows),
                round_half_up(Fraction(sum(row[5] for row in rows)) / len(rows), 2),
                len(rows),
            )
            for group_key, rows in groups.items()
        }

    def gold_feedback(self) -> dict[tuple, tuple]:
        groups = defaultdict(list)
        for _, _, campaign_id, product, _, score, _ in self.silver_feedback.values():
            if campaign_id is not None:
                groups[campaign_id, product].append(score)
        return {
            key: (len(scores), round_half_up(Fraction(sum(scores)) / len(scores), 8))
            for key, scores in groups.items()
        }

    def tables(self) -> dict[str, dict]:
        return {
            "sales": self.sales,
            "feedback": self.feedback,
            "campaign_product": self.mapping,
            "silver_sales": self.silver_sales,
            "silver_feedback": self.silver_feedback,
            "gold_sales_by_month": self.gold_sales_by_month(),
            "gold_sales_by_product": self.gold_sales_by_product(),
            "gold_feedback_by_campaign": self.gold_feedback(),
        }

    def load_all(self) -> None:
        self.load_campaigns()
        self.load_sales()
        self.load_feedback()

    def full_run(self) -> None:
        self.load_all()
        self.build_silver_sales()
        self.build_silver_feedback()
        n_null_campaigns = sum(row[2] is None for row in self.silver_feedback.values())
        for table, rows in list(self.tables().items())[3:]:
            n_skipped = n_null_campaigns if table == "gold_feedback_by_campaign" else 0
            self.log.append(
                (table.split("_")[0], table, len(rows), 0, n_skipped, "SUCCESS")
            )

    def negative_alerts(self, min_feedback: int = 5) -> list[tuple]:
        received_dates = {
            push_id: received_at.date() for push_id, received_at, _ in self.pushes()
        }
        windows = defaultdict(list)
        for (source, _), row in self.silver_feedback.items():
            for day_offset in range(7 if source in received_dates else 0):
                windows[row[2], received_dates[source] - timedelta(day_offset)].append(
                    row[-1] == "negative"
                )
        window_counts = [
            (*key, len(flags), sum(flags)) for key, flags in windows.items()
        ]
        return [
            row
            for row in window_counts
            if row[2] >= min_feedback and row[3] > row[2] / 2
        ]

    def push_traffic(self) -> list[tuple]:
        results_by_hour = defaultdict(list)
        for _, received_at, result in self.pushes():
            results_by_hour[
                received_at.replace(minute=0, second=0, microsecond=0)
            ].append(result)
        rows = []
        for hour, results in results_by_hour.items():
            reason_counts = Counter(result.reason for result in results)
            lag_days = [
                (hour.date() - record[1]).days
                for result in results
                for record in result.records
            ]
            late_lags = [lag for lag in lag_days if lag > 0]
            rejected_counts = (reason_counts["not_json"], reason_counts["bad_record"])
            rows.append(
                (
                    hour,
                    len(results),
                    *rejected_counts,
                    len(lag_days),
                    len(late_lags),
                    max(late_lags, default=None),
                )
            )
        return rows

    def english(self, text: str) -> str:
        return (
            text
            if self.language(text) in (None, "en")
            else self.replies.get(text, text)
        )

    def language(self, text: str) -> str | None:
        scores = Counter()
        for word in regex.findall(r"\p{L}+", text.lower()):
            for start in range(len(word)):
                scores.update(self.profiles.get(f"_{word}_"[start : start + 3], {}))
        return min(scores, key=lambda lang: (-scores[lang], lang), default=None)

    def _score(self, text: str) -> Decimal:
        tokens = regex.findall(
            r"[\p{L}']+", text.replace("\N{RIGHT SINGLE QUOTATION MARK}", "'")
        )
        terms = [token.lower() for token in tokens]
        entries = [self.lexicon.get(term, (None, 0)) for term in terms]
        but_index = terms.index("but") if "but" in terms else None
        total = Decimal(0)
        for index, (kind, valence) in enumerate(entries):
            if kind != "word":
                continue
            sign = (valence > 0) - (valence < 0)
            if regex.search(r"\p{Ll}", text) and not regex.search(
                r"\p{Ll}", tokens[index]
            ):
                valence += Decimal("0.733") * sign
            preceding_entries = entries[max(index - 3, 0) : index][::-1]
            for (preceding_kind, boost), decay in zip(
                preceding_entries, ("1", "0.95", "0.9"), strict=False
            ):
                valence += (
                    sign * boost * Decimal(decay) if preceding_kind == "booster" else 0
                )
            if any(
                preceding_kind == "negator" for preceding_kind, _ in preceding_entries
            ):
                valence *= Decimal("-0.74")
            if but_index is not None and index != but_index:
                valence *= Decimal("0.5" if index < but_index else "1.5")
            total += valence
        total += (
            ((total > 0) - (total < 0)) * min(text.count("!"), 4) * Decimal("0.292")
        )
        return (total / (total * total + 15).sqrt()).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )


def flatten_rows(rows: dict[tuple, tuple]) -> list[tuple]:
    return [(*key, *values) for key, values in rows.items()]


def get_added_rows(rows: dict[tuple, tuple]) -> list[tuple]:
    return [row for row in flatten_rows(rows) if row[0] != "stored"]
