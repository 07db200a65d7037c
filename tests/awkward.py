"""A small synthetic dataset of edge cases, including intentionally malformed files.

Keys have low cardinality so that duplicates, conflicts, ties and hot keys are common.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.support import NOON, write_dataset

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
SALES_HEADER = "username,sale_date,country,product,quantity,unit_price,total_amount"

USERNAMES = ["guest"] * 5 + ["ann", " ann", "Ann", "bo", "cy\t", "", "zoë", "7", None]
COUNTRIES = ["Brevonne"] * 4 + [
    "brevonne",
    "Brevonne ",
    f"Brevonne{NBSP}",
    "Öst",
    "",
    None,
]
PRODUCTS = ["Ember Drumsticks"] * 4 + [
    "Ember  Drumsticks",
    " Wings",
    "Wings",
    'Wrap, "XL"',
    "C1",
    "🍗",
    "ｗ",
    "",
    None,
]
CAMPAIGNS = ["C1"] * 5 + ["C2", "C3", "c1", " C1", "C4", "C5", "", None]
DATES = [
    date(2025, 12, 28) + timedelta(days)
    for days in (0, 1, 3, 4, 8, 11, 27, 28, 29, 35, -365, 160, 170)
] + [None]
PRICES = ["4.5"] * 4 + [
    "45",
    "45.000001",
    "0.45",
    "0.449999",
    "1.005",
    "0.004",
    "0",
    "-1",
    "999999999999.999999",
]
COMMENTS = [
    *["bad"] * 5,
    *[
        "good",
        " good ",
        "GOOD wings",
        "VERY GOOD",
        "not very good",
        "isn\N{RIGHT SINGLE QUOTATION MARK}t bad!",
    ],
    *[
        "good but bad but great",
        "slightly very very odd!!!!!",
        "'good'",
        "not no good",
        "meh",
        "good\nbad",
    ],
    *["très bon", " très bon", "mauvais", "très mauvais", "bonbon", "İ ΟΔΟΣ good"],
    "𝐠𝐨𝐨𝐝 go\N{COMBINING ACUTE ACCENT}od",
    *[
        'say "great", \\ ok',
        "👍",
        "12",
        "",
        "   ",
        "\t",
        None,
        "very good, " * 400 + "but bad",
    ],
]

LEXICON = [
    (term, kind, Decimal(weight))
    for kind, weights in {
        "word": {"good": "2", "great": "3", "bad": "-2.5", "odd": "-0.19", "meh": "0"},
        "booster": {"very": "0.293", "slightly": "-0.293"},
        "negator": {"not": "0", "no": "0", "never": "0", "without": "0", "isn't": "0"},
    }.items()
    for term, weight in weights.items()
]
LANGUAGE_PROFILES = [
    (ngram, lang, weight)
    for lang, weights in {
        "en": {"_go": 5, "ood": 5, "_ba": 4, "_ve": 3, "nbo": 8},
        "fr": {"_tr": 5, "ès_": 9, "bon": 4, "_ma": 3, "ais": 6, "_ba": 4},
        "de": {"_me": 0, "nbo": 8, "ος_": 1},
    }.items()
    for ngram, weight in weights.items()
]
TRANSLATION_REPLIES = [
    (1, "très bon", "good"),
    (2, "très bon", "very good!"),
    (3, "très bon", None),
    (4, "mauvais", ""),
    (5, "mauvais", None),
    (6, "good", "bad"),
    (7, "12", "great"),
    (2**40, "très mauvais", " VERY bad "),
]
NEW_TRANSLATION_REPLIES = [
    (1, "mauvais", "good"),
    (2, "mauvais", "bad"),
    (3, "très bon", "very good !"),
    (4, "good", "bad"),
]
NEW_TRANSLATION_REPLIES += [(5, "très mauvais", " VERY bad "), (6, "mauvais", None)]


def make_feedback_json(
    username="ann",
    feedback_date="2026-03-01",
    campaign_id="C1",
    comment="good",
    **extra_fields,
) -> str:
    record = {
        "username": username,
        "feedback_date": feedback_date,
        "campaign_id": campaign_id,
        "comment": comment,
    }
    return json.dumps(record | extra_fields, default=str)


def make_sales_csv(*records: str) -> str:
    return "\n".join([SALES_HEADER, *records]) + "\n"


VALID_SALE_LINE = "ann,2026-01-05,Brevonne,Wings,2,4.50,9.00"

SALES_CSV_EDGE_CASES = [
    "",
    BOM,
    "\r\n\n",
    SALES_HEADER,
    f"{BOM}\r\n{SALES_HEADER}\r\n\r\n{VALID_SALE_LINE}\r\n",
    f"{BOM}{BOM}{make_sales_csv(VALID_SALE_LINE)}",
    make_sales_csv(VALID_SALE_LINE).replace(",", ";"),
    make_sales_csv(VALID_SALE_LINE).title(),
    f'"{make_sales_csv(VALID_SALE_LINE)}',
    f"note,{SALES_HEADER},username\nhi,{VALID_SALE_LINE},other\n,{VALID_SALE_LINE}",
    f'"a\nb",{SALES_HEADER}\n1,{VALID_SALE_LINE}',
    "total_amount,unit_price,quantity,product,country,sale_date,username\n9,4.5,2,Wings,Öst,2026-01-05",
    make_sales_csv(VALID_SALE_LINE, VALID_SALE_LINE + ","),
    make_sales_csv(VALID_SALE_LINE, " ", VALID_SALE_LINE),
    make_sales_csv(VALID_SALE_LINE, '""'),
    make_sales_csv(
        '"a""b",2026-01-05,"x,\r\n\ny","","2",NA,',
        'a"b"",2026-01-05, "q",NA,-2.9,N/A,null',
    ),
    make_sales_csv(
        "a\rb\x00c,2026-01-05,x\N{LINE SEPARATOR}y,\\,1,NaN,NULL", "bo,2024-02-29,x,y,1"
    ),
    make_sales_csv(VALID_SALE_LINE, '"a"b' + VALID_SALE_LINE[3:]),
    make_sales_csv(VALID_SALE_LINE, '"a" ' + VALID_SALE_LINE[3:]),
    make_sales_csv(
        VALID_SALE_LINE, VALID_SALE_LINE, '"open' + VALID_SALE_LINE, VALID_SALE_LINE
    ),
    make_sales_csv(VALID_SALE_LINE)[:-1] + "\r",
    make_sales_csv(
        "ann,0001-01-01,x,y, +1e1 ,.5,5.",
        "ann,9999-12-31,x,y,2147483647.9,1.0000005,-1.0000005E0",
    ),
    *(
        make_sales_csv(VALID_SALE_LINE, f"ann,{day},x,y,1,1,1")
        for day in ("2026-02-29", "2026-1-5", " 2026-01-05", "0000-01-01", "")
    ),
    *(
        make_sales_csv(f"ann,2026-01-05,x,y,{quantity},1,1")
        for quantity in ("", "NA", "2147483648", "1_0", "٣", '"1\n"')
    ),
    *(
        make_sales_csv(f"ann,2026-01-05,x,y,1,{price},1")
        for price in (" ", "nan", " NA", "999999999999.9999995", "1e")
    ),
]

_VALID_FEEDBACK_JSON = make_feedback_json()
JSON_EDGE_CASES = [
    *[
        "",
        " ",
        "[]",
        " [ ]\n",
        "{}",
        "null",
        "7",
        '"end"',
        "[[]]",
        "[null]",
        "1,2",
        "1],[2",
        '[],["end"]]',
        "[]]",
    ],
    *[
        _VALID_FEEDBACK_JSON,
        f"{_VALID_FEEDBACK_JSON}\n{_VALID_FEEDBACK_JSON}",
        f"{_VALID_FEEDBACK_JSON},{_VALID_FEEDBACK_JSON}",
        f"[{_VALID_FEEDBACK_JSON}] x",
        f"[{_VALID_FEEDBACK_JSON}][]",
        f"[{_VALID_FEEDBACK_JSON},]",
        f"[{_VALID_FEEDBACK_JSON}",
    ],
    *[
        f"{BOM}[{_VALID_FEEDBACK_JSON}]",
        f"[{_VALID_FEEDBACK_JSON}]".replace('"', "'"),
        f"[{_VALID_FEEDBACK_JSON}]\f",
        f"[/**/{_VALID_FEEDBACK_JSON}]",
        f"[{_VALID_FEEDBACK_JSON[:-9]}",
    ],
    f"[{_VALID_FEEDBACK_JSON},{json.dumps(_VALID_FEEDBACK_JSON)}]",
    f"[{_VALID_FEEDBACK_JSON},3,{_VALID_FEEDBACK_JSON}]",
    f"[[{_VALID_FEEDBACK_JSON}]]",
    f"[{_VALID_FEEDBACK_JSON}]".replace("comment", "Comment"),
    f"[{_VALID_FEEDBACK_JSON}]".replace("username", "sername"),
    f"[{_VALID_FEEDBACK_JSON}]".replace("username", "\\" + "u0075sername"),
    f"[{_VALID_FEEDBACK_JSON}]".replace("good", "a\tb"),
    *(
        f"[{make_feedback_json(comment=value)}]"
        for value in (None, 5, -(10**45), 1.0, True, [], {}, "", "null", "é🍗\0\n")
    ),
    *(
        f"[{make_feedback_json(feedback_date=day)}]"
        for day in (None, 20260301, "2026-02-30", "2026-03-01T00:00", "")
    ),
    *(
        f'[{_VALID_FEEDBACK_JSON[:-1]}, "comment": {value}}}]'
        for value in ('"last"', "null", "1e2", "-0", "NaN", "01", "1e999")
    ),
    f'[{{"comment": [], "x": 1e999, {_VALID_FEEDBACK_JSON[1:]}]',
    "["
    + ",".join(
        [make_feedback_json(tags=[{"a": 1}, {"b": '},{"c":'}], extra={"comment": None})]
        * 4
    )
    + "]",
]

FILE_NAME_TEMPLATES = [
    "_{}",
    ".{}",
    "{} (copy)",
    "[{}]*",
    "{}%20",
    "{}:1",
    "{}é",
    "old/{}",
    "day=1/{}",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    choice = rng.choice

    def with_ids(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample(
            [*range(-5, 3 * len(rows)), *range(2**33, 2**33 + len(rows))], len(rows)
        )
        return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]

    def make_sale() -> tuple:
        total_amount = choice([None, Decimal("9"), Decimal("3.02"), Decimal("4.5")])
        quantity = choice([1, 1, 2, 2, 3, 0, None, 2**31 - 1])
        return (
            choice(USERNAMES),
            choice(DATES),
            choice(COUNTRIES),
            choice(PRODUCTS),
            quantity,
            Decimal(choice(PRICES)),
            total_amount,
        )

    def make_feedback(non_null: bool = False) -> tuple:
        record = (
            choice([*USERNAMES, *"defghijk"]),
            choice(DATES),
            choice(CAMPAIGNS),
            choice(COMMENTS),
        )
        return make_feedback(non_null) if non_null and None in record else record

    def to_csv(header: str, rows: list[tuple]) -> str:
        quoted_lines = (
            ",".join(
                "" if v is None else '"' + str(v).replace('"', '""') + '"' for v in row
            )
            for row in rows
        )
        return "\r\n".join([header, *quoted_lines])

    def to_json(records: list[tuple]) -> str:
        return (
            "[\n"
            + ",\n".join(make_feedback_json(*record) for record in records)
            + "\n]"
        )

    def make_timestamp() -> datetime:
        # Midnight on 2018-11-04 falls in a daylight saving gap in the test session's time zone.
        start = choice([NOON, NOON, NOON, datetime(2018, 11, 4)])
        return start + timedelta(
            days=choice([0, 0, 1, 6, 7]),
            hours=choice([0, 12]),
            microseconds=choice([0, 0, 1]),
        )

    def make_file_rows(
        stem: str, suffix: str, regular_texts: list[str], edge_case_texts: list[str]
    ) -> list[tuple]:
        names = [template.format(stem) for template in FILE_NAME_TEMPLATES] + [
            f"{stem}{n}" for n in range(len(edge_case_texts + regular_texts))
        ]
        return [
            (name + suffix, make_timestamp(), text)
            for name, text in zip(names, regular_texts + edge_case_texts, strict=False)
        ]

    hot_sale_key = ("guest", DATES[0], "Brevonne", "Wings", 2, Decimal("4.5"))
    sales = [make_sale() for _ in range(800)] + [
        (*hot_sale_key, make_sale()[-1]) for _ in range(400)
    ]
    loadable_sales = [
        row
        for row in sales[::4] + [make_sale() for _ in range(300)]
        if None not in (row[1], row[4])
    ]
    sales_texts = [
        to_csv(SALES_HEADER, rng.sample(loadable_sales, 30)) for _ in range(12)
    ]
    campaign_product_texts = [
        to_csv(
            "campaign_id,product",
            [(choice(CAMPAIGNS), choice(PRODUCTS)) for _ in "123"],
        )
        for _ in range(9)
    ]
    feedback_texts = [to_json([make_feedback() for _ in range(25)]) for _ in range(12)]
    payloads = [
        to_json([make_feedback(non_null=True) for _ in range(choice([1, 9]))])
        for _ in range(120)
    ]
    pushes = with_ids(
        [(make_timestamp(), payload) for payload in [None, *JSON_EDGE_CASES, *payloads]]
    )
    log_rows = [
        (
            choice(
                [
                    "silver",
                    "gold",
                    "gold",
                    "a.csv",
                    "b.json",
                    f"{choice(range(30))}.csv",
                    None,
                ]
            ),
            choice(["sales", "feedback", "silver_sales", "gold_sales_by_month", None]),
            *(choice([0, 5, 2**33, None]) for _ in "123"),
            choice(["SUCCESS", "SUCCESS", "FAILED", "FAILED", "failed", None]),
            choice(["boom", "bang", None]),
            choice([None, Decimal(rng.randrange(40)) / 4]),
            choice([None, *(make_timestamp() for _ in range(9))]),
        )
        for _ in range(400)
    ]
    labels = [
        (
            choice(COMMENTS),
            choice(["en", "fr", None]),
            choice(["positive", "negative", "neutral", None]),
            choice(range(5)) == 0,
        )
        for _ in range(600)
    ]
    redelivery_times = [NOON + timedelta(days) for days in (30, 31)]
    redelivered = [
        ("sales0.csv", redelivery_times[0], sales_texts[0]),
        ("sales0.csv", redelivery_times[1], sales_texts[0]),
        ("sales1.csv", redelivery_times[0], ""),
        ("sales3.csv", redelivery_times[0], make_sales_csv(VALID_SALE_LINE)),
        (
            "_early_sales.csv",
            datetime(2001, 1, 1),
            make_sales_csv(VALID_SALE_LINE, 'a,"unclosed'),
        ),
        (
            "sales_campaign_product0.csv",
            redelivery_times[0],
            "campaign_id,product\nC5,Wings\nC4,Strips\nc1,Wings\nC3,Wings",
        ),
        (
            "batch0.json",
            redelivery_times[0],
            to_json([make_feedback() for _ in range(60)]),
        ),
        ("batch0.json", redelivery_times[1], feedback_texts[0]),
        ("old/batch.json", redelivery_times[1], "[]"),
    ]
    return write_dataset(
        output_dir,
        redelivered_files=redelivered,
        new_translation_replies=NEW_TRANSLATION_REPLIES,
        bronze_sales=with_ids(sales),
        bronze_feedback=with_ids([make_feedback() for _ in range(400)]),
        bronze_campaign_product=with_ids(
            [(choice(CAMPAIGNS), choice(PRODUCTS)) for _ in range(12)]
        ),
        ingestion_log=with_ids(log_rows),
        csv_files=make_file_rows("sales", ".csv", sales_texts, SALES_CSV_EDGE_CASES)
        + make_file_rows(
            "sales_campaign_product",
            ".csv",
            campaign_product_texts,
            ["campaign_id\nC1", 'product,campaign_id\n \n""\n,'],
        )
        + [("SALES.csv", NOON, "x"), ("sales.csv.tmp", NOON, "x")],
        feedback_files=make_file_rows("batch", ".json", feedback_texts, JSON_EDGE_CASES)
        + [("batch.JSON", NOON, "[]")],
        feedback_pushes=pushes + rng.sample(pushes, 20) + [pushes[-1]] * 60,
        translation_replies=TRANSLATION_REPLIES,
        labelled_comments=with_ids(labels),
        sentiment_lexicon=LEXICON,
        language_profiles=LANGUAGE_PROFILES,
    )
