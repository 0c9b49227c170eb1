"""Generate a small synthetic version of every input table, made up mostly of edge cases.

Values are sampled from short lists, so ties, duplicates and nulls are common. The data is
also skewed: one account and one duplicated payment each make up a large share of the rows.
"""

import hashlib
import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallygate.sources.datasets import TABLES
from tests.building import make_arrow_table, hours_after_epoch

PAYMENT_TYPES = (
    ["TRANSFER"] * 6 + ["CASH_OUT"] * 5 + ["CASH_IN", "PAYMENT", "DEBIT", "transfer"]
)
EDGE_CASE_PAYMENT_TYPES = [
    None,
    "",
    " TRANSFER ",
    'FEE, "x"',
    "DÉBIT 💶",
    "two\nlines",
    "x" * 90,
]
ACCOUNTS = (
    ["HUB"] * 14
    + [f"C{number}" for number in range(24)]
    + [None, "", "c1", "Ω", "😀", "ｚ"]
)
STEPS = [
    None,
    -49,
    -25,
    -24,
    -1,
    *range(0, 80, 2),
    23,
    47,
    165,
    167,
    168,
    171,
    1007,
    1008,
    1176,
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    -12.5,
    0.01,
    0.1,
    5.0,
    5.0,
    5.0,
    5.0,
    100.0,
    100.01,
    12345678.91,
]
FRAUD_LABELS = [0, 0, 0, 0, 0, 1, 2, None]

REPORT_NAMES = [
    "by_type",
    "By-Type",
    "by type",
    "totals",
    "day/sum",
    "Übrige",
    "it's",
    "lone",
    "",
    None,
]
VALID_SQL = [
    "SELECT type, COUNT(*) AS n FROM customer_enriched GROUP BY type",
    "SELECT  type,\tCOUNT(*) AS n\nFROM customer_enriched GROUP BY type ",
    "select accountType, count(amount) as N from customer_enriched group by 1;",
    "SELECT DISTINCT type FROM customer_enriched -- one column",
    "SELECT COUNT(*) AS n, SUM(amount) AS total FROM customer_enriched",
    "SELECT date, amount FROM customer_enriched WHERE type = 'none; at all'",
    "WITH big AS (SELECT * FROM customer_enriched WHERE amount > 1) SELECT row_id, date FROM big",
]
INVALID_SQL = [
    "DROP TABLE customer_enriched",
    "SELECT 1; DELETE FROM customer_enriched",
    "SELECT nothing FROM customer_enriched",
    "SELECT CAST(type AS INT) AS n FROM customer_enriched",
    "Sorry, I cannot.",
    " ",
]
RECIPIENTS = [
    None,
    [],
    [" "],
    [None, ""],
    ["a@example.com", " ", "a@example.com"],
    ["\t"],
]
DEFINITION_FIELD_VALUES = {
    "description": [None, "", "| it's \\ ${x} |", "Über"],
    "natural_language": [None, "", "Count them"],
    "dimensions": [None, [], ["type"], ["date", None, "step % 24"]],
    "measures": [
        None,
        [None],
        ["COUNT(*) AS n"],
        ["COUNT(*) AS n", None, "SUM(amount) AS total"],
    ],
    "filters": [None, "", "amount > 0"],
    "export_format": [None, "", "CSV", "All", "pdf", "docx"],
    "dashboard": [None, "", "Board"],
    "widget_title": [None, "", 'A "title"'],
    "certify": [None, True, False],
    "notify": RECIPIENTS,
}

CSV_HEADERS = [
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,isFraud,isFlaggedFraud",
    'TYPE,"Step",isfraud,newbalanceDest,oldbalanceDest,amount',
]
VALID_FIELD_VALUES = {
    int: ["", '""', "0", "1", "+1", "-25", "007", '"24"'],
    float: ["", "5", "5.0", "5.", ".5", "-0.0", "1.2E7", "-1e-2", '"100.01"'],
    str: ["", "TRANSFER", '"HUB"', " pad ", '"a,""b"""', 'in"side', "Ü", "x" * 3000],
}
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "1d",
    " 1",
    "1 ",
    "0x1",
    '"1,000"',
    ".",
    "1e",
    "٣",
    "ten",
]

FILE_CONTENTS = [b"", b"h", b"h\n", "h\né\n2\n".encode(), b"\xff\n\xe2\n\n"]
FILE_CONTENTS += [
    b'h\n2,\n2,,1\n"a,b",c,1\n\na,b,1',
    b'\n"2","",3\n"a,b",c,1\na,b,2\na,b,1\n',
]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    random = Random(seed)
    tables = {
        "payments": _generate_payments(random),
        "payment_lines": _generate_payment_lines(random),
        "report_definitions": _generate_report_definitions(random),
        "definition_files": _generate_definition_files(random),
        "model_replies": _generate_model_replies(random),
        "sql_candidates": _generate_sql_candidates(random),
        "report_candidates": _generate_report_candidates(random),
        "review_decisions": _generate_review_decisions(random),
        "stored_files": _generate_stored_files(random),
        "stored_manifests": _generate_stored_manifests(random),
    }
    for name, rows in tables.items():
        random.shuffle(rows)
        pq.write_table(make_arrow_table(TABLES[name], rows), folder / f"{name}.parquet")


def _sample_fields(random: Random, **choices: list) -> dict:
    return {name: random.choice(values) for name, values in choices.items()}


def _to_timestamps(*hours: float | None) -> list:
    return [None if hour is None else hours_after_epoch(hour) for hour in hours]


def _generate_payments(random: Random) -> list[dict]:
    rows = [
        _sample_fields(
            random,
            step=STEPS,
            type=PAYMENT_TYPES * 2 + EDGE_CASE_PAYMENT_TYPES,
            amount=AMOUNTS,
            isfraud=FRAUD_LABELS,
            oldbalanceorg=AMOUNTS,
            newbalanceorig=AMOUNTS,
            oldbalancedest=AMOUNTS,
            newbalancedest=[None],
            nameorig=ACCOUNTS,
            namedest=ACCOUNTS,
        )
        for _ in range(500)
    ]
    rows += [{}, {}, {"amount": 0.0}, {"amount": -0.0}, *random.sample(rows, 40)]
    rows += [{"step": 24, "type": "CASH_OUT", "amount": 5.0, "nameorig": "HUB"}] * 250
    delay_hours = [1, 1, 1, 1.0003, 24.999, 25, 30, 200, 1100]
    return [
        row
        | {
            "row_id": row_id,
            "isflaggedfraud": random.choice(FRAUD_LABELS),
            "landed_at": hours_after_epoch(
                (row.get("step") or 0) + random.choice(delay_hours)
            ),
        }
        for row_id, row in zip(
            random.sample(range(-9000, 9000), len(rows)), rows, strict=True
        )
    ]


def _generate_payment_lines(random: Random) -> list[dict]:
    def generate_field(name: str) -> str:
        field_type = float if "amount" in name or "balance" in name else int
        field_type = str if "type" in name or "name" in name else field_type
        if field_type is int and random.random() < 0.02:
            return random.choice(["2147483648", "9" * 19, "1.0"])
        return random.choice(
            INVALID_NUMBERS
            if random.random() < 0.03
            else VALID_FIELD_VALUES[field_type]
        )

    def generate_line(header: str) -> str:
        complete_line = ",".join(map(generate_field, header.lower().split(",")))
        edge_case_lines = [
            "",
            " ",
            header,
            complete_line + ",",
            "1,2",
            "," * header.count(","),
        ]
        return (
            random.choice(edge_case_lines) if random.random() < 0.2 else complete_line
        )

    files = {"only header.csv": [CSV_HEADERS[0]]}
    for name, line_count in {
        "a.csv": 90,
        "_b+c%.csv": 30,
        "../é:.csv": 30,
        "short.csv": 3,
    }.items():
        header = CSV_HEADERS[len(files) % 2]
        files[name] = [header, *(generate_line(header) for _ in range(line_count))]
    files["again.csv"] = files["a.csv"]
    return [
        {"file_name": name, "line_no": line_no, "line": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_report_definitions(random: Random) -> list[dict]:
    defined_names = [name for name in REPORT_NAMES * 2 if name != "lone"]
    entries = [
        _sample_fields(random, report_name=[name], **DEFINITION_FIELD_VALUES)
        for name in defined_names
    ]
    entries += [
        {
            "report_name": "by_type",
            "dimensions": ["type"],
            "measures": ["COUNT(*) AS n"],
        },
        {
            "report_name": "totals",
            "measures": ["COUNT(*) AS n", "SUM(amount) AS total"],
        },
        {"report_name": "unknown", "measures": ["SUM(nothing) AS total"]},
        {"report_name": "fails_late", "measures": ["SUM(CAST(type AS INT)) AS total"]},
    ]
    return [entry | {"pos": pos} for pos, entry in enumerate(entries)]


def _generate_definition_files(random: Random) -> list[dict]:
    entry_pool = [
        _sample_fields(
            random,
            report_name=REPORT_NAMES[:3] + REPORT_NAMES[-2:],
            **DEFINITION_FIELD_VALUES,
        )
        for _ in range(8)
    ]
    entry_pool += [
        {},
        {"report_name": "sums", "chart": {"report_name": "x"}},
        {"report_name": "sums"},
    ]

    def generate_content() -> str:
        entries = random.choices(entry_pool, k=random.randrange(6))
        text = json.dumps(
            entries,
            **_sample_fields(random, indent=[None, 2], ensure_ascii=[True, False]),
        )
        invalid_contents = [
            "",
            " \n",
            text[:-1],
            text + " x",
            text + "]",
            "{}",
            "[1]",
            "[{}, null]",
            "null",
        ]
        return (
            random.choice(invalid_contents) if random.random() < 0.3 else f" {text}\n"
        )

    teams = ["busy"] * 4 + ["Busy", "", "quiet"]
    return [
        _sample_fields(random, team=teams, uploaded_at=_to_timestamps(-3, 1, 2, 3))
        | {"file_id": file_id, "content": generate_content()}
        for file_id in range(-10, 60)
    ]


def _generate_model_replies(random: Random) -> list[dict]:
    tokens = [
        "```",
        "```sql\n",
        "SELECT 1",
        "with",
        "selected",
        "_select",
        "éselect",
        *"; \n",
    ]
    errors = [None] * 6 + ["", "x"]
    return [
        _sample_fields(
            random,
            report_name=REPORT_NAMES,
            requested_at=_to_timestamps(1, 2),
            error_text=errors,
        )
        | {
            "reply_id": reply_id,
            "reply": "".join(random.choices(tokens, k=reply_id % 8)),
        }
        for reply_id in range(200)
    ] + [{"reply_id": 200, "requested_at": hours_after_epoch(0)}]


def _generate_sql_candidates(random: Random) -> list[dict]:
    return [
        _sample_fields(
            random,
            id=[f"id{number}"],
            report_name=REPORT_NAMES + ["by_type"] * 4,
            generated_sql=VALID_SQL * 2 + INVALID_SQL + ["", None],
            status=["APPROVED"] * 4
            + ["PENDING"] * 3
            + ["REJECTED", "approved", "PENDING "],
            created_by=[None, "", "author@example.com"],
            created_at=_to_timestamps(-0.5, 1, 23.9, 24, 50),
            reviewed_at=_to_timestamps(None, 0, 1, 24, 24.0001, 60),
            notes=[None, "", "note"],
        )
        for number in range(240)
    ]


def _generate_path_stem(random: Random) -> str:
    return (
        f"{random.choice(['r', 'old_DRAFT.d', 'with space'])}/n{random.randrange(12)}"
    )


def _generate_report_candidates(random: Random) -> list[dict]:
    def generate_link() -> str:
        prefix = random.choice(
            ["/files/", "store:/", "", "//", " /files/", "http://h:1/files/"]
        )
        suffix = random.choice(["_DRAFT.csv"] * 3 + ["_DRAFT.pdf ", ".csv"])
        return random.choice(
            [prefix + _generate_path_stem(random) + suffix] * 12
            + [" ", "r", "r/../r/n1.csv"]
        )

    def generate_report_url() -> str | None:
        links = [generate_link(), generate_link(), generate_link()]
        edge_cases = [None, "", "[]", "[1]", str(links)[:-1], f"{links} x"]
        return random.choice(
            [
                generate_link(),
                generate_link(),
                str(links),
                json.dumps(links),
                random.choice(edge_cases),
            ]
        )

    return [
        _sample_fields(
            random,
            id=[f"id{number}"],
            report_name=REPORT_NAMES,
            status=["ready_for_business", "APPROVED", "published"] * 2
            + ["REJECTED", "pending"],
            view_name=["vw_a", "vw_b", "vw_c", "VW_A", "vw_ü", "vw_a\n", "", None],
            report_sql=VALID_SQL + INVALID_SQL + [None],
            draft_manifest_path=[
                f"store:/{_generate_path_stem(random)}_DRAFT.manifest.json"
            ]
            * 4
            + [None, "x"],
            report_url=[generate_report_url()],
            notify=RECIPIENTS,
            created_at=_to_timestamps(1, 24, 50),
            reviewed_at=_to_timestamps(None, 0, 30, 60),
            reviewed_by=[None, "earlier"],
            published_at=_to_timestamps(None, None, 30, 40),
        )
        for number in range(120, 280)
    ]


def _generate_review_decisions(random: Random) -> list[dict]:
    return [
        _sample_fields(
            random,
            id=[f"id{number}" for number in range(80, 300)],
            stage=["sql", "report", "report", "SQL"],
            status=["APPROVED", "REJECTED"] * 2 + ["approved", None],
            reviewed_by=[None, "", "Zoe", "ann", "bob"],
            decided_at=_to_timestamps(70, 71),
        )
        for _ in range(900)
    ]


def _generate_stored_files(random: Random) -> list[dict]:
    suffixes = [
        "_DRAFT.csv",
        "_DRAFT.csv",
        "_DRAFT.xlsx",
        "_DRAFT.pdf",
        ".csv",
        ".TXT",
        "",
    ]
    paths = sorted(
        {_generate_path_stem(random) + random.choice(suffixes) for _ in range(110)}
    )
    return [
        _sample_fields(
            random, path=[path], content=FILE_CONTENTS, modified_at=_to_timestamps(5)
        )
        for path in paths
    ]


def _generate_stored_manifests(random: Random) -> list[dict]:
    digests = [hashlib.sha256(content).hexdigest() for content in FILE_CONTENTS[:3]]

    def generate_artifact() -> dict:
        link = (
            random.choice(["", "store:/", " /files/"])
            + _generate_path_stem(random)
            + "_DRAFT.csv"
        )
        checksums = [None, *digests, *map(str.upper, digests)]
        links = [link] * 6 + [None]
        return _sample_fields(
            random, type=["csv", "csv", "CSV", None], path=links, sha256=checksums
        )

    def generate_content() -> str:
        entries = [generate_artifact() for _ in range(random.randrange(4))]
        artifact_lists = [entries, entries * 2, None]
        fields = _sample_fields(
            random, row_count=[None, 0, 0, 2**40], artifacts=artifact_lists
        )
        text = json.dumps(
            fields | {"unknown": {"sql": '"}'}}, indent=random.choice([None, 1])
        )
        invalid_contents = [
            "",
            "null",
            text[:-1],
            f"[{text}]",
            text * 2,
            f"{text},{{}}] x",
            "{'id': 'a'}",
        ]
        return random.choice(invalid_contents) if random.random() < 0.25 else text

    return [
        {"manifest_id": number, "content": generate_content()} for number in range(250)
    ]
