"""Builders for small test input tables. All numbers, names, accounts and tokens are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = "20180528"
DAY_START = 1_527_465_600


def _string_fields(names: str) -> list:
    return [(name, pa.string()) for name in names.split()]


_CARRIER = pa.struct([*_string_fields("mcc mnc"), ("roaming", pa.bool_())])
_SLOTS = pa.list_(
    pa.struct([("slot", pa.int32()), ("state", pa.string()), ("carrier", _CARRIER)])
)
_ARRIVAL_FIELDS = [("time", pa.int64()), ("day", pa.string())]
_UPDATE_TIME_FIELDS = [("updatetime", pa.timestamp("us", "UTC"))]
_PERSON_COLUMNS = "phonenum name gender age birth company address bankcard salary"
_ACCOUNT_COLUMNS = "phonenum qq wx weibo email jd alipay taobao"

SCHEMAS = {
    name: pa.schema(fields)
    for name, fields in {
        "daily_hardware": [
            *_string_fields("phonenum imei imsi model dualsim screeninch"),
            ("slots", _SLOTS),
            *_string_fields("collector"),
            *_ARRIVAL_FIELDS,
        ],
        "daily_passwd": _string_fields(
            "phonenum site account digest failedtries locked"
        )
        + _ARRIVAL_FIELDS,
        "daily_profile": _string_fields(
            f"{_PERSON_COLUMNS} asset platenum vin idcard telephone"
        )
        + _ARRIVAL_FIELDS,
        "daily_vid": _string_fields(
            f"{_ACCOUNT_COLUMNS} website webaccount appname appaccount"
        )
        + _ARRIVAL_FIELDS,
        "raw_profile": _string_fields(
            f"{_PERSON_COLUMNS} capital carnum vin id telephone imei imsi"
        )
        + _UPDATE_TIME_FIELDS,
        "raw_usernames": _string_fields(
            f"{_ACCOUNT_COLUMNS} webstite webaccount appname appcount"
        )
        + _UPDATE_TIME_FIELDS,
        "raw_usernames2": _string_fields(
            f"{_ACCOUNT_COLUMNS} website webaccount appname appacount"
        )
        + _UPDATE_TIME_FIELDS,
        "index_store": [
            *_string_fields("phonenum attriname attrivalue id"),
            ("date", pa.int64()),
        ],
        "cell_store": [
            *_string_fields("row_key family qualifier value"),
            ("ts", pa.int64()),
        ],
        "schema_versions": [
            ("subject", pa.string()),
            ("version", pa.int32()),
            ("schema_text", pa.string()),
        ],
        "store_requests": [
            ("term_id", pa.int64()),
            ("request_id", pa.int64()),
            *_string_fields("kind attriname term"),
            ("as_of", pa.int64()),
        ],
        "owner_labels": [
            ("pair_id", pa.int64()),
            *_string_fields("key_a key_b"),
            ("fold", pa.int32()),
            ("same_owner", pa.int32()),
        ],
    }.items()
}


def key(number: int) -> str:
    digits = f"861{number:010d}"
    return f"{digits[-4:]}_{digits}"


def bare(number: int) -> str:
    return key(number)[5:]


def schema(subject: str, version: int, string_fields: str = "", **field_types) -> dict:
    """Build a schema registry row with phonenum, then nullable string fields, then explicitly typed fields."""
    fields = (
        {"phonenum": "string"}
        | dict.fromkeys(string_fields.split(), ["null", "string"])
        | field_types
    )
    record = {
        "type": "record",
        "name": subject,
        "fields": [{"name": n, "type": t} for n, t in fields.items()],
    }
    return {"subject": subject, "version": version, "schema_text": json.dumps(record)}


_LONG = ["null", "long"]
REGISTRY = [
    schema("reverse_index", 2, "attriname attrivalue id", date=_LONG),
    schema("reverse_index", 1, "attriname attrivalue"),
    schema(
        "s_hardware",
        1,
        "imei macAddress",
        model="null",
        screenInch=["null", "int", "string"],
    ),
    schema(
        "s_hardware",
        2,
        "imei imsi model",
        dualSim=["boolean", "null"],
        screenInch=["null", "float"],
        time=_LONG,
    ),
    schema(
        "s_passwd",
        1,
        "site account",
        digest="bytes",
        failedTries=["null", "int"],
        locked="boolean",
        time=_LONG,
    ),
    schema("s_profile", 1, "name", age="double", time="int"),
    schema(
        "s_profile",
        3,
        "name gender birth idcard",
        age=["null", "int"],
        salary="double",
        asset=_LONG,
        time=_LONG,
    ),
    schema("s_vid", 1, "qq wx weibo email taobao appname", time=_LONG),
]


def make_document(phonenum: str, label: str, value: str, date: int = 1) -> dict:
    return {
        "phonenum": phonenum,
        "attriname": label,
        "attrivalue": value,
        "id": f"{phonenum}/{label}",
        "date": date,
    }


def make_cell(
    row_key: str, family: str, qualifier: str, value: str, ts: int = 1
) -> dict:
    return {
        "row_key": row_key,
        "family": family,
        "qualifier": qualifier,
        "value": value,
        "ts": ts,
    }


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write(folder: Path, **rows: list[dict]) -> str:
    for table in SCHEMAS:
        write_file(
            folder / f"{table}.parquet",
            table,
            rows.get(table, REGISTRY if table == "schema_versions" else []),
        )
    return str(folder)


_LABELS = "imei imsi idNum bankCard plateNum Name weixinNick qq taobaoNick weiboNick email".split()

# Deliberately malformed values and numeric boundary cases.
_VALUES = [
    "",
    " ",
    "null",
    " null\t",
    "NULL",
    "a",
    "A",
    " a",
    "a\x00",
    "\x01b\n",
    "\u00a0a",
    "a\u3000",
    "ab",
    "ba",
    "abc",
    "é",
    "É",
    "\uffee",
    "😀",
    "😀x",
    "张三",
    'q"\\',
    "a%",
    "a_",
    "x" * 1500,
    "guest",
    "true",
    "TRUE",
    "yes",
    "1984-02-03",
    "490154203237518",
    "490154203237519",
    "4111111111111111",
    "11010519491231002X",
    "11010519491231002x",
]
_NUMBERS = [
    "",
    "null",
    "7",
    "+12",
    "-0",
    "0012",
    " 5\n",
    "5.50",
    ".5",
    "5.",
    "9550e0",
    "1e7",
    "0.00099",
    "2e23",
    "123456789",
    "2147483648",
    "9223372036854775808",
    "1e39",
    "1e999",
    "12,000",
    "inf",
    "NaN",
    "0x1F",
    "5f",
    "١٢",
    "1 2",
]
_NUMBER_COLUMNS = {"age", "salary", "asset", "capital", "screeninch", "failedtries"}
_EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "___",
    "null",
    "12a",
    "1 2",
    "7",
    "_7_",
    "١٢٣",
    "𝟏𝟐",
    "+8610000000001",
    "861-123-45678",
    "-" * 18,
    "123456789012345678",
    "8620000000001",
    "861٠٠٠٠٠٠٠٠٠١",
    "\u00a08610000000001",
    "9999_8610000000001",
]
_DAYS = [DAY] * 6 + [
    "20180527",
    "20180527",
    "20180530",
    "20180601",
    "20180230",
    "2018-05-28",
    "",
]
_TIMES = [
    None,
    0,
    -1,
    -3601,
    DAY_START,
    DAY_START - 1,
    DAY_START + 5,
    DAY_START + 86_399,
    DAY_START + 86_400,
    DAY_START - 86_400,
    DAY_START - 86_401,
    DAY_START - 604_800,
    DAY_START - 604_801,
    DAY_START * 1000,
]
_STORE_TIMES = [
    0,
    -5,
    1_511_913_599,
    1_511_913_600,
    1_519_689_599,
    1_519_689_600,
    DAY_START,
    1_527_724_800,
]
_MICROSECONDS = [
    None,
    0,
    -1,
    -500_000,
    -999_001,
    -1_000_000,
    -1_500_000,
    *(10**15 + n for n in (0, 1, 999_999, 10**6)),
]
_CELLS = [
    *[
        ("s_profile", name)
        for name in "phonenum name gender birth company address bankcard idcard telephone".split()
    ],
    *[("s_vid", name) for name in ("qq", "wx", "email", "name")],
    *[("s_hardware", name) for name in ("imei", "model", "dualSim")],
    ("s_passwd", "digest"),
    ("other", "imei"),
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with ties, duplicates, nulls and edge cases, skewed so one hot key has a third of the rows."""
    rng = random.Random(seed)

    def random_key_number() -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(2, 25)

    def random_raw_key(key_formats) -> str | None:
        return (
            rng.choice(_EDGE_CASE_KEYS)
            if rng.random() < 0.15
            else rng.choice(key_formats)(random_key_number())
        )

    def random_stored_key() -> str:
        n = random_key_number()
        return rng.choice(
            [key(n)] * 12 + [bare(n), f"9999_{bare(n)}", f" {key(n)}", "7", ""]
        )

    def random_feed_row(table: str) -> dict:
        row = {}
        for name in SCHEMAS[table].names:
            if rng.random() < 0.45:
                row[name] = rng.choice(_NUMBERS if name in _NUMBER_COLUMNS else _VALUES)
        if table.startswith("raw"):
            offset = rng.choice(_MICROSECONDS)
            update_time = (
                None
                if offset is None
                else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=offset)
            )
            key_formats = [
                bare,
                bare,
                key,
                lambda n: key(n).replace("_", "-"),
                lambda n: f"\t{bare(n)} ",
            ]
            return row | {
                "phonenum": random_raw_key(key_formats),
                "updatetime": update_time,
            }
        slot = {
            "slot": 1,
            "state": "ready",
            "carrier": {"mcc": "001", "mnc": None, "roaming": True},
        }
        return row | {
            "phonenum": random_raw_key([key, key, key, bare, lambda n: f" {key(n)}\n"]),
            "time": (
                rng.choice(_TIMES)
                if rng.random() < 0.7
                else DAY_START + rng.randrange(-300_000, 300_000)
            ),
            "day": rng.choice(_DAYS),
            "slots": rng.choice(
                [None, [], [None], [slot, {}], [{"carrier": {}}, slot]]
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 4)

    rows = {
        name: add_duplicates([random_feed_row(name) for _ in range(300)])
        for name in SCHEMAS
        if name[:3] in ("dai", "raw")
    }
    rows["raw_usernames2"] += rows["raw_usernames"][:60]

    documents = [
        make_document(
            random_stored_key(),
            rng.choice([*_LABELS, "IMEI", ""]),
            rng.choice(_VALUES),
            rng.choice(_STORE_TIMES),
        )
        for _ in range(500)
    ]
    chain_docs = [
        make_document(key(100 + n + step), "imei", f"handset{n}")
        for n in range(40)
        for step in (0, 1)
    ]
    hot_value_docs = [
        make_document(key(200 + n), "qq", "guest", rng.choice(_STORE_TIMES))
        for n in range(600)
    ]
    boundary_docs = [make_document(key(900 + n), "imei", "a") for n in range(5)]
    boundary_docs += [
        make_document(key(900 + n), label, "ten")
        for n in range(10)
        for label in ("imsi", "email", "Name")
    ]
    rows["index_store"] = add_duplicates(
        documents + chain_docs + hot_value_docs + boundary_docs
    )
    rows["daily_hardware"].append(
        {"phonenum": key(950), "imsi": "ten", "time": 1, "day": DAY}
    )

    versions = {
        (
            random_stored_key(),
            *rng.choice(_CELLS),
            rng.choice(_STORE_TIMES),
        ): rng.choice(_VALUES)
        for _ in range(900)
    }
    rows["cell_store"] = [
        make_cell(*cell_key[:3], value, cell_key[3])
        for cell_key, value in versions.items()
    ]

    def random_request(term_id: int) -> dict:
        kind = rng.choice(["exact"] * 6 + ["prefix", "prefix", "fuzzy", "key", "key"])
        document = rng.choice(documents + hot_value_docs[:200])
        incomplete_terms = [(None, "a"), ("qq", None), ("qq", " ")]
        label, term = rng.choice(
            [(document["attriname"], document["attrivalue"])] * 5 + incomplete_terms
        )
        if kind == "prefix" and term:
            term = term[: rng.randint(1, len(term))]
        if kind == "key":
            term = random_raw_key([key, bare, lambda n: f" {bare(n)}"])
        as_of = rng.choice([None, None, *_STORE_TIMES])
        return {
            "term_id": term_id,
            "request_id": term_id // 3,
            "kind": kind,
            "attriname": label,
            "term": term,
            "as_of": as_of,
        }

    erase_keys = [
        key(3),
        bare(3),
        f" {bare(100)} ",
        key(130),
        key(777_777),
        "7",
        "x_",
        "",
        None,
    ]
    rows["store_requests"] = [random_request(i) for i in range(500)] + [
        {"term_id": 1000 + i, "request_id": 1000, "kind": "erase", "term": term}
        for i, term in enumerate(erase_keys)
    ]
    rows["owner_labels"] = [
        {
            "pair_id": i,
            "key_a": key(random_key_number()),
            "key_b": key(rng.randrange(30)),
            "fold": i % 5,
            "same_owner": rng.choice([0, 1, None, 2]),
        }
        for i in range(120)
    ]
    return rows
