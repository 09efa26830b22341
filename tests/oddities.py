"""Small synthetic tables with many nulls, duplicates, ties, malformed values and hot keys."""

import random
from datetime import date
from decimal import Decimal

from sellerbooks.schema import AD_MONEY_METRICS, PRODUCT_AD_METRICS, SETTLEMENT_MEASURES
from tests.builders import (
    column_map,
    make_mojibake,
    make_timestamp,
    products,
    make_workbook,
)

PERIODS = ["2024-07", "2024-08", "2024-10", "2024-11"]
ACCOUNTS = [
    ("US", "AC1"),
    ("US", "AC1"),
    ("US", "007"),
    ("DE", "AC1"),
    ("JP", "口座"),
    ("CA", ""),
]

PRODUCTS = products(
    ("HM101", "B1", "M1"),
    ("HM101", "B2", "M9"),
    ("HM102", "B2", "M1-New"),
    ("HM103", "B3", "M2\t"),
    ("HM104", "B4", None),
    ("HM104", "B5", "M4"),
    ("hm105 ", None, "M-\tNew5"),
    ("AX205", "HM102", "M6"),
    ("SK205", "HM104", "M7"),
    ("X\\_77", "B8", "M8"),
    ("HM106", "B6", ""),
    ("", "", "M0"),
    (None, "B9", "M10"),
    (None, None, None),
    (None, None, "M1"),
    ("ÄPFEL-日本", "B1", "模型"),
)

_CLASSES = {
    "Order": "Order",
    "Tax": "其他-税费",
    "Refund": "退款",
    "Adjust": "调整",
    "Fee": "service-fee",
    "Pay": "transfer",
}
_JAPANESE_TYPES = {
    "Order": "注文",
    "Tax": "税額訂正",
    "Refund": "返金",
    "Adjust": "調整",
    "Fee": "サービス料",
    "Pay": "振込",
}
RULES = [
    dict(zip(("country", "type", "description", "transaction_type"), rule))
    for rule in [
        *[
            (country, raw_type, "1", transaction_type)
            for country in ("US", "DE")
            for raw_type, transaction_type in _CLASSES.items()
        ],
        *[
            ("JP", _JAPANESE_TYPES[raw_type], "1", transaction_type)
            for raw_type, transaction_type in _CLASSES.items()
        ],
        ("US", "Fee", "Advertising", "ad-fee"),
        ("JP", "サービス料", "広告費", "ad-fee"),
        ("US", "Fee", None, "never"),
        ("US", None, "1", "coupon-fee"),
        ("US", "Deal", "Advertising", "service_fee"),
        ("DE", "Deal", "1", "Account"),
        ("DE", None, "1", "FBA运费"),
        ("JP", None, "1", "FBA运费"),
        ("DE", "Order", "1", "Order"),
        ("DE", "Pay", "1", None),
        ("DE", "Adjust", "1", "退款"),
        (None, "Order", "1", "Order"),
        (None, None, None, None),
        (None, None, None, "其他"),
    ]
]

AMOUNTS = [
    "0",
    "0",
    "0",
    "5",
    "-5",
    "12.5",
    "-3,25",
    "1,234",
    "1.234,56",
    "-1,234.56",
    "\u22121\u202f234,56",
    " 7 ",
]
MALFORMED_AMOUNTS = [
    None,
    "",
    " ",
    "--",
    "1e3",
    "NaN",
    "1.2.3",
    "1,234,567",
    "0.00005",
    "999999999999999",
    "٣",
]
TIMES = [
    "Jul 31, 2024 5:00:00 PM PDT",
    "Aug 1, 2024 12:00:00 AM PST",
    "3 Aug 2024 13:02:03 UTC",
    "6 août 2024 13:02:03 UTC",
    "3 oct. 2024 13:02:03 UTC",
    "07.08.2024 23:59:59 UTC",
    "2024/08/01 08:59:59 JST",
    "31.09.2024 13:02:03 UTC",
    "3 Oct 2024 13:02:03 CET",
    "########",
    "",
    None,
]
CAMPAIGNS = [
    *["HM101 102 103"] * 8,
    "AMS_Ads_HM101-ASIN",
    "HM103+AX205,auto",
    "SK205+SK205+",
    "M1;exact",
    "M9",
    "HM104",
    "HM106",
    "A205",
    "SW205",
    "SX205",
    "hm1_5",
    "\\_7",
    "h%2",
    "äpf",
    "trailing-",
    "USB-100",
    "HM auto",
    "nothing，手動",
    "+".join(["HM102"] * 150),
    "",
    None,
]


def _make_delivery(rng: random.Random, family: str) -> dict:
    (country, account), period = rng.choice(ACCOUNTS), rng.choice(PERIODS)
    return {
        "period": period,
        # The file name omits the account here, so a redelivery can move rows to another account.
        "file_name": f"{family}{country}-{rng.randrange(2)}.csv",
        "loaded_at": make_timestamp(rng.choice([1, 50, 99, 99, 99])),
        "country": country,
        "account": account,
    }


def _make_settlement_row(rng: random.Random) -> dict:
    row = _make_delivery(rng, "P")
    raw_type = rng.choice(
        [*_CLASSES, *["Order"] * 8, "Refund", "Fee", "Deal", "order ", None]
    )
    description = rng.choice(
        [
            "Advertising",
            "Advertising\u00a0 \n",
            "advertising",
            "1",
            "",
            "item " * 500,
            None,
        ]
    )
    if row["country"] == "JP":
        # Deliberately mis-encode the Japanese text (mojibake); some values are unrecoverable.
        raw_type = raw_type and make_mojibake(_JAPANESE_TYPES.get(raw_type, raw_type))
        description = rng.choice(
            [
                make_mojibake("広告費\u3000"),
                make_mojibake("広告費") + "\ufffd",
                "広告費",
                None,
            ]
        )
    skus = ["HM101"] * 6 + [
        "HM102",
        "HM103",
        "HM104",
        "HM106",
        "B4",
        "B9",
        "hm101",
        "HM1012",
        "äpfel-日本 ",
        "",
    ]
    return row | {
        **{
            name: rng.choice(MALFORMED_AMOUNTS if rng.random() < 0.04 else AMOUNTS)
            for name in SETTLEMENT_MEASURES
        },
        "quantity": rng.choice(["1", "1", "3", "0", None]),
        "fba_fees": rng.choice(["-2", "-2.5", "-2.5001", "-7", "0"]),
        "date_time": rng.choice(TIMES),
        "settlement_id": rng.choice(["1", "01", "", None]),
        "type": raw_type,
        "order_id": rng.choice(
            ["hot", "hot", "", None, *[f"W{rng.randrange(40)}"] * 4]
        ),
        "sku": (
            None
            if rng.random() < (0.1 if raw_type == "Order" else 0.4)
            else rng.choice(skus)
        ),
        "description": description,
        "order_state": rng.choice(["tx", " TX ", "\tTX", "é", "", None]),
    }


def _make_metric(rng: random.Random, name: str) -> Decimal | int | None:
    value = rng.choice([0, None, -3, *rng.sample(range(1, 90), 7)])
    return value and (Decimal(value) / 8 if name in AD_MONEY_METRICS else abs(value))


def _make_ad_row(rng: random.Random) -> dict:
    family = rng.choice("AADVH")
    metrics = {name: _make_metric(rng, name) for name in PRODUCT_AD_METRICS}
    return _make_delivery(rng, family) | {
        **metrics,
        "family": family,
        "report_date": rng.choice(
            [None, *(date(2024, 8, day) for day in range(1, 25))]
        ),
        "campaign_name": rng.choice(CAMPAIGNS),
        "advertised_sku": rng.choice(
            ["HM101", "HM101", "HM102", "HM104", "hm105 ", "B1", "", None]
        ),
        "asin": rng.choice(["B1", "B1", "B1", "b1", "", None]),
    }


def _make_changes(rng: random.Random) -> list[dict]:
    changes = [
        {
            **rng.choice(PRODUCTS),
            "change_id": change_id,
            "product_id": rng.randrange(1, 22),
            "op": rng.choice(["insert", "update", "delete", "DELETE"]),
            "changed_at": make_timestamp(rng.randrange(3)),
        }
        for change_id in range(-5, 25)
    ]
    return changes + changes[::4]


COLUMN_MAP = column_map(
    ("Klicks", "impressions"),
    ("Klicks", "clicks"),
    ("Klicks", None),
    (None, "other"),
    ("Erlös", "sales"),
    ("sales", "product_sales"),
    ("Listing", "asin"),
    ("Own", "sku sales"),
    ("Kosten", "spend"),
    ("Campaign Name", "campaign_name"),
    ("sku", "SKU"),
    ("posted, at", "date_time"),
    ("計上日時", "date_time"),
    ("取引区分", "type"),
    ("Summe ", "total"),
)

_AD_TEXT = 'Advertised SKU,Listing,Spend,Klicks,Erlös,units\nHM101,B1,1.5,3,10,1\n"HM102",B2,2,0,0,0\n'
_ORDER_COLUMNS_HEADER = (
    "sku,description,sales,shipping_credits,gift_wrap_credits,promotional_rebates"
)
_SETTLEMENT_HEADER = f'"posted, at",type,{_ORDER_COLUMNS_HEADER},Summe '
_SETTLEMENT_TEXT = f"""{_SETTLEMENT_HEADER}
"Oct 3, 2024",Order,HM101,"two\r\nlines, 12"" wide ",300,20,0,-20,"1,330.00"
x,Order,B9,12" wide,100,0,0,0,"1.110,5",surplus
x,Order,HM102,NA,N/A,null,,"",pending

x,Refund,HM103,,-20,0,0,0,-22
x,Fee,NA,Advertising\u00a0,0,0,0,0,-40
x,Order,,,0,0,0,0,-8
x,Adjust,,,0,0,0,0,-4
x,Deal,,,0,0,0,0,-6
x,Mystery
"""
_JAPANESE_TEXT = f"""計上日時,取引区分,{_ORDER_COLUMNS_HEADER},points_fees,other
x,注文,HM101,ソ表―ｶﾅ\u3000,"1,234",0,0,0,-4,0
"""

# Some of these files are corrupted on purpose.
_FILE_CONTENTS = {
    "AUS-AC1-plain.csv": _AD_TEXT.encode(),
    "AUS-AC1-copy.txt": _AD_TEXT.encode(),
    "AUS-007-marked.csv": _AD_TEXT.replace("\n", "\r\n").encode("utf-8-sig"),
    "ADE--layout.csv": b"\n\nKlicks,Own,Spend,Klicks,,Advertised SKU,Listing,sales\n12.0,1.00005,,9,x,HM101,B1,7\n"
    b"1.5,1e3,0,9,x,HM101,B1\n \n,,,\n99999999999999999999,+.5,3,,,007,B7\n4",
    "ADE-AC1-translated.csv": b"sku,Kosten,Listing\nHM101,4,B1",
    "DUS-AC1-sheet.xlsx": make_workbook(
        ["Spend", None, "Advertised SKU", "Listing"],
        [2.5, "x", "HM103", "B3"],
        [],
        [1, None, "NA"],
    ),
    "DUS-AC1-header.csv": b"Advertised SKU,Spend\r\n\r\n",
    "DUS-AC1-blank.csv": b"\xef\xbb\xbf\r\n",
    "DUS-AC1-blank.xlsx": make_workbook(),
    "VUS-AC1-shared.csv": b'Campaign Name,Spend,Klicks\n"HM101 102 103",108,9\nA205,5,\nzzz,,1\n,2,2\nHM101,0,7\n',
    "HUS-AC1-chinese.csv": "Campaign Name,Spend\nHM101，手动,3\n".encode("gbk"),
    "HUS-AC1-chinese.txt": "Campaign Name,Spend\nHM101，手动,3\n".encode("gbk"),
    "HUS-AC1-wide.csv": "Campaign Name,Spend\nHM101,3\n".encode("utf-16"),
    "HUS-AC1-unclosed.csv": b'Campaign Name,Spend\nHM101,3\n"HM102,4\n',
    "HUS-AC1-cut.xlsx": make_workbook(["Campaign Name"], ["HM101"])[:-40],
    "HUS-AC1-zero.csv": b"",
    "PUS-AC1-seven.csv": (
        'note\n"a ""b"", c"\n\n' + "note\n" * 5 + _SETTLEMENT_TEXT
    ).encode(),
    "PDE-AC1-six.txt": ("note\n" * 6 + _SETTLEMENT_TEXT).encode(),
    "PUS-AC1-eight.csv": ("note\n" * 8 + _SETTLEMENT_TEXT).encode(),
    "PUS-007-sheet.xlsx": make_workbook(
        ["date_time", "type", "SKU", "total"],
        ["x", "Adjust", "HM101", ' "7"'],
        ["x", "Adjust", "HM101", 7],
    ),
    "PJP-口座-1.csv": _JAPANESE_TEXT.encode("shift_jis"),
    "PJP-口座-2.csv": _JAPANESE_TEXT.encode(),
    "PUS-AC1-scan.pdf": b"%PDF",
    "PUS-AC1-upper.CSV": _SETTLEMENT_TEXT.encode(),
    "PUS-nodot": b"x",
    "Pexport.csv": _SETTLEMENT_TEXT.encode(),
    "aUS-AC1-lower.csv": _AD_TEXT.encode(),
    "BUS-AC1-other.xlsx": make_workbook([], [None, " 01 ", "NA"]),
    "A": b"",
    "": b"x",
}


def _build_report_file_rows() -> list[dict]:
    files = [
        {"file_name": name, "content": content}
        for name, content in _FILE_CONTENTS.items()
    ]
    return [
        *files,
        {**files[0], "period": "2024-10", "modified_at": make_timestamp(-1)},
        {"period": "2024-08", "file_name": "VUS-AC1-zero.csv", "content": b""},
        {
            "period": "2024-11",
            "file_name": "notes.txt",
            "content": b"x",
            "modified_at": make_timestamp(9),
        },
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    settlements = [_make_settlement_row(rng) for _ in range(700)]
    duplicates = [
        row | {"loaded_at": make_timestamp(rng.choice([1, 50, 99]))}
        for row in settlements[:60] * 2
    ]
    return {
        "settlement_rows": settlements + duplicates,
        "ad_rows": [_make_ad_row(rng) for _ in range(600)],
        "product_codes": PRODUCTS,
        "product_changes": _make_changes(rng),
        "type_rules": RULES,
        "column_map": COLUMN_MAP,
        "report_files": _build_report_file_rows(),
    }
