"""A small edge-case dataset. All text, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import event_line, write_tables

_WORDS = [
    "the",
    "The,",
    "of",
    "don't",
    "“é”",
    "é",
    "ЖУК",
    "жук",
    "44",
    "\U0001f65a",
    "�",
    "﻿a",
    "--",
    "a\x01",
]
_SPACES = [" "] * 12 + ["  ", "\t", "\xa0", "　", "\x1c", "\x85", " ", "\x0b"]
_PLAIN_NAMES = ["", "", "ANA", "Ana Bel", "BEL", "BANANA", "ANA FORD"]
_NAMES = [*_PLAIN_NAMES, "O'NEÉ", "Q. RO", "QX RO", "A(B", " ANA", "\\E$", "COURT"]
_ENTRIES = [
    "bel",
    "ana bel",
    "ana",
    "ana",
    "o'neé",
    "q. ro",
    "ford",
    "a(b",
    "nobody",
    "an",
    "\\e$",
]
_MALFORMED_DATES = [
    "2024019",
    "2024-01-09",
    " 20240109",
    "202401090000",
    "",
    "20240109\x85",
    "２０２４０１０９",
]
_INVALID_DATES = ["20240230", *_MALFORMED_DATES, "00000101"]
_PLACES = ["", "Hot, Spot", "HOT, SPOT", "Öst", '"(x]']
_LINKS = ["", "a-b", "https://x.example/a/up--up-down?q=/z-z"]
_COUNTRIES = [
    ("AAA", "actor", "Aland"),
    ("AA", "place", "Aland"),
    ("aa", "place", "Åland"),
    ("BB", "place", "cc"),
]
_LATITUDES = ["0", "-0.0", "+0.5", "0.50", "1.3", "89.7", "90", "90.1", "1e1", "1.", ""]
_LONGITUDES = [
    "0",
    "0.8",
    "1.6",
    "2.6",
    "179.8",
    "-179.8",
    "-180",
    "181",
    " 1",
    ".5",
    "n/a",
    "0.1",
    "00.1",
]
_USERS = [None, 9, 10, *range(-2, 5)]
_MENTIONS = [
    "+5",
    "005",
    "0",
    "-2",
    "-300",
    "n/a",
    "5.0",
    "1e2",
    " 7",
    "",
    "3000000000",
    "2147483647",
    "٣",
]


def write_edge_case_source(folder: Path) -> str:
    rng = random.Random(7)
    book_lines = _generate_book_lines(rng)
    texts = [
        rng.choice(["\n", "\r", "\r\n"]).join(
            _generate_text(rng) or "" for _ in range(4)
        )
        for _ in range(20)
    ]
    start = datetime(1969, 12, 20)
    return write_tables(
        folder,
        book_lines=book_lines,
        books=[
            (1, "qaa", datetime(2024, 1, 31, 23, 59)),
            (2, None, datetime(2024, 2, 1)),
            (3, "Q/A=b", datetime(2023, 1, 1)),
            (4, "", datetime(2024, 3, 1)),
            (99, "qab", datetime(2023, 1, 1)),
        ],
        documents=list(enumerate([*texts, texts[0], None, ""])),
        news_lines=_generate_news_lines(rng),
        watchlist=[(10 * i - 30, entry) for i, entry in enumerate(_ENTRIES)][::-1],
        country_codes=_COUNTRIES,
        event_codes=[
            ("190", "19", "Fight"),
            ("042", "04", "Visit"),
            ("X1", "04", "Other"),
        ],
        events=[
            (
                rng.choice([None, *[start + timedelta(hours=rng.randrange(700))] * 9]),
                rng.choice(_USERS),
            )
            for _ in range(300)
        ],
    )


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, "", " ", "...", "solo"])
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SPACES) for _ in range(rng.randrange(1, 9))
    )


def _generate_book_lines(rng: random.Random) -> list[tuple]:
    lines = [_generate_text(rng) for _ in range(600)]
    lines += [
        f"n{first} n{first + step}" for first in range(12) for step in (1, 2, 3)
    ] * 3
    lines.append("la di da " * 300)
    rng.shuffle(lines)
    book_ids = [1, 1, 1, 2, 3, 4, 2**40]
    return [
        (rng.choice(book_ids), (i - 100) * 10**12, line) for i, line in enumerate(lines)
    ]


def _generate_news_lines(rng: random.Random) -> list[tuple]:
    records = []
    for i in range(1500):
        delivered_at = datetime(2024, 1, 18) + timedelta(
            days=rng.randrange(0, 80, 2), hours=rng.choice([0, 23])
        )
        event_date = f"{delivered_at - timedelta(days=rng.choice([0, 1, 1, 2, 3, 8, 13, 14, -3])):%Y%m%d}"
        line = event_line(
            (
                rng.choice([*_INVALID_DATES, "19691231", "20420117", "15000301"])
                if rng.random() < 0.08
                else event_date
            ),
            id=rng.choice(["", i // 3, f"0{i // 3}", 5_000_000_000 + i * 5_000]),
            **{
                field: rng.choice(["", "REB", "AAAREB", "aaaGOV", "JUD", "INS", "sep "])
                for field in ("code1", "code2")
            },
            **{field: rng.choice(_NAMES) for field in ("name1", "name2")},
            **{
                field: rng.choice(["", "AAA", "BBB", "CC"])
                for field in ("country1", "country2")
            },
            code=rng.choice(["", "190", "042", "42", "X1", '"141', "200"]),
            root=rng.choice(
                ["14", "14", "17", "18", "19", "19", "20", "04", "019", "--", ""]
            ),
            mentions=(
                rng.choice(_MENTIONS)
                if rng.random() < 0.15
                else rng.choice([1, 3, 4, 4, 60])
            ),
            place=rng.choice(
                [*_PLACES, f"p{rng.randrange(25)}", f"p{rng.randrange(25)}"]
            ),
            country=rng.choice(["", "AA", "BB", "CC"]),
            latitude=_LATITUDES[i % len(_LATITUDES)],
            longitude=_LONGITUDES[i % len(_LONGITUDES)],
            link=rng.choice([*_LINKS, f"https://x.example/w{i % 7}-{i % 5}"]),
        )
        if rng.random() < 0.06:
            line = rng.choice(
                [
                    None,
                    "",
                    "\t\t",
                    "20240109",
                    "x\t\t",
                    "\t20240109",
                    line[:40],
                    line + "\textra",
                ]
            )
        records.append((f"{delivered_at:%Y%m%d} +%.tsv", delivered_at, line))
    redelivered_records = [
        ("resent.tsv", datetime(2024, 4, 4), line) for _, _, line in records[:60]
    ]
    return records + records[:40] + redelivered_records
