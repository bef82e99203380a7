"""Synthetic wiki test data. All editors, addresses and deliberately corrupted text are fictional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkloom.sources.tables import LIST_COLUMNS, SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
LIST_TAGS = (
    "CATEGORY",
    "IMAGE",
    "MAIN",
    "TALK",
    "USER",
    "USER_TALK",
    "OTHER",
    "EXTERNAL",
    "TEMPLATE",
)

# The last two titles sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TITLES = [
    "Hub",
    "hub",
    "\u00c9t\u00e9",
    "E\u0301te\u0301",
    "0412",
    "1.5",
    "null",
    "x~~y",
    "no\u00a0break",
    "line\u2028separator",
    '"quoted",_it\'s',
    "back\\slash",
    "Long" * 70,
    "\uffe5",
    "\U0001f600",
]
TITLES = EDGE_CASE_TITLES + [f"Page_{i}" for i in range(25)]
URLS = [
    "HTTP://Example.ORG/a",
    "https://example.org:8080?q=a@b",
    "ftp://name:made-up@word@files.example/x",
    "https://\u00c4rger.example#top",
    "http\u017f://long-s.example",
    "http:///no-host",
    "mailto:nobody@example.org",
    "www.example.org",
]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries and a Spark schema string."""
    fields = dict(field.split() for field in schema.split(", "))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in fields.items()})
    )


def revision(
    rev_id: int, title: str, ts: str | datetime, links: str | list[str] = "", **fields
) -> dict:
    return {
        **{name: [] for name in LIST_COLUMNS},
        "article_id": 1,
        "rev_id": rev_id,
        "title": title,
        "ts": utc(ts) if isinstance(ts, str) else ts,
        "main": links.split() if isinstance(links, str) else links,
        **fields,
    }


# A revision history on which the three ranking programs disagree, and a cutoff within its time range.
CUTOFF = "2007-01-01T00:00:00Z"
SMALL_HISTORY = [
    revision(
        9, "A", "2005-01-01", "B"
    ),  # sorts before 10 numerically, after it lexicographically
    revision(10, "A", "2006-01-01", "B C C A"),  # a duplicate link and a self-link
    revision(20, "B", "2006-06-01", "C A"),
    revision(21, "B", "2007-01-01", "D"),  # exactly at the cutoff
    revision(31, "C", "2005-03-01", "A X"),  # higher rev_id but earlier timestamp
    revision(30, "C", "2006-03-01", "A B X"),  # X has no article
    revision(40, "D", "2005-05-01", "A"),
    revision(41, "D", "2006-05-01"),  # page blanked
    revision(50, "E", "2006-07-01", "A D"),  # no inbound links
    revision(60, "F", "2008-01-01", "A"),  # created after the cutoff
    revision(70, "G", "2006-08-01"),  # isolated
]


def record(row: dict) -> str:
    """Serialize a revision as a dump record."""
    header = f"REVISION {row['article_id']} {row['rev_id']} {row['title']} {row['ts']:%Y-%m-%dT%H:%M:%SZ} Editor 7"
    list_lines = [
        " ".join([tag, *row[name]]) for tag, name in zip(LIST_TAGS, LIST_COLUMNS)
    ]
    return "\n".join(
        [header, *list_lines, "COMMENT some words", "MINOR 0", "TEXTDATA 120"]
    )


def write_wiki(folder: Path, **tables: list) -> str:
    """Write all wiki tables as Parquet files; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def odd_wiki(seed: int = 1) -> dict[str, list]:
    """Generate a small wiki with hot keys, ties, long chains, boundary timestamps and malformed input."""
    rng = random.Random(seed)
    revisions = _generate_revisions(rng)
    return {
        "revisions": revisions,
        "patrolled_revisions": revisions,
        "page_reviews": [
            (i, title, utc("2009-01-01"), ["farm", "clean", None, "clean"][i % 4])
            for i, title in enumerate([*TITLES, "Alone", *TITLES[:9]])
        ],
        "revision_feed": _generate_feed(rng, revisions),
        "dump_chunks": _generate_dump_chunks(rng, revisions),
        "state_lines": _generate_state_lines(rng),
        "edge_list": _generate_edges(rng),
        "saved_scores": [
            (title, rng.choice([0.15, 1.0, 1e7, 0.15 + rng.random()]))
            for title in [*TITLES[3:], "Alone"]
        ],
        "run_requests": [
            (1, "2", "2005-06-01T00:00:00Z"),
            (2, "007", "2005-06-01T00:00:00Z"),
            (-3, "2", "2057-12-03T12:12:12Z"),
            (4, "3", "0001-01-01T00:00:00Z"),
            (5, " 2", "2005-06-01T00:00:00Z"),
            (6, "\u0662", "2005-06-01T00:00:00Z"),
            (7, "2\n", "2005-06-01T00:00:00Z"),
            (8, "0", "2005-06-01T00:00:00Z"),
            (9, "2", "2005-06-01T24:00:00Z"),
            (10, "2", "2005-06-01T00:00:00Z\n"),
            (11, None, None),
        ],
    }


def _generate_links(rng: random.Random) -> list[str]:
    return rng.choices(
        [*TITLES, *["Hub"] * 20, "Missing", "missing"],
        k=rng.choice([0, 1, 2, 4, 7, 12]),
    )


def _generate_revision_fields(rng: random.Random) -> dict:
    return {
        "username": rng.choice(
            [
                "Bot",
                "Bot",
                "Bot",
                "bot",
                "Ada",
                "ip:host.example",
                "IP:host.example",
                None,
            ]
        ),
        "category": rng.choices(
            ["Big", "Big", "big", "It's", "Small", "\u00dcber"], k=rng.randrange(3)
        ),
        "external_links": rng.choices(URLS, k=rng.randrange(4)),
        "templates": rng.choices(["Stub", "Box"], k=rng.randrange(3)),
        "edit_comment": rng.choice([None, "", "typo", "new section"]),
        "minor": rng.choice([True, False, None]),
        "word_count": rng.choice([None, 2, 5, 6, 300]),
    }


def _generate_revisions(rng: random.Random) -> list[dict]:
    boundaries = [
        "2007-12-03T12:12:12",
        "2005-01-01",
        "2004-12-31T23:59:59.999999",
        "1969-12-31T23:59:59.500",
    ]
    times = [
        *map(utc, boundaries),
        *(utc("2001-03-01") + timedelta(days=2800 * rng.random()) for _ in range(120)),
    ]
    link_versions = {
        title: [_generate_links(rng) for _ in range(3)] for title in TITLES
    }
    rows = []
    for rev_id in rng.sample(range(5, 5000), 360):
        title = "Hub" if rng.random() < 0.4 else rng.choice(TITLES)
        article_id = TITLES.index(title if rng.random() < 0.9 else rng.choice(TITLES))
        ts = rng.choice(times)
        links = rng.choice(link_versions[title])
        rows.append(
            revision(
                rev_id,
                title,
                ts,
                links,
                article_id=article_id,
                **_generate_revision_fields(rng),
            )
        )

    pages = {f"Step_{n}": [f"Step_{n + 1}"] for n in range(19)} | {
        "Step_19": ["Page_1"],
        "Broken": ["Nowhere"],
    }
    pages |= {f"Ring_{n}": [f"Ring_{(n + 1) % 12}"] for n in range(12)} | {
        "Into_ring": ["Ring_5"],
        "Self": ["Self"],
    }
    pages |= {
        "Index": ["Into_ring", "Step_0", "Step_0", "Broken", "Index"],
        "Only_circular": ["Ring_1", "Self"],
    }
    pages |= {
        f"Stub_{n}": rng.sample(TITLES[:10], rng.choice([8, 9, 10, 10]))
        for n in range(20)
    }
    for row_id, (title, links) in enumerate(pages.items(), start=6000):
        rows.append(
            revision(
                row_id,
                title,
                rng.choice(times),
                links,
                article_id=row_id,
                word_count=2 * len(links),
            )
        )
    rows += rng.sample(rows, 20) + [rows[0]] * 100
    return rng.sample(rows, len(rows))


def _generate_feed(rng: random.Random, revisions: list[dict]) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(hours=hours) + offset * microsecond
        for hours in (0, 0, 0, 1, 5, 24)
        for offset in (-1, 0, 1)
    ]
    rows = [{**row, "published_at": utc("2009-01-02")} for row in revisions[:8]]
    for rev_id in rng.sample([*range(-60, 0), *range(7000, 7400)], 240):
        title = "Hub" if rng.random() < 0.4 else rng.choice([*TITLES[:12], "New_page"])
        ts = (
            utc("2009-01-01")
            + timedelta(minutes=30 * rng.randrange(130))
            + rng.choice([0, 0, 0, 1]) * microsecond
        )
        delay = timedelta(days=-5) if rng.random() < 0.03 else rng.choice(delays)
        links = [] if rng.random() < 0.2 else _generate_links(rng)
        rows.append(
            revision(
                rev_id,
                title,
                ts,
                links,
                published_at=ts + delay,
                **_generate_revision_fields(rng),
            )
        )
    return rows + rng.sample(rows, 30)


def _generate_dump_chunks(rng: random.Random, revisions: list[dict]) -> list[tuple]:
    corruptions = [
        lambda text: text.replace("\n", "\r\n"),
        lambda text: text.replace("\nTALK", ""),
        lambda text: f"{text}\n{text}",
        lambda text: text.replace("MAIN", "MAIN_PAGE"),
        lambda text: text.replace(
            "REVISION",
            rng.choice(["revision", "REVISIONS", "REVISON", " REVISION", "ON"]),
        ),
        lambda text: text.replace(
            "Z Editor 7", rng.choice(["", "+01:00", "Z", "Z Editor 7 extra"])
        ),
        lambda text: text.replace("T0", "T3").replace("T1", "T3"),
        lambda text: "REVISION 1 2 Short" + text[text.index("\n") :],
        lambda text: text.replace(" ", " \t\f").replace("\n", " \n"),
        lambda text: text.replace("MINOR 0", "MINOR 1").replace(
            "120", rng.choice(["-1", "9" * 20, "0" * 30])
        ),
        lambda text: text.replace(
            "COMMENT some words",
            rng.choice(["COMMENT", " ", "\tNOTE  \u00a0kept\u00a0 "]),
        ),
        lambda text: " ",
    ]
    records = []
    for row in rng.sample(revisions, 250):
        good_ids = [row["rev_id"], 9000 + row["rev_id"] // 50, f"00{row['rev_id']}1"]
        bad_ids = ["+5", 2**63, "\u0665"]
        rev_id = rng.choice(good_ids * 9 + bad_ids)
        text = record({**row, "rev_id": rev_id})
        records.append(rng.choice(corruptions)(text) if rng.random() < 0.3 else text)
        if rng.random() < 0.2:
            records.append(record({**row, "rev_id": rev_id, "main": row["main"][:-1]}))
    chunks = [None, "", "\n\n\n"]
    for start in range(0, len(records), 9):
        chunk = "".join(
            text + "\n" * rng.randrange(2, 6) for text in records[start : start + 9]
        )
        chunks.append(
            "\n" * rng.randrange(3) + chunk.rstrip("\n") + "\n" * rng.randrange(3)
        )
    return [(i, f"part {i // 6}.txt", text) for i, text in enumerate(chunks)]


def _generate_state_lines(rng: random.Random) -> list[tuple]:
    scores = ["1", "0.15", "1.0E7", "2e-3", "007", "0"] * 4
    scores += ["NaN", "0,15", "-1", ".5", "1.", "1e999", "1d", "Infinity"]
    lines = [None, "", " \t", "Bare", *["Hub\t1 Page_1 Hub "] * 40]
    for title in rng.choices(TITLES, k=60):
        sep = rng.choice([" ", "  ", "\t", "\f"])
        lines.append(
            rng.choice(["", " "])
            + f"{title}\t"
            + sep.join([rng.choice(scores), *_generate_links(rng), ""])
        )
    return [
        (rng.choice(["a/b/part-0", "a/_hidden", "../up", ""]), line) for line in lines
    ]


def _generate_edges(rng: random.Random) -> list[tuple]:
    leaves = [f"Leaf_{i}" for i in range(150)]
    edges = [
        (rng.choice(TITLES), link) for _ in range(30) for link in _generate_links(rng)
    ]
    edges += [("Hub", leaf) for leaf in leaves]
    edges += [
        (source, leaf) for source in TITLES[1:3] for leaf in rng.sample(leaves, 135)
    ]
    edges += [(rng.choice(TITLES), leaf) for leaf in rng.choices(leaves[:12], k=60)]
    cycle = [f"Ring_{i}" for i in rng.sample(range(24), 24)]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    for i in range(4):
        left, right = f"Left_{i}", f"Right_{i}"
        edges += [
            (left, right),
            (right, left),
            (right, f"Left_{i + 1}" if i < 3 else "Page_1"),
        ]
    edges += [(None, "Hub"), ("Hub", None), ("", "Hub"), ("Hub", "")]
    edges += [("Self", "Self"), ("Page_1", "Hub "), ("Page_1", " ")]
    return edges + rng.sample(edges, 40)
