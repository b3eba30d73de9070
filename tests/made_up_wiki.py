"""Builders for small test datasets. All names, texts, verdicts and malformed documents are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from editlife.defaults import DUMP_TIME, FEED_END_TIME
from editlife.sources.tables import SCHEMAS

HOT_PAGE_ID = 7
BOT_NAME = "SweepBot"

_NAMES = [
    "ana",
    "Ana",
    " ",
    "192.0.2.1",
    "Zoë",
    "Zoë",
    'o,"q"',
    "𝒳avier",
    "ﬁn",
    "bo",
    "cy",
    "di",
    "eli",
]
_IP_ADDRESSES = [
    "192.0.2.1",
    "192.0.2.77",
    "198.51.100.9",
    "2001:DB8:0:1:0:0:0:1",
    "2001:db8:0:1:0:0:0:2",
    "2001:db8::1",
    "",
]
_WORDS = [
    "alpha",
    "Alpha",
    "beta.",
    "gam ma",
    "𝄞",
    "a&b",
    "<page>",
    "of",
    "the",
    "delta\n",
    "eps\tilon",
    "zeta ",
]
_LINKS = [
    "http://Spam.example/x",
    "HTTPS://shop.example",
    "http://http://nested.example",
    "http://",
    "xhttps://a-b.example.",
]
_GAPS = [
    0,
    0,
    1,
    7,
    20,
    59,
    60,
    900,
    1800,
    1801,
    3599,
    3600,
    40_000,
    2_000_000,
    9_000_000,
]
_NEW_YEAR_EPOCHS = [1420070400, 1483228800, 1514764800, 1546300800]


def epoch_to_datetime(epoch: float | None) -> datetime | None:
    return (
        None
        if epoch is None
        else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=epoch)
    )


def revision(revision_id, epoch, username=None, text="", parent=None, ip=None) -> dict:
    author = {"ip": ip, "username": username}
    return {
        "id": revision_id,
        "parentid": parent,
        "timestamp": epoch_to_datetime(epoch),
        "contributor": author,
        "text": text,
    }


def page(page_id, revisions, ns=0, title="Title") -> dict:
    return {"id": page_id, "ns": ns, "title": title, "revision": revisions}


def make_linear_page(page_id: int, *edits: tuple) -> dict:
    """Build a page from ``(epoch, username, text)`` edits.

    Each revision is the parent of the next, and revision ids start at ``page_id * 1000 + 1``.
    """
    first_id = page_id * 1000 + 1
    return page(
        page_id,
        [
            revision(first_id + n, *edit, parent=first_id + n - 1 if n else None)
            for n, edit in enumerate(edits)
        ],
    )


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def to_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table_name])


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def render_page_lines(page_row: dict) -> list[str]:
    """Render a page as XML dump lines."""

    def render_tag(indent: int, tag: str, value: object) -> list[str]:
        return (
            []
            if value is None
            else [f"{' ' * indent}<{tag}>{escape(str(value))}</{tag}>"]
        )

    lines = [
        "  <page>",
        *(
            line
            for tag in ("title", "ns", "id")
            for line in render_tag(4, tag, page_row[tag])
        ),
    ]
    for rev in filter(None, page_row["revision"] or []):
        timestamp = rev["timestamp"] and f"{rev['timestamp']:%Y-%m-%dT%H:%M:%SZ}"
        lines += [
            "    <revision>",
            *render_tag(6, "id", rev["id"]),
            *render_tag(6, "parentid", rev["parentid"]),
        ]
        lines += render_tag(6, "timestamp", timestamp)
        if rev["contributor"]:
            lines += [
                "      <contributor>",
                *render_tag(8, "username", rev["contributor"]["username"]),
                *render_tag(8, "id", 5),
            ]
            lines += [
                *render_tag(8, "ip", rev["contributor"]["ip"]),
                "      </contributor>",
            ]
        else:
            lines.append('      <contributor deleted="deleted" />')
        lines += [*render_tag(6, "text", rev["text"]), "    </revision>"]
    return "\n".join([*lines, "  </page>"]).split("\n")


def render_page_xml(page_row: dict) -> str:
    return "\n".join(["<mediawiki>", *render_page_lines(page_row), "</mediawiki>", ""])


def dump_lines(pages: list[dict]) -> list[str]:
    header = [
        '<mediawiki xmlns="http://wiki.example/export">',
        "  <siteinfo>",
        "  </siteinfo>",
    ]
    return [
        *header,
        *(line for page_row in pages for line in render_page_lines(page_row)),
        "</mediawiki>",
    ]


def make_edge_case_documents() -> list[str]:
    """Build XML documents that each cover one edge case, either invalid or unusual but valid."""
    valid_xml = render_page_xml(
        make_linear_page(
            900, (1000, "ana", "one"), (2000, " bo ", " two & <three> "), (3000, "", "")
        )
    )
    replacements = [
        ("&amp;", "&"),
        ("<id>900</id>", "<id>x900</id>"),
        ("<id>900</id>", "<id> 900\n</id>"),
        ("<id>900</id>", ""),
        ("<ns>0</ns>", "<ns>2147483648</ns>"),
        ("<ns>0</ns>", "<ns/>"),
        ("<id>900002</id>", "<id>9223372036854775808</id>"),
        ("<id>900002</id>", "<id>9223372036854775807</id>"),
        ("<id>900002</id>", "<id>1.0</id>"),
        ("<parentid>900001</parentid>", "<parentid></parentid>"),
        ("1970-01-01T00:33:20Z", "1970-02-30T00:33:20Z"),
        ("1970-01-01T00:33:20Z", "1970-01-01T24:00:00Z"),
        ("1970-01-01T00:33:20Z", "1970-01-01 00:33:20"),
        ("1970-01-01T00:33:20Z", "1969-12-31T23:59:59Z"),
        ("one</text>\n    </revision>", "one</text>"),
        (
            "<text>one</text>",
            '<text xml:space="preserve"><![CDATA[<b>one</b>]]> &#x1D11E;</text><sha1>0</sha1>',
        ),
        ("<text>one</text>", '<text deleted="deleted" />'),
        ("<text>one</text>", "<text>\x01</text>"),
        (
            "<mediawiki>",
            '<?xml version="1.0"?>\n<!-- before -->\n<mediawiki version="1">',
        ),
        ("</mediawiki>", "</mediawiki><!-- after -->"),
        ("</mediawiki>", "</mediawiki>junk"),
        ("</mediawiki>", "<page></page></mediawiki>"),
        ("</mediawiki>", ""),
        ("<id>900</id>", "<id>900</id><ID>99</ID><Ns/>"),
        ("<id>900</id>", "<ID>x</ID>"),
        (
            "<text>one</text>",
            "<text><![CDATA[<Text>a</Text>]]></text><!-- <![CDATA[ --><Text lang='en'>b</Text>",
        ),
        ("page>", "PAGE>"),
        ("one</text>", "one</TEXT>"),
    ]
    extra_documents = [
        "",
        " \n\t",
        "<mediawiki/>",
        "<other><page/></other>",
        "not xml",
        valid_xml,
        valid_xml + valid_xml,
        valid_xml[:400],
    ]
    return [valid_xml.replace(old, new) for old, new in replacements] + extra_documents


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    generator = _WikiGenerator(random.Random(seed))
    histories = generator.histories()
    return {
        "page_histories": histories,
        "revision_feed": generator.feed(histories),
        "page_files": generator.page_files(histories),
        "dump_lines": generator.dumps(),
        "moderator_verdicts": generator.verdicts(),
        "site_namespaces": [
            {"ns": 0, "ns_name": ""},
            {"ns": 1, "ns_name": "Talk"},
            {"ns": 6, "ns_name": "File"},
        ],
        "colony_lines": [
            {"line_id": line_id, "line": line}
            for line_id, line in enumerate(_COLONY_LINES)
        ],
    }


_COLONY_LINES = [
    "State,ANSI,Affected by,Year,state_code,Pct of Colonies Impacted",
    *(
        f"Aland,01,Varroa_mites,2018,AA,{value}"
        for value in ["10", "10", "40.5", "", "NaN", "-.5", "1e3", "nan", "3,5", " 4"]
    ),
    '"Aland",01,"Varroa_mites","2018",AA,"7"',
    '"Big ""Isle"", North",002,Varroa_mites,2018,BB,NaN',
    " Aland ,01,varroa_mites,2018,AA,1",
    "#Hash,03,Varroa_mites,2018,CC,2",
    "Back\\slash,04,Varroa_mites,2018,DD,2",
    '"Back\\",05,Varroa_mites,2018,EE,2',
    *(f"Aland,01,Varroa_mites,{year},AA,1" for year in ["", "20l8", "218", "0999"]),
    *[
        '"",01,Cold,2018,AA,1',
        '"Open,01,Cold,2018,AA,1',
        '"A"x,01,Cold,2018,AA,1',
        'A"x,01,Cold,2018,AA,1',
        "a,b,c",
        "",
    ],
]


class _WikiGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.last_id = 2**53

    def rarely(self, probability: float = 0.04) -> bool:
        return self.chance.random() < probability

    def author(self) -> dict | None:
        if self.rarely():
            return self.chance.choice([None, {"ip": None, "username": None}])
        if self.rarely(0.2):
            return {
                "ip": self.chance.choice(_IP_ADDRESSES),
                "username": self.chance.choice([None, ""]),
            }
        return {
            "ip": None,
            "username": BOT_NAME if self.rarely(0.45) else self.chance.choice(_NAMES),
        }

    def text(self, prior_revisions: list[dict]) -> str | None:
        latest_text = next(
            (rev["text"] for rev in reversed(prior_revisions) if rev["text"]), ""
        )
        if self.rarely(0.05):
            return self.chance.choice([None, ""])
        if prior_revisions and self.rarely(0.3):
            return prior_revisions[
                -min(len(prior_revisions), self.chance.choice([1, 2, 2, 2, 3, 16, 17]))
            ]["text"]
        if self.rarely(0.15):
            return latest_text[: len(latest_text) // self.chance.choice([2, 5, 6, 30])]
        added_words = self.chance.choices(
            _WORDS + _LINKS, k=self.chance.choice([1, 2, 8, 70])
        )
        return " ".join([latest_text[-1500:], *added_words])

    def history(self, n_edits: int, epoch: int, gaps: list[int] = _GAPS) -> list[dict]:
        revisions: list[dict] = []
        for _ in range(n_edits):
            epoch += self.chance.choice(gaps)
            self.last_id += 1
            rev = revision(
                self.last_id,
                epoch + self.chance.choice([0, 0, 0.75]),
                text=self.text(revisions),
            )
            rev["contributor"] = self.author()
            rev["parentid"] = revisions[-1]["id"] if revisions else None
            if self.rarely(0.08):
                rev["parentid"] = self.chance.choice(
                    [None, 1, self.last_id, self.last_id + 1, self.last_id - 2]
                )
            if self.rarely():
                rev["timestamp"] = epoch_to_datetime(
                    self.chance.choice([None, epoch - 90_000_000, *_NEW_YEAR_EPOCHS])
                )
            revisions.append(rev)
        return revisions

    def histories(self) -> list[dict]:
        hot_revisions = self.history(330, _NEW_YEAR_EPOCHS[1], _GAPS[:-1])
        rows = [
            page(HOT_PAGE_ID, hot_revisions[start : start + 20])
            for start in range(0, len(hot_revisions), 20)
        ]
        rows.append(page(HOT_PAGE_ID, [hot_revisions[50]] * 40))
        for page_id in range(10, 55):
            start = self.chance.choice(
                [*_NEW_YEAR_EPOCHS, DUMP_TIME - 3_000_000, DUMP_TIME - 20_000_000]
            )
            rows.append(
                page(
                    page_id,
                    self.history(self.chance.randint(1, 30), start),
                    self.chance.choice([0] * 7 + [1, 99, None]),
                )
            )
        for page_row in self.chance.sample(rows, 10):
            duplicates = [
                {
                    **rev,
                    **self.chance.choice(
                        [{}, {"contributor": None}, {"text": "other copy"}]
                    ),
                }
                for rev in page_row["revision"]
            ]
            rows.append(
                page(
                    page_row["id"],
                    duplicates[:-1],
                    self.chance.choice([0, 0, 1]),
                    self.chance.choice(["Old", None]),
                )
            )
        for page_id in range(60, 66):
            short_edit_war = [
                (
                    1500000000 + 30 * n,
                    ["red", "blue", "red", "blue"][n % 4] + str(page_id // 5),
                    "AB"[n % 2],
                )
                for n in range(7)
            ]
            rows.append(make_linear_page(page_id, *short_edit_war))
        rows += [
            page(None, self.history(4, _NEW_YEAR_EPOCHS[0])),
            page(None, self.history(3, _NEW_YEAR_EPOCHS[0])),
        ]
        rows += [
            page(70, []),
            page(71, None),
            page(72, [None, revision(None, 1500000000, "bo")]),
            page(2**62, [revision(-5, -86399.5, "cy")]),
        ]
        long_edit_war = [
            (1500000000 + n // 4 * 43_200, ["red12", "blue12"][n % 2], "AB"[n % 2])
            for n in range(20)
        ]
        rows.append(make_linear_page(66, *long_edit_war))
        self.chance.shuffle(rows)
        return rows

    def feed(self, histories: list[dict]) -> list[dict]:
        revisions_by_page = {
            page_row["id"]: page_row["revision"][-2:]
            for page_row in histories
            if page_row["id"] in range(10, 20) and page_row["revision"]
        }
        for page_id, n_edits in [
            (HOT_PAGE_ID, 160),
            *((page_id, 14) for page_id in range(15, 25)),
            *((page_id, 12) for page_id in range(200, 212)),
        ]:
            start = self.chance.choice(
                [DUMP_TIME, DUMP_TIME + 2_000_000, FEED_END_TIME - 9000]
            )
            revisions_by_page[page_id] = revisions_by_page.get(
                page_id, []
            ) + self.history(n_edits, start, _GAPS[:-2])
        rows = [
            {
                "revision_id": rev["id"],
                "page_id": page_id,
                "ns": self.chance.choice([0] * 20 + [1, None]),
                "title": self.chance.choice(["Title"] * 5 + ["Moved", None]),
                "parent_id": rev["parentid"],
                "edited_at": rev["timestamp"],
                "contributor": rev["contributor"],
                "text": rev["text"],
                "published_at": epoch_to_datetime(
                    DUMP_TIME + self.chance.uniform(0, 4_000_000)
                ),
            }
            for page_id, revisions in revisions_by_page.items()
            for rev in revisions
        ]
        rows += self.chance.sample(rows, 30) + [rows[40]] * 30
        self.chance.shuffle(rows)
        return rows

    def page_files(self, histories: list[dict]) -> list[dict]:
        documents = make_edge_case_documents() + [
            render_page_xml(page(page_id, self.history(5, _NEW_YEAR_EPOCHS[2])))
            for page_id in (300, 301, 301)
        ]
        for page_row in self.chance.sample(
            [page_row for page_row in histories if page_row["revision"]], 15
        ):
            existing_revisions = [
                {**rev, "contributor": None} if self.rarely(0.2) else rev
                for rev in filter(None, page_row["revision"][1:])
            ]
            documents.append(
                render_page_xml(
                    page(
                        page_row["id"],
                        existing_revisions + self.history(2, DUMP_TIME),
                        title="Redumped",
                    )
                )
            )
        file_names = [f"dump_{file_no:06d}" for file_no in range(1, len(documents))] + [
            "unnumbered.xml"
        ]
        return [
            {"file_name": name, "page_xml": xml}
            for name, xml in zip(file_names, documents)
        ]

    def dumps(self) -> list[dict]:
        def make_pages(first_id: int, count: int) -> list[dict]:
            return [
                page(
                    first_id + n,
                    self.history(self.chance.randint(0, 9), _NEW_YEAR_EPOCHS[1]),
                )
                for n in range(count)
            ]

        unclosed_lines = dump_lines(make_pages(430, 4))
        unclosed_lines.remove("  </page>")
        malformed_lines = [
            line for xml in make_edge_case_documents()[:15] for line in xml.split("\n")
        ]
        files = {
            "sound.xml": dump_lines(make_pages(400, 25)),
            "cut off.xml": dump_lines(make_pages(426, 3))[:-3],
            "unclosed.xml": unclosed_lines,
            "damaged.xml": malformed_lines,
            "stray.xml": [
                "  </page>",
                "    <revision>",
                "<page>",
                "  <page>",
                "  </page>",
                "  </page>",
                "",
                "  <page>",
            ],
            "no pages.xml": dump_lines([]),
        }
        rows = [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]
        self.chance.shuffle(rows)
        return rows

    def verdicts(self) -> list[dict]:
        decision_epochs = [
            DUMP_TIME,
            DUMP_TIME + 900,
            DUMP_TIME + 2_001_000,
            FEED_END_TIME - 8000,
        ]
        return [
            {
                "verdict_id": verdict_id,
                "contributor": self.chance.choice(
                    [BOT_NAME, BOT_NAME, "nobody", *_NAMES, *_IP_ADDRESSES]
                ),
                "decided_at": epoch_to_datetime(self.chance.choice(decision_epochs)),
                "is_bad": self.chance.choice([True, True, False, None]),
            }
            for verdict_id in range(60)
        ]
