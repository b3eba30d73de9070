"""Reference implementation of the XML conversion rules, parsing one document at a time with ElementTree."""

import re
from datetime import datetime, timezone
from xml.etree import ElementTree

import pyarrow.parquet as pq

from editlife.sources.tables import table_path

_WHITE_SPACE = " \t\r\n"


class DocumentRejectedError(Exception):
    """Raised when a document fails validation. The message is the rejection reason."""


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def try_parse_xml(xml: str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None


def value(element: ElementTree.Element, path: str) -> str | None:
    text = element.findtext(path)
    return None if text is None else text.strip(_WHITE_SPACE)


def parse_integer(text: str | None, bits: int, reason: str) -> int | None:
    if text is not None and not (
        re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        raise DocumentRejectedError(reason)
    return None if text is None else int(text)


def parse_revision(element: ElementTree.Element) -> dict:
    timestamp = value(element, "timestamp")
    try:
        timestamp = (
            None
            if timestamp is None
            else datetime.strptime(timestamp, "%Y-%m-%dT%H:%M:%SZ").replace(
                tzinfo=timezone.utc
            )
        )
    except ValueError:
        raise DocumentRejectedError("bad_revision_field") from None
    return {
        "id": parse_integer(value(element, "id"), 64, "bad_revision_field"),
        "parentid": parse_integer(value(element, "parentid"), 64, "bad_revision_field"),
        "timestamp": timestamp,
        "contributor": {
            "ip": value(element, "contributor/ip"),
            "username": value(element, "contributor/username"),
        },
        "text": value(element, "text"),
    }


def parse_page(xml: str) -> dict | str:
    """Return the page as a nested dict, or the rejection reason if the document is invalid."""
    root = try_parse_xml(xml)
    if root is None or len(root.findall("page")) != 1:
        return "malformed" if xml.strip(_WHITE_SPACE) else "empty"
    page = root.find("page")
    try:
        return {
            "id": parse_integer(value(page, "id"), 64, "bad_page_field"),
            "ns": parse_integer(value(page, "ns"), 32, "bad_page_field"),
            "title": value(page, "title"),
            "revision": [
                parse_revision(element) for element in page.findall("revision")
            ],
        }
    except DocumentRejectedError as error:
        return str(error)


def parse_page_files(data_dir: str) -> dict[str, dict | str]:
    return {
        row["file_name"]: parse_page(row["page_xml"])
        for row in read_table_rows(data_dir, "page_files")
    }


def filter_valid_pages(parsed: dict[str, dict | str]) -> dict[str, dict]:
    return {
        file_name: page for file_name, page in parsed.items() if isinstance(page, dict)
    }


def get_revision_epoch(revision: dict) -> int | None:
    return revision["timestamp"] and int(revision["timestamp"].timestamp())


def flatten_revision(revision: dict) -> tuple:
    author = revision["contributor"]
    return (
        revision["id"],
        revision["parentid"],
        get_revision_epoch(revision),
        author["username"],
        author["ip"],
        revision["text"],
    )


def summarize_page(page: dict) -> tuple:
    """Return the page id, namespace, title, revision count and latest revision epoch."""
    epochs = [
        get_revision_epoch(revision)
        for revision in page["revision"]
        if revision["timestamp"]
    ]
    return (
        page["id"],
        page["ns"],
        page["title"],
        len(page["revision"]),
        max(epochs, default=None),
    )
