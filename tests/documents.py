"""Helpers for parsing rendered HTML reports."""

from xml.etree import ElementTree


def parse_report(html: str) -> tuple[str, dict[str, list[list[str]]]]:
    """Return the heading and the tables keyed by title, header row first. Coloured cells become `text|colour`."""
    document = ElementTree.fromstring(html)
    assert len(document.findall(".//style")) == 1
    body = document.find("body")
    tables = {
        title.text: [[_cell_text(cell) for cell in row] for row in table.iter("tr")]
        for title, table in zip(body.findall("h2"), body.findall("table"), strict=True)
    }
    return body.findtext("h1"), tables


def _cell_text(cell: ElementTree.Element) -> str:
    colour = cell.get("style", "").removeprefix("color: ").removesuffix(";")
    return (cell.text or "") + (f"|{colour}" if colour else "")
