"""Read the cells of a single xlsx file. Used inside tasks because Spark has no built-in xlsx reader."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")

Cell = tuple[int, int, str, bool]


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Cell]]]:
    """Yield each sheet's display name and its non-empty cells as `(row_no, col_no, text, is_number)`."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook_part,) = (
            part
            for rel_type, part in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        )
        relationships = _read_relationships(archive, workbook_part)
        shared_strings = [
            _join_text_runs(item)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
            for item in _iter_elements(archive, part, "si")
        ]
        for sheet in _iter_elements(archive, workbook_part, "sheet"):
            (rel_id,) = (
                value for name, value in sheet.attrib.items() if name.endswith("}id")
            )
            yield _unescape(sheet.attrib["name"]), _iter_cells(
                archive, relationships[rel_id][1], shared_strings
            )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of `part` to its type and target path in the archive."""
    part_dir, part_name = posixpath.split(part)
    relationships = _iter_elements(
        archive, posixpath.join(part_dir, "_rels", f"{part_name}.rels"), "Relationship"
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(part_dir, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _iter_cells(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[Cell]:
    """Yield a sheet's non-empty cells. A row or cell without an `r` attribute takes the next position."""
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        namespace = row.tag.removesuffix("row")
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.findall(namespace + "c"):
            col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(namespace + "v", "")
            if cell_type == "inlineStr":
                text = "".join(map(_join_text_runs, cell.findall(namespace + "is")))
            else:
                text = (
                    shared_strings[int(raw_value)]
                    if cell_type == "s" and raw_value
                    else _unescape(raw_value)
                )
            if text:
                yield row_no, col_no, text, cell_type == "n"


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[Element]:
    """Stream the `tag_name` elements of a part, clearing each one after it is consumed to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag_name:
                yield element
                element.clear()


def _join_text_runs(item: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return "".join(_unescape(run.findtext(namespace + "t", "")) for run in runs)


def _unescape(text: str) -> str:
    """Decode `_xHHHH_` escapes, which represent UTF-16 code units."""
    if "_x" not in text:
        return text
    code_units = ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference (28 for `AB7`), or 0 if the reference is empty."""
    col_no = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no
