"""Read the first sheet of an Office Open XML (XLSX) workbook, converting date cells to timestamps."""

import io
import posixpath
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Ids of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}

# Matches quoted text, escaped and padding characters, colours, conditions and locales in a format code.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ELAPSED_TIME_PATTERN = re.compile(r"\[(h+|m+|s+)\]")

# Epoch of each date system. The 1900 system counts a nonexistent 29 February 1900, so earlier serials are off by one.
_EPOCHS = {1900: datetime(1899, 12, 30), 1904: datetime(1904, 1, 1)}
_FALSE_LEAP_DAY = 60


def _is_date_format(format_code: str) -> bool:
    code = format_code.lower()
    return not _ELAPSED_TIME_PATTERN.search(code) and any(
        letter in _FORMAT_LITERAL_PATTERN.sub("", code) for letter in "ymdhs"
    )


def _find_date_style_ids(styles: Element) -> set[str]:
    """Return the ids of the cell styles that use a date or time format."""
    custom = {
        int(f.get("numFmtId", -1)): f.get("formatCode", "")
        for f in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    date_fmt_ids = _DATE_FORMAT_IDS - set(custom) | {
        fmt_id for fmt_id, code in custom.items() if _is_date_format(code)
    }
    return {
        str(style_id)
        for style_id, fmt_id in enumerate(format_ids)
        if fmt_id in date_fmt_ids
    }


def _extract_rich_text(element: Element) -> str:
    return "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )


@dataclass(frozen=True)
class _CellReader:
    shared_strings: list[str]
    date_styles: set[str]
    date_system: int

    def _time(self, serial: str) -> str:
        """Format a date serial as a timestamp to the nearest second. Invalid or out-of-range values are unchanged."""
        try:
            days = float(serial) + (
                self.date_system == 1900 and float(serial) < _FALSE_LEAP_DAY
            )
            return (
                _EPOCHS[self.date_system] + timedelta(seconds=round(days * 86_400))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return serial

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(cell.tag[:-1] + "v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_rich_text, cell))
        if not value:
            return None
        if cell_type == "s":
            return self.shared_strings[int(value)]
        if cell_type == "b":
            return "true" if value == "1" else "false"
        if cell_type == "d":
            return value[:19].replace("T", " ")
        return (
            self._time(value)
            if cell_type == "n" and cell.get("s", "0") in self.date_styles
            else value
        )

    def row(self, row: Element) -> list[str | None]:
        """Parse a row. The XML omits empty cells, so values are positioned by cell reference (such as ``C7``)."""
        values = []
        for cell in row:
            column_number = 0
            for letter in cell.get("r", "").rstrip("0123456789")[:3]:
                column_number = column_number * 26 + ord(letter) - ord("A") + 1
            values += [None] * (column_number - 1 - len(values))
            values.append(self._text(cell))
        return values


def read_workbook(content: bytes) -> tuple[list[list[str | None]], int]:
    """Return the first sheet's rows as strings (dates as ``yyyy-MM-dd HH:mm:ss``) and the workbook's date system."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(name: str, optional: bool = False) -> Element:
            path = posixpath.join("/xl", name).lstrip("/")
            is_missing = optional and path not in archive.namelist()
            return (
                Element("absent")
                if is_missing
                else ElementTree.fromstring(archive.read(path))
            )

        workbook = read_part("workbook.xml")
        (rel_id,) = (
            value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
            if name.endswith("}id")
        )
        targets = {
            rel.get("Id"): rel.get("Target", "")
            for rel in read_part("_rels/workbook.xml.rels")
        }
        is_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in workbook.iterfind("{*}workbookPr")
        )
        reader = _CellReader(
            list(
                map(_extract_rich_text, read_part("sharedStrings.xml", optional=True))
            ),
            _find_date_style_ids(read_part("styles.xml", optional=True)),
            1904 if is_1904 else 1900,
        )
        return (
            list(
                map(
                    reader.row,
                    read_part(targets[rel_id]).iterfind("{*}sheetData/{*}row"),
                )
            ),
            reader.date_system,
        )
