"""Decode the bytes of an uploaded sheet into Arrow string columns. Type casting is left to Spark."""

import json
import re
import zipfile
import zlib
from collections.abc import Sequence
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv

from slatewise.sources.workbooks import read_workbook

# Exceptions the parsing libraries raise when a file is truncated or does not match its extension.
_DECODE_ERRORS = (
    ValueError,
    LookupError,
    OSError,
    EOFError,
    RuntimeError,
    zlib.error,
    zipfile.BadZipFile,
    ElementTree.ParseError,
    pa.ArrowException,
)


class UnreadableSheetError(Exception):
    """Raised when the content cannot be parsed as a table in the specified format."""


class Sheet(NamedTuple):
    """A decoded table with one string column of length ``n_rows`` for each name in ``header``."""

    header: list
    columns: list[pa.Array]
    n_rows: int
    date_system: int | None = None

    def records(self) -> pa.Array:
        """Return one list of cells per row, with empty cells converted to null."""
        n_columns = len(self.columns)
        cells = pa.concat_arrays([pa.array([], pa.string()), *self.columns])
        row_major_indices = (
            np.arange(len(cells)).reshape(n_columns, self.n_rows).T.ravel()
        )
        is_empty = (
            pc.binary_length(cells).to_numpy(zero_copy_only=False)[row_major_indices]
            == 0
        )
        offsets = n_columns * np.arange(self.n_rows + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, cells.take(pa.array(row_major_indices, mask=is_empty))
        )


def _read_cells(content: bytes, separator: str, n_columns: int) -> pa.Table:
    """Parse non-blank lines into ``n_columns`` string columns. Short rows are padded; long rows raise an error."""
    padded_rows: dict[int, str] = {}

    def handle_invalid_row(row: csv.InvalidRow) -> str:
        padded_rows[row.number - 1] = row.text + separator * (
            n_columns - row.actual_columns
        )
        return "skip" if row.actual_columns < n_columns else "error"

    names = list(map(str, range(n_columns)))
    table = csv.read_csv(
        pa.BufferReader(content),
        csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(content) + 1
        ),
        csv.ParseOptions(
            delimiter=separator,
            newlines_in_values=True,
            invalid_row_handler=handle_invalid_row,
        ),
        csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
    )
    if not padded_rows:
        return table
    padded_table = _read_cells(
        "\n".join(["", *padded_rows.values()]).encode(), separator, n_columns
    )
    row_indices = np.concatenate(
        [
            np.delete(np.arange(len(table) + len(padded_rows)), list(padded_rows)),
            list(padded_rows),
        ]
    )
    return pa.concat_tables([table, padded_table]).take(np.argsort(row_indices))


def _decode_delimited(content: bytes, separator: str) -> Sheet:
    # Validate quoting first: Arrow's reader accepts unterminated quotes, which indicate a truncated file.
    cell_pattern = rf'(?:"(?:[^"]++|"")*+"|(?!")[^{separator}\r\n]*+)'
    text = content.decode("utf-8-sig").lstrip("\r\n")
    if not text or not re.fullmatch(
        rf"(?:{cell_pattern}[{separator}\r\n])*+{cell_pattern}", text
    ):
        raise ValueError("there is no header, or a quoted cell does not end properly")
    header_prefix = re.match(rf"(?:{cell_pattern}{separator})*+", text)[0]
    table = _read_cells(
        content, separator, len(re.findall(cell_pattern + separator, header_prefix)) + 1
    )
    columns = [column.combine_chunks() for column in table.columns]
    return Sheet(
        [column[0].as_py() for column in columns],
        [column[1:] for column in columns],
        len(table) - 1,
    )


def _json_value_to_string(value) -> str | None:
    if value is None or value != value:
        return None
    text = (
        json.dumps(value, default=str)
        if isinstance(value, bool | list | dict)
        else str(value)
    )
    return text if text.isascii() else text.encode(errors="replace").decode()


def _to_json_string_array(values: Sequence) -> pa.Array:
    return pa.array(map(_json_value_to_string, values), pa.string())


def _decode_json(content: bytes) -> Sheet:
    """Decode either an array of records or an object of columns that each map row indices to values."""
    document = json.loads(content.decode("utf-8-sig"), parse_int=str, parse_float=str)
    members = list(document.values()) if isinstance(document, dict) else document
    if not isinstance(members, list) or not all(
        isinstance(member, dict) for member in members
    ):
        raise ValueError("the document holds neither records nor columns")
    inner_keys = list(dict.fromkeys(key for member in members for key in member))
    if isinstance(document, list):
        columns = [
            _to_json_string_array([record.get(name) for record in members])
            for name in inner_keys
        ]
        return Sheet(
            list(map(_json_value_to_string, inner_keys)), columns, len(members)
        )
    row_indices = sorted(inner_keys, key=int)
    columns = [
        _to_json_string_array(list(map(column.get, row_indices))) for column in members
    ]
    return Sheet(list(map(_json_value_to_string, document)), columns, len(row_indices))


def _cast_to_string(column: pa.Array) -> pa.Array:
    """Cast a typed column to strings, matching how the other file formats represent its values."""
    if pa.types.is_nested(column.type):
        return _to_json_string_array(column.to_pylist())
    strings = column.cast(pa.string())
    if pa.types.is_floating(column.type):
        return pc.if_else(
            pc.is_nan(column),
            None,
            pc.replace_substring_regex(strings, r"^(-?\d+)$", r"\1.0"),
        )
    if pa.types.is_timestamp(column.type):
        return pc.replace_substring_regex(strings, r"\.0+$", "")
    return strings


def _decode_parquet(content: bytes) -> Sheet:
    table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
    return Sheet(
        table.column_names,
        [_cast_to_string(column.combine_chunks()) for column in table.columns],
        len(table),
    )


def _decode_workbook(content: bytes) -> Sheet:
    (header, *rows), date_system = read_workbook(content)
    columns = [
        [row[i] if i < len(row) else None for row in rows] for i in range(len(header))
    ]
    return Sheet(
        header,
        [pa.array(column, pa.string()) for column in columns],
        len(rows),
        date_system,
    )


DECODERS = {
    ".csv": lambda content: _decode_delimited(content, ","),
    ".tsv": lambda content: _decode_delimited(content, "\t"),
    ".json": _decode_json,
    ".parquet": _decode_parquet,
    ".xlsx": _decode_workbook,
}


def decode(content: bytes, suffix: str) -> Sheet:
    """Decode a sheet, dropping unnamed columns and keeping the first of any columns with duplicate names."""
    try:
        sheet = DECODERS[suffix](content)
    except _DECODE_ERRORS as error:
        raise UnreadableSheetError(ascii(error)) from error
    columns_by_name: dict[str, pa.Array] = {}
    for name, column in zip(sheet.header, sheet.columns):
        if name:
            columns_by_name.setdefault(name, column)
    return sheet._replace(
        header=list(columns_by_name), columns=list(columns_by_name.values())
    )
