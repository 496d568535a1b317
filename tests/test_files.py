"""Tests for file ingestion. All files here, including the corrupt ones, are synthetic."""

import csv
import io
import json
import random
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

import pandas as pd
import pytest

from slatewise.plans import uploads
from slatewise.sources import files, sheets
from slatewise.sources.decoders import UnreadableSheetError, decode
from slatewise.sources.tables import RAW_TABLES, read_table
from slatewise.sources.versions import read_published
from tests.support import assert_same_rows, settings

SHEET = pd.DataFrame(
    {
        "notes": ['a, "b"\n\tc', None, " é "],
        "fee": ["1.5", "free", None],
        "id": [2**60 + 1, 2, 3],
        "start": ["2024-01-02 03:04:05", "tbd", None],
    }
)
SCHEMA = "id bigint, fee double, start timestamp_ntz, notes string, absent int"
EXPECTED_RECORDS = [
    (2**60 + 1, 1.5, datetime(2024, 1, 2, 3, 4, 5), 'a, "b"\n\tc', None),
    (2, None, None, None, None),
    (3, None, None, " é ", None),
]


def workbook(pdf, date1904=0):
    """Build an XLSX workbook whose first sheet is not the first one in the archive. Tuples are (number, style index)."""
    shared_strings, rows = [], []
    for row_no, record in enumerate([pdf.columns, *pdf.to_numpy(object)], 1):
        cells = []
        for letter, value in zip("ABCDEFGH", record):
            if isinstance(value, str):
                cells.append(
                    f'<c r="{letter}{row_no}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(
                    f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
                )
            elif isinstance(value, tuple):
                cells.append(
                    f'<c r="{letter}{row_no}" s="{value[1]}"><v>{value[0]}</v></c>'
                )
            elif value is not None:
                cells.append(f'<c r="{letter}{row_no}"><v>{value}</v></c>')
        rows.append(f"<row>{''.join(cells)}</row>")
    parts = {
        "workbook.xml": (
            f'<workbook xmlns:r="r"><workbookPr date1904="{date1904}"/>'
            '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "styles.xml": (
            '<styleSheet xmlns="m"><numFmts><numFmt numFmtId="164" formatCode="[Red]0.0 &quot;days&quot;"/>'
            '<numFmt numFmtId="165" formatCode="D.M.YY H:MM"/></numFmts>'
            '<cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
        "_rels/workbook.xml.rels": '<R><R Id="a" Target="sheet1.xml"/><R Id="b" Target="/xl/sheet2.xml"/></R>',
        "sheet1.xml": '<worksheet xmlns="m"><sheetData/></worksheet>',
        "sheet2.xml": f'<worksheet xmlns="m"><sheetData>{"".join(rows)}</sheetData></worksheet>',
        "sharedStrings.xml": f'<sst xmlns="m">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


ENCODED_FILES = {
    "comma.CSV": SHEET.to_csv(index=False, lineterminator="\r\n").encode("utf-8-sig"),
    "tab.v2.tsv": SHEET.to_csv(index=False, sep="\t").encode(),
    "records.json": SHEET.to_json(orient="records", indent=1).encode(),
    "columns.json": SHEET.iloc[::-1].to_json(orient="columns").encode(),
    "table.parquet": SHEET.to_parquet(index=False),
    "book.xlsx": workbook(SHEET),
}
CORRUPT_FILES = {
    f"cut_{name}": ENCODED_FILES[name][:-20]
    for name in ("records.json", "table.parquet", "book.xlsx")
} | {
    "open_quote.csv": b'id\n"1',
    "empty.csv": b"",
    "notes.txt": b"id\n1\n",
}


@pytest.fixture
def landing(tmp_path):
    for name, content in (ENCODED_FILES | CORRUPT_FILES).items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


@pytest.fixture
def uploaded(table, tmp_path_factory):
    """Return a factory that writes a data directory with one contest and (file id, name, arrival day, bytes) uploads."""

    def make_data_dir(*upload_specs):
        data_dir = tmp_path_factory.mktemp("uploads")
        rows = [
            (file_id, f"inbox/{name}", datetime(2024, 1, day), content)
            for file_id, name, day, content in upload_specs
        ]
        table(RAW_TABLES["uploaded_files"].schema, rows).write.parquet(
            f"{data_dir}/uploaded_files.parquet"
        )
        variants = [("a", 1), (None, 5), ("b", 5), ("a", None)]
        contest_rows = [
            (99, sport, *[None] * 4, entries, None, None) for sport, entries in variants
        ]
        table(RAW_TABLES["contests"].schema, contest_rows).write.parquet(
            f"{data_dir}/contests.parquet"
        )
        return str(data_dir)

    return make_data_dir


def test_all_formats_load_same_records_and_corrupt_files_are_skipped(spark, landing):
    loaded_df = files.load_sheets(spark, landing, SCHEMA).drop("file_path")
    assert_same_rows(
        loaded_df,
        [(row_no, *record) for row_no, record in enumerate(EXPECTED_RECORDS, 1)]
        * len(ENCODED_FILES),
    )


@pytest.mark.parametrize("name", ENCODED_FILES)
def test_loads_single_file_with_inferred_schema(spark, landing, name):
    loaded_df = files.load(spark, name, base_dir=landing).select("id", "notes")
    assert_same_rows(loaded_df, SHEET[["id", "notes"]].values.tolist())


def test_csv_decoding_matches_standard_library():
    rng = random.Random(0)
    tokens = ["a", "é", "b", ",", ",", '"', '""', '"x,\n"', "\n", "\r\n"]
    for _ in range(3_000):
        text = "".join(rng.choices(tokens, k=rng.randint(1, 14)))
        try:
            header, *rows = filter(
                None, csv.reader(io.StringIO(text, newline=""), strict=True)
            )
            if any(len(row) > len(header) for row in rows):
                raise ValueError
        except (csv.Error, ValueError):
            with pytest.raises(UnreadableSheetError):
                decode(text.encode(), ".csv")
            continue
        column_names = list(filter(None, dict.fromkeys(header)))
        expected = [
            [
                [*row, *[""] * len(header)][header.index(name)] or None
                for name in column_names
            ]
            for row in rows
        ]
        sheet = decode(text.encode(rng.choice(["utf-8", "utf-8-sig"])), ".csv")
        assert (sheet.header, sheet.records().to_pylist()) == (
            column_names,
            expected,
        ), text


def test_typed_parquet_columns_decode_to_strings():
    typed_pdf = pd.DataFrame(
        {
            "fee": [5.0, float("nan")],
            "at": [datetime(2024, 1, 2, 3, 4, 50), None],
            "tags": [[1], []],
        }
    )
    expected = [["5.0", "2024-01-02 03:04:50", "[1]"], [None, None, "[]"]]
    assert (
        decode(typed_pdf.to_parquet(index=False), ".parquet").records().to_pylist()
        == expected
    )


def test_excel_dates_load_as_timestamps_in_1900_and_1904_systems(spark, tmp_path):
    for date1904, serial_date in ((0, 45_292), (1, 43_830)):
        cells = pd.DataFrame(
            {
                "span": [(45_292.5, 1)],
                "day": [(serial_date, 2)],
                "moment": [(serial_date + 0.5000115, 3)],
            }
        )
        (tmp_path / f"{date1904}.xlsx").write_bytes(workbook(cells, date1904))
    record = (45_292.5, datetime(2024, 1, 1), datetime(2024, 1, 1, 12, 0, 1))
    assert_same_rows(files.load(spark, str(tmp_path), "xlsx"), [record] * 2)
    explicit_schema_df = files.load_workbooks(
        spark, str(tmp_path), "span double, day timestamp_ntz, moment timestamp_ntz"
    )
    assert_same_rows(
        explicit_schema_df.drop("file_path", "row_no"),
        [(1900, *record), (1904, *record)],
    )


def test_loads_directory_with_mixed_json_layouts(spark, tmp_path):
    for name in ("records.json", "columns.json"):
        (tmp_path / name).write_bytes(ENCODED_FILES[name])
    assert_same_rows(
        files.load(spark, str(tmp_path), "json", SCHEMA), EXPECTED_RECORDS * 2
    )


def test_raw_csv_table_is_splittable(spark, tmp_path):
    (tmp_path / "contests.csv").write_text(
        "contest_id,sport\n" + "".join(f"{n},golf\n" for n in range(2_000))
    )
    with settings(
        spark,
        {
            "spark.slatewise.oneLineRecords": True,
            "spark.sql.files.maxPartitionBytes": 4_000,
        },
    ):
        contests_df = read_table(spark, str(tmp_path), "contests").select(
            "contest_id", "sport"
        )
        assert contests_df.rdd.getNumPartitions() > 3
        assert_same_rows(contests_df, [(n, "golf") for n in range(2_000)])


def test_resolves_datasets_by_name(spark, landing):
    assert "notes" not in files.list_datasets(spark, landing)
    assert files.load_dataset(spark, landing, "tab.v2").count() == 3
    assert list(
        files.load_tables(spark, ["table.parquet", "comma.CSV"], base_dir=landing)
    ) == ["table", "comma"]
    assert files.load(spark, f"{landing}/notes.txt", file_format="csv").first().id == 1


def test_builds_catalog_from_landing_directory(spark, landing):
    catalog_df = sheets.catalog(files.read_landed_files(spark, landing)).drop("file_id")
    assert_same_rows(
        catalog_df, [(name.rsplit(".", 1)[0], 3, 4, 1, 3) for name in ENCODED_FILES]
    )


def test_load_raises_on_missing_unsupported_or_corrupt_file(spark, landing):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        files.load(spark, f"{landing}/nowhere.csv")
    with pytest.raises(ValueError, match="txt"):
        files.load(spark, f"{landing}/notes.txt")
    with pytest.raises(ValueError, match="unreadable"):
        files.load(spark, f"{landing}/cut_book.xlsx")


def test_catalog_uses_latest_file_per_dataset_name(spark, uploaded):
    long_csv = "a,b,c\n" + "1,2.5,\n" * 2_400 + "word,1e3,\n"
    data_dir = uploaded(
        (1, "long.json", 1, b"[]"),
        (2, "long.csv", 1, long_csv.encode()),
        (3, "long.txt", 1, b"x"),
        (4, "lost.csv", 1, b"a\n1\n"),
        (5, "lost.xlsx", 1, b"PK"),
        (6, "bare.tsv", 1, b"a\tb\n"),
    )
    assert_same_rows(
        uploads.dataset_catalog(spark, data_dir),
        [("long", 2, 2_401, 3, 2, 1), ("bare", 6, 0, 2, 2, 0)],
    )
    assert sheets.load_catalog_dataset(
        read_table(spark, data_dir, "uploaded_files"), "long"
    ).dtypes[1] == ("b", "double")
    types_df = uploads.infer_upload_types(spark, data_dir).drop("n_rows", "n_missing")
    expected = [
        (2, "a", False, "string"),
        (2, "b", False, "float"),
        (2, "c", True, None),
        (4, "a", False, "integer"),
    ]
    assert_same_rows(types_df, expected)


def make_contest_sheet(contest_ids, entry_fee):
    records = [
        {
            "contest_id": n,
            "contest_type": "x",
            "entry_fee": entry_fee,
            "prize_pool": None,
        }
        for n in contest_ids
    ]
    return json.dumps(records).encode()


def test_upload_merge_is_idempotent_and_order_independent(spark, uploaded, tmp_path):
    newer_dir = uploaded((1, "a.json", 9, make_contest_sheet(range(10), 1)))
    older_dir = uploaded(
        (2, "b.json", 1, make_contest_sheet(range(5, 15), 2)),
        (3, "short.json", 20, make_contest_sheet(range(9), 3)),
        (4, "twice.json", 20, make_contest_sheet([*range(10), 0], 4)),
        (5, "wordy.json", 20, make_contest_sheet(range(10), "free")),
        (6, "gap.json", 20, make_contest_sheet([*range(10), None], 6)),
    )
    for data_dir in (newer_dir, older_dir, older_dir):
        merged_df = uploads.merge_contest_uploads(
            spark, data_dir, output_dir=str(tmp_path)
        )
    expected = (
        [(n, None, 1, 1) for n in range(10)]
        + [(n, None, 2, 2) for n in range(10, 15)]
        + [(99, "b", None, None)]
    )
    assert_same_rows(
        merged_df.select("contest_id", "sport", "entry_fee", "source_file_id"), expected
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/quarantined_files").select(
            "file_id", "failed_checks"
        ),
        [
            (3, ["min_rows"]),
            (4, ["unique: contest_id"]),
            (5, ["column_type: entry_fee"]),
            (6, ["unique: contest_id"]),
        ],
    )


def test_sample_uploads_match_pandas_readers(spark, data_dir, tmp_path):
    readers = {
        "csv": pd.read_csv,
        "tsv": lambda source: pd.read_csv(source, sep="\t"),
        "json": lambda source: pd.read_json(source).sort_index(),
        "parquet": pd.read_parquet,
    }
    loaded_pdf = uploads.load_uploaded_files(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    skipped_ids = {
        row.file_id
        for row in read_published(spark, f"{tmp_path}/skipped_files").collect()
    }
    for file in pd.read_parquet(f"{data_dir}/uploaded_files.parquet").itertuples():
        suffix = file.file_path.lower().rsplit(".")[-1]
        rows = loaded_pdf[loaded_pdf.file_id == file.file_id].sort_values("row_no")
        if file.file_id in skipped_ids:
            assert rows.empty
        elif suffix in readers:
            sheet = readers[suffix](io.BytesIO(file.content)).reindex(
                columns=["contest_id", "entry_fee", "prize_pool"]
            )
            expected = sheet.apply(pd.to_numeric, errors="coerce").to_numpy(float)
            assert rows[sheet.columns].to_numpy(float) == pytest.approx(
                expected, nan_ok=True
            )
    assert 0 < len(skipped_ids) < loaded_pdf.file_id.nunique() / 4
