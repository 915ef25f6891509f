"""Parse holdings workbooks into Spark rows on the executors, one file at a time."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotwise.operators.skew import ensure_min_parallelism
from lotwise.sinks.files import list_input_files
from lotwise.sources import xlsx
from lotwise.workspace import materialize

UPLOAD_FIELDS = pa.schema({"upload_id": pa.int64(), "portfolio_id": pa.int64()})
STATUS_FIELDS = pa.schema(
    {"uploaded_at": pa.timestamp("us"), "file_name": pa.string(), "reason": pa.string()}
)
CELL_FIELDS = pa.schema(
    {
        "sheet": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "header": pa.string(),
        "value": pa.string(),
        "is_number": pa.bool_(),
        "is_leftmost": pa.bool_(),
    }
)
DECODED_SCHEMA = pa.schema([*UPLOAD_FIELDS, *STATUS_FIELDS, *CELL_FIELDS])

ZIP_SIGNATURE = b"PK"
ROWS_PER_BATCH = 20_000

# Files must be named `<portfolio_id>.xlsx`, or `portfolio-<portfolio_id>` followed by a separator and any suffix.
# A numeric prefix is not enough: it could be a year or a day, which would assign holdings to the wrong investor.
BARE_ID_PATTERN = r"\A([0-9]+)[.][A-Za-z]+\z"
LABELLED_ID_PATTERN = r"(?i)\Aportfolio-([0-9]+)(?![._-][0-9])[._ -]"

# Matches an eight-digit date in the years 2000-2099, with the year first or last.
COMPACT_DATE_PATTERN = (
    r"\A(20[0-9]{2}[01][0-9][0-3][0-9]|[0-3][0-9][0-3][0-9]20[0-9]{2})[.]"
)


@dataclass(frozen=True)
class ScannedWorkbooks:
    """Scan result: `uploads` has one row per file, with a `reason` if unreadable; `cells` has the parsed cells."""

    uploads: DataFrame
    cells: DataFrame

    @classmethod
    def of(cls, decoded_df: DataFrame) -> "ScannedWorkbooks":
        """Split the output of `decode_workbooks` into status rows and cell rows."""
        return cls(
            uploads=decoded_df.where(col("sheet").isNull()).select(
                *UPLOAD_FIELDS.names, *STATUS_FIELDS.names
            ),
            cells=decoded_df.where(col("sheet").isNotNull()).select(
                *UPLOAD_FIELDS.names, *CELL_FIELDS.names
            ),
        )

    @property
    def readable(self) -> DataFrame:
        """Successfully parsed uploads, including those with no data rows."""
        return self.uploads.where(col("reason").isNull())

    @property
    def unreadable(self) -> DataFrame:
        """Rejected uploads: empty, corrupt, not xlsx, or missing a portfolio ID."""
        return self.uploads.where(col("reason").isNotNull())


def read_workbook_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files under `input_dir` into the uploads schema, using the modification time as `uploaded_at`.

    `uploaded_at` is null for empty files, and `portfolio_id` is null if it cannot be parsed from the file name.
    As usual in Spark, names starting with a dot or an underscore are ignored.
    """
    files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    # Spark lists zero-byte files but returns no rows for them.
    scanned_paths = files.select(_strip_uri_scheme("_metadata.file_path").alias("path"))
    empty_files = (
        list_input_files(files)
        .select(_strip_uri_scheme("path").alias("path"))
        .join(scanned_paths, "path", "left_anti")
    )
    empty_files = empty_files.select(
        url_decode(replace("path", lit("+"), lit("%2B"))).alias("path")
    )

    file_name = substring_index("path", "/", -1)
    bare_id, labelled_id = (
        regexp_extract(file_name, pattern, 1).try_cast("bigint")
        for pattern in (BARE_ID_PATTERN, LABELLED_ID_PATTERN)
    )
    return files.unionByName(empty_files, allowMissingColumns=True).select(
        xxhash64("path", "modificationTime").alias("upload_id"),
        when(
            ~file_name.rlike(COMPACT_DATE_PATTERN), coalesce(bare_id, labelled_id)
        ).alias("portfolio_id"),
        convert_timezone(
            None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
        ).alias("uploaded_at"),
        file_name.alias("file_name"),
        "content",
    )


def scan_workbooks(
    uploads: DataFrame, headers: Collection[str] | None = None
) -> ScannedWorkbooks:
    """Run `decode_workbooks` and materialize the result for reuse."""
    return ScannedWorkbooks.of(materialize(decode_workbooks(uploads, headers)))


def decode_workbooks(
    uploads: DataFrame, headers: Collection[str] | None = None
) -> DataFrame:
    """Return one status row per upload, plus one row per non-empty cell below row 1 with its column header.

    `is_leftmost` flags cells in the first column with a given header. If `headers` is set, only the first column for
    each listed header is kept; the rest are pruned inside the task.
    """
    files = ensure_min_parallelism(
        uploads.select(*UPLOAD_FIELDS.names, "uploaded_at", "file_name", "content")
    )
    schema = from_arrow_schema(DECODED_SCHEMA, prefer_timestamp_ntz=True)
    return files.mapInArrow(lambda batches: _decode(batches, headers), schema)


def _strip_uri_scheme(uri_col: str) -> Column:
    return regexp_replace(uri_col, r"\A[^/]*/+", "/")


def _decode(
    batches: Iterator[pa.RecordBatch], headers: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    """Yield the cells of each upload that parses completely, and one status row for every upload."""
    for batch in batches:
        statuses = batch.drop_columns("content").to_pylist()
        for status, content in zip(statuses, batch["content"]):
            cell_batches, status["reason"] = _decode_file(
                status, content.as_py(), headers
            )
            yield from cell_batches
        yield pa.RecordBatch.from_pylist(statuses, DECODED_SCHEMA)


def _decode_file(
    upload: dict, content: bytes | None, headers: Collection[str] | None
) -> tuple[list[pa.RecordBatch], str | None]:
    if not content:
        return [], "no_content"
    if not content.startswith(ZIP_SIGNATURE):
        return [], "not_xlsx"
    if upload["portfolio_id"] is None:
        return [], "no_portfolio_id"
    try:
        cells = _iter_cells_with_headers(content, headers)
        batches = []
        while chunk := list(islice(cells, ROWS_PER_BATCH)):
            batches.append(_build_cell_batch(upload, chunk))
        return batches, None
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt archive can fail in the zip, compression or XML layer, each with its own exception types.
        return [], f"damaged: {type(error).__name__}: {error}"


def _iter_cells_with_headers(
    content: bytes, headers: Collection[str] | None
) -> Iterator[tuple]:
    for sheet, cells in xlsx.read_sheets(content):
        header_by_col: dict[int, str] = {}
        first_col_by_header: dict[str, int] = {}
        for row_no, col_no, text, is_number in cells:
            if row_no == 1:
                header_by_col[col_no], first_col_by_header[text] = text, min(
                    col_no, first_col_by_header.get(text, col_no)
                )
                continue
            header = header_by_col.get(col_no)
            is_leftmost = first_col_by_header.get(header) == col_no
            if headers is None or (is_leftmost and header in headers):
                yield sheet, row_no, col_no, header, text, is_number, is_leftmost


def _build_cell_batch(upload: dict, cells: list[tuple]) -> pa.RecordBatch:
    columns = [
        *(
            pa.repeat(pa.scalar(upload[field.name], field.type), len(cells))
            for field in UPLOAD_FIELDS
        ),
        *(pa.nulls(len(cells), field.type) for field in STATUS_FIELDS),
        *(
            pa.array(values, field.type)
            for values, field in zip(zip(*cells), CELL_FIELDS)
        ),
    ]
    return pa.record_batch(columns, schema=DECODED_SCHEMA)
