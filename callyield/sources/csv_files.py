"""Read and write RFC 4180 CSV files with a header, preserving any text across a round trip.

Spark's CSV reader cannot split a file with multiline values, and an unclosed quote consumes the
records that follow it. Instead, tasks here split byte ranges into records, and `split_record`
validates them against the same grammar as records read from a table.
"""

import csv
import io
import re
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from callyield.functions.csv_text import (
    FIELD_PATTERN,
    UNCLOSED_FIELD_PATTERN,
    field_value,
    split_record,
)
from callyield.session import distribute_package
from callyield.sources.filesystem import HadoopPath, resolve_arrow_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If this is unset, NUL is treated as an escape character and dropped from the text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_RECORDS_PER_BATCH = 1024
_CLOSED_FIELD_PATTERN = re.compile(f"(?:{FIELD_PATTERN}),".encode())
_LAST_FIELD_PATTERN = re.compile(
    rf"(?:{FIELD_PATTERN})(?:\r?\n)?|(?P<open>{UNCLOSED_FIELD_PATTERN})".encode()
)


class _FileSplit(NamedTuple):
    """A file's records that begin in the byte range [start, end), where `start` begins a line."""

    path: str
    start: int
    end: int


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the folder at `path` with a flat DataFrame as CSV, one file per task."""
    df.write.csv(path, mode="overwrite", emptyValue="", **_CSV_OPTIONS)


def _open_buffered(path: str) -> io.BufferedReader:
    fs, fs_path = resolve_arrow_path(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 1024 * 1024)


def _consume_and_validate_record(
    line: bytes, file: io.BufferedReader, n_columns: int
) -> bool:
    """Consume the record starting with `line`; return whether it has `n_columns` valid fields."""
    n_fields = 1
    while True:
        offset = 0
        while closed_field := _CLOSED_FIELD_PATTERN.match(line, offset):
            n_fields = n_fields + 1
            offset = closed_field.end()
        last_field = _LAST_FIELD_PATTERN.fullmatch(line, offset)
        if not last_field or not last_field["open"] or n_fields > n_columns:
            return bool(last_field) and n_fields == n_columns
        if (line := b'"' + file.readline()) == b'"':
            return False


def _iter_records(split: _FileSplit, n_columns: int) -> Iterator[bytes]:
    """Yield a split's records with line endings. A malformed record ends after its first line."""
    with _open_buffered(split.path) as file:
        position = file.seek(split.start)
        while position < split.end and (record := file.readline()):
            if record.count(b'"') % 2:
                is_valid = _consume_and_validate_record(record, file, n_columns)
                length = file.tell() - position if is_valid else len(record)
                file.seek(position)
                record = file.read(length)
            position += len(record)
            yield record


def _guess_split_bounds(split: _FileSplit, n_columns: int) -> dict:
    """Return an unaligned split's record bounds, assuming its first full line starts a record."""
    with _open_buffered(split.path) as file:
        start = split.start and file.seek(split.start - 1) + len(file.readline())
    end = start + sum(map(len, _iter_records(split._replace(start=start), n_columns)))
    return {"start": start, "end": end}


def _parallelize_splits(spark: SparkSession, splits: list[_FileSplit]) -> DataFrame:
    table = pa.Table.from_pylist(
        [split._asdict() | {"n": i} for i, split in enumerate(splits)]
    )
    return spark.createDataFrame(table).repartitionById(
        len(splits), col("n").cast("int")
    )


def _iter_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, _FileSplit]]:
    return (
        (row.pop("n"), _FileSplit(**row))
        for batch in batches
        for row in batch.to_pylist()
    )


def _align_splits(
    spark: SparkSession, splits: list[_FileSplit], n_columns: int
) -> list[_FileSplit]:
    """Align the start of each split with the end of the previous split's last record.

    Splits are scanned in parallel, assuming that their first full line starts a record. A split is
    rescanned only if that assumption fails because its boundary fell inside a multiline value.
    """

    def scan_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, split in _iter_splits(batches):
            yield pa.RecordBatch.from_pylist(
                [{"n": i} | _guess_split_bounds(split, n_columns)]
            )

    splits = list(splits)
    non_final_indices = {
        i for i, (a, b) in enumerate(pairwise(splits)) if a.path == b.path
    }
    pending = sorted(non_final_indices)
    while pending:
        splits_df = _parallelize_splits(spark, [splits[i] for i in pending])
        results = sorted(
            splits_df.mapInArrow(
                scan_bounds, "n bigint, start bigint, end bigint"
            ).collect()
        )
        for i, bounds in zip(pending, results):
            splits[i] = splits[i]._replace(start=bounds.start)
        new_starts = {
            i + 1: b.end
            for i, b in zip(pending, results)
            if splits[i + 1].start != b.end
        }
        for i, start in new_starts.items():
            splits[i] = splits[i]._replace(start=start)
        pending = sorted(non_final_indices & new_starts.keys())
    return splits


def _list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size of each non-empty data file at `path`, which may be a file or a folder."""
    full_path = str(HadoopPath(spark, path))
    fs, fs_path = resolve_arrow_path(full_path)
    file_infos = [fs.get_file_info(fs_path)]
    if not file_infos[0].is_file:
        entries = fs.get_file_info(FileSelector(fs_path))
        file_infos = [
            info for info in entries if not info.base_name.startswith(("_", "."))
        ]
    sizes = {
        full_path + info.path[len(fs_path) :]: info.size
        for info in file_infos
        if info.size
    }
    if not sizes:
        raise FileNotFoundError(f"There is no CSV file with a header at {path}")
    return dict(sorted(sizes.items()))


def _parse_header(line: bytes) -> list[str]:
    return next(csv.reader([line.decode("utf-8-sig", "replace")]))


def read_csv(
    spark: SparkSession, path: str, bytes_per_task: int = 128 * 1024 * 1024
) -> DataFrame:
    """Read CSV columns as strings, with a `well_formed` flag for records that match the header.

    `path` is an uncompressed file, or a folder of such files with identical headers. Empty fields
    and all fields of a malformed record are null, and an unnamed leading column is dropped. After
    a malformed record, reading resumes at the next line. Empty lines are skipped.
    """
    distribute_package(spark)
    splits = [
        _FileSplit(file_path, start, start + bytes_per_task)
        for file_path, size in _list_file_sizes(spark, path).items()
        for start in range(0, size, bytes_per_task)
    ]
    with _open_buffered(splits[0].path) as first_file:
        header = _parse_header(first_file.readline())

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, split in _iter_splits(batches):
            records = _iter_records(split, len(header))
            if split.start == 0 and _parse_header(next(records)) != header:
                raise ValueError(
                    f"{split.path} has another header than the files next to it"
                )
            for chunk in batched(records, _RECORDS_PER_BATCH):
                stripped = (
                    record.removesuffix(b"\n").removesuffix(b"\r") for record in chunk
                )
                decoded = [
                    record.decode(errors="replace") for record in stripped if record
                ]
                yield pa.record_batch({"text": pa.array(decoded, pa.string())})

    records_df = _parallelize_splits(
        spark, _align_splits(spark, splits, len(header))
    ).mapInArrow(read_splits, "text string")
    fields = col("fields")
    column_indices = range(0 if header[0] else 1, len(header))
    return (
        records_df.select(split_record(col("text"), len(header)).alias("fields"))
        .select(transform(fields, field_value).alias("fields"))
        .selectExpr(*(f"fields[{i}]" for i in column_indices), "fields IS NOT NULL")
        .toDF(*(header[i] for i in column_indices), "well_formed")
    )
