"""CSV files of any size, read in parts by many tasks.

A part of a file may begin inside a quoted field, and only all the text before it
could tell.  So the first pass follows each part's lines for both cases, records
begun outside and inside a quoted field, and returns how the part ends in either.
Going through the parts in order then settles which case holds, and how many
records come before each part.  The second pass reads the records; one that
crosses the end of a part travels in pieces and is put together again.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight._shipping import ship_by_value
from tabsight.session import scratch_path
from tabsight.sources.uploads import NA_TOKENS

PARTS = "file string, start bigint, closed_after boolean, open_after boolean, closed_records bigint, open_records bigint, header string"
PIECES = "file string, record bigint, start bigint, fields array<string>, piece string"
TO_CLOSING_QUOTE = re.compile(r'[^"]*+(?:""[^"]*+)*+"')
NEVER_CLOSED = "a quoted field is never closed"


class CsvTable(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def left_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, if one was before it or not.

    A quote opens a field only as its first character, and a doubled one closes nothing.
    """
    if inside:
        at = 0
    elif line.startswith('"'):
        at = 1
    else:
        at = line.find(',"') + 2
        if at == 1:
            return False
    while closing := TO_CLOSING_QUOTE.match(line, at):
        at = line.find(',"', closing.end()) + 2
        if at == 1:
            return False
    return True


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """Each part in turn, with its lines."""
    def lines():
        for batch in batches:
            yield from zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), batch.column("value").to_pylist())

    rows = lines()
    now = next(rows, None)

    def of_part(key):
        nonlocal now
        while now and now[:2] == key:
            yield now[2]
            now = next(rows, None)

    while now:
        key = now[:2]
        yield *key, of_part(key)


def _blank(line: str) -> bool:
    return line in ("", "\r")


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each part ends, and how many records begin in it, if it begins outside a quoted field and if it begins inside one."""
    out = []
    for file, start, lines in _parts(batches):
        inside, records, header, headed = [False, True], [0, 0], [], start != 0
        for line in lines:
            for case in (0, 1):
                records[case] += not inside[case] and not _blank(line)
                if inside[case] or '"' in line:
                    inside[case] = left_open(line, inside[case])
            if not headed and (header or not _blank(line)):
                header.append(line)
                headed = not inside[0]
        out.append((file, start, *inside, *records, "\n".join(header) if header else None))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, (
        pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.string()))], [c.split()[0] for c in PARTS.split(", ")])


def _parsed(records: list[str]) -> list[list[str] | None]:
    """The fields of each record; None if it has a line break outside quotes that no reader accepts."""
    csv.field_size_limit(2**31 - 1)

    def fields(record: str) -> list[str] | None:
        try:
            return next(csv.reader([record]))
        except csv.Error:
            return None

    try:
        return list(csv.reader(records))
    except csv.Error:
        return [fields(r) for r in records]


def _read_parts(begins: dict, batch_bytes: int = 1 << 20):
    """A task's function that turns lines into records; ``begins`` tells whether a part begins inside a field, and its first record's number."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, pieces, size = [], [], 0

        def flush():
            fields = _parsed([r[3] for r in whole]) + [None] * len(pieces)
            rows = [r[:3] for r in whole] + [r[:3] for r in pieces]
            return pa.RecordBatch.from_arrays([
                *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))),
                pa.array(fields, pa.list_(pa.string())), pa.array([None if f is not None else r[3] for r, f in zip(whole + pieces, fields)], pa.string())], [c.split()[0] for c in PIECES.split(", ")])

        for file, start, lines in _parts(batches):
            inside, number = begins[file, start]
            held, number, complete = [], number - inside, not inside
            for line in lines:
                if not inside and _blank(line):
                    continue
                held.append(line)
                size += len(line)
                if inside or '"' in line:
                    inside = left_open(line, inside)
                if not inside:
                    (whole if complete else pieces).append((file, number, start, "\n".join(held)))
                    held, number, complete = [], number + 1, True
                if size > batch_bytes:
                    yield flush()
                    whole, pieces, size = [], [], 0
            if held:
                pieces.append((file, number, start, "\n".join(held)))
        yield flush()

    return read


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = pa.array(_parsed(batch.column("text").to_pylist()), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("record"), fields], ["file", "record", "fields"])


@contextmanager
def _read_by_all_cores(spark: SparkSession):
    """While this holds, a file of any size is cut into parts for all cores; none exceeds ``spark.sql.files.maxPartitionBytes``."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1024")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _settled(parts: list) -> dict:
    """Per part whether it begins inside a quoted field, and the number of its first record."""
    begins, file, inside, number = {}, None, False, 0
    for p in [*parts, None]:
        if p is None or p.file != file:
            if inside:
                raise ValueError(f"{file}: {NEVER_CLOSED}; it begins in record {number - 1}")
            file, inside, number = p and p.file, False, 0
        if p:
            begins[p.file, p.start] = inside, number
            inside, number = (p.open_after, number + p.open_records) if inside else (p.closed_after, number + p.closed_records)
    return begins


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> CsvTable:
    """The records of a CSV file, or of all files in a folder, as a sequential reader finds them.

    Files are UTF-8, with commas, double quotes (doubled inside quoted fields)
    and lines that end in LF or CRLF; quoted fields may hold line breaks.  Each
    file's first record names its columns, the same in all files.  Blank lines
    are no records.

    ``rows`` has ``file``, ``row_index`` (from 0 in each file, after the header)
    and the columns of ``schema``, found by name.  Fields that are missing,
    stand for a missing value (``NA_TOKENS``) or don't read as their column's
    type are null; texts are kept as written.  Records with more fields than the
    header, or with a bare carriage return outside quotes, are in ``rejected``
    (``file``, ``row_index`` and ``fields``, null in the second case) and leave a
    gap in the numbers.  A quote that is never closed raises a ValueError that names the
    record.  Empty files have no rows.

    The driver holds a few numbers for each part of a file, as it does to plan any scan.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    with _read_by_all_cores(spark):
        parts = sorted(lines.mapInArrow(_outline, PARTS).collect(), key=lambda p: (p.file, p.start))
        headers = {tuple(h.removeprefix("\ufeff") for h in _parsed([p.header])[0]) for p in parts if p.header is not None}
        if len(headers) > 1:
            raise ValueError(f"files have different headers: {sorted(headers)[:2]}")
        begins = spark.sparkContext.broadcast(_settled(parts))
        landed = scratch_path(spark, "csv_records")
        lines.mapInArrow(lambda batches: _read_parts(begins.value)(batches), PIECES).write.parquet(landed)
    begins.unpersist()

    records = spark.read.parquet(landed)
    crossing = records.where("fields is null and piece is not null").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "piece"))).alias("p"))
    crossing = crossing.select("file", "record", F.array_join("p.piece", "\n").alias("text")).mapInArrow(_joined, "file string, record bigint, fields array<string>")
    numbered = records.where("fields is not null").select("file", "record", "fields").union(crossing).where("record > 0").withColumn("row_index", F.col("record") - 1)

    header = [h.strip() for h in next(iter(headers), ())]
    if missing := [f.name for f in schema if f.name not in header] if headers else []:
        raise ValueError(f"columns missing from the header: {missing}")

    def typed(field: T.StructField):
        if not headers:
            return F.lit(None).cast(field.dataType).alias(field.name)
        text = F.get("fields", F.lit(header.index(field.name)))
        return F.when(~text.isin(*sorted(NA_TOKENS)), text).try_cast(field.dataType).alias(field.name)

    fits = F.col("fields").isNotNull() & (F.size("fields") <= len(header))
    return CsvTable(numbered.where(fits).select("file", "row_index", *map(typed, schema)), numbered.where(~fits).select("file", "row_index", "fields"))


ship_by_value(__name__)
