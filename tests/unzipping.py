"""Minimal in-memory reference reader for device archives, used to validate the Spark reader."""

import csv
import io
import zipfile
from pathlib import Path

import pyarrow.parquet as pq

from ridelens.schemas import DEVICE_COLUMNS


def read_archives(archives_path: Path) -> tuple[list[dict], list[str]]:
    """Read a Parquet table of archives and return the raw records and the names of unreadable archives."""
    records, unreadable_files = [], []
    for archive in pq.read_table(archives_path).to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(archive["zip_bytes"])) as zip_file:
                reader = csv.DictReader(
                    io.StringIO(
                        zip_file.read(zip_file.namelist()[0]).decode(), newline=""
                    )
                )
        except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
            reader = csv.DictReader([])
        if not set(map(str.upper, DEVICE_COLUMNS)) <= set(reader.fieldnames or []):
            unreadable_files.append(archive["file_name"])
            continue
        for row_number, row in enumerate(list(reader)[1:], start=1):
            fields = {name: row[name.upper()] or None for name in DEVICE_COLUMNS}
            records.append(
                {
                    "source_file": archive["file_name"],
                    "source_row": row_number,
                    **fields,
                }
            )
    return records, unreadable_files
