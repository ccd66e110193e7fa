"""Export tables as files for consumers that use neither this library nor Spark.

The manifest, `<table>/current.json`, lists a table's `columns` and, for each format, its `files` relative to the
table's folder. Each export is written to a new folder and the manifest is replaced last, so readers always see one
complete export in both formats, even if the next export fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.files import list_folder, read_metadata, write_note
from blotter.workspace import materialize

MANIFEST_FILE = "current.json"

# Options per output format. By default, Spark's JSON writer drops null fields and microsecond precision.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "lineSep": "\n",
    },
}


class ExportStore:
    """A single-writer store that saves each table as both Parquet and JSON Lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the table has been exported."""
        return self._listing(name) is not None

    def read(self, name: str, file_format: str = "parquet") -> DataFrame:
        """Read the table in one format as an external consumer would, using the manifest's files and schema."""
        if (manifest := self._listing(name)) is None:
            raise FileNotFoundError(
                f"No table {name} has been delivered to {self.root}"
            )
        ddl = ", ".join(
            f"`{column['name']}` {column['type']}" for column in manifest["columns"]
        )
        reader = (
            self.spark.read.format(file_format)
            .schema(ddl)
            .options(mode="FAILFAST", **FORMAT_OPTIONS[file_format])
        )
        return reader.load(
            [f"{self.root}/{name}/{file}" for file in manifest["files"][file_format]]
        )

    def replace(
        self, name: str, rows: DataFrame, surrogate_key: str | None = None
    ) -> None:
        """Materialize `rows` once and export them in every format."""
        rows, export_id, files = materialize(rows), f"delivery-{uuid.uuid4().hex}", {}
        for file_format, options in FORMAT_OPTIONS.items():
            folder = f"{self.root}/{name}/{export_id}/{file_format}"
            rows.write.format(file_format).options(**options).save(folder)
            part_files = sorted(
                file
                for file in list_folder(self.spark, folder)
                if file.startswith("part-")
            )
            files[file_format] = [
                f"{export_id}/{file_format}/{part_file}" for part_file in part_files
            ]
        columns = [
            {"name": column, "type": data_type} for column, data_type in rows.dtypes
        ]
        manifest = {"delivery": export_id, "columns": columns, "files": files}
        write_note(self.spark, f"{self.root}/{name}/{MANIFEST_FILE}", manifest)

    def superseded(self, name: str) -> list[str]:
        """Return the folders of old and incomplete exports, which a retention policy may delete between runs."""
        folder = f"{self.root}/{name}"
        current_id = (self._listing(name) or {}).get("delivery")
        export_ids = (
            entry
            for entry in list_folder(self.spark, folder)
            if entry.startswith("delivery-")
        )
        return sorted(
            f"{folder}/{export_id}"
            for export_id in export_ids
            if export_id != current_id
        )

    def _listing(self, name: str) -> dict | None:
        return read_metadata(self.spark, f"{self.root}/{name}/{MANIFEST_FILE}")
