"""Restore a landing folder from the tables that archive a delivery."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from shelfrank.sources.folders import arrow_uri, make_folder


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each (`file_name`, `content`) row as a UTF-8 file.

    Tasks write to a hidden temporary file and then rename it, so readers and retried tasks never
    see a partially written file.
    """
    make_folder(files_df.sparkSession, folder)
    uri = arrow_uri(files_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name:
                    raise ValueError(f"not a bare file name: {name!r}")
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                arrow_fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "content").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()
