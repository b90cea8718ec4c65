"""Unpack an archive of delivered CSV files, stored as table rows, into a landing folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
)

from reelwright.sources import folders


def escape_file_name(file_name: Column | str) -> Column:
    """URL-encode a file name for the landing folder; ordinary names such as ``movies_01.csv`` are unchanged.

    Besides separators, this escapes a leading underscore or dot, which would hide the file from Spark, and any extension
    other than ``.csv``, which might be mistaken for a compression format.
    """
    escaped = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return regexp_replace(
        regexp_replace(escaped, r"\A_", "%5F"), r"\A\.|\.(?!csv\z)", "%2E"
    )


def unescape_file_name(file_name: Column | str) -> Column:
    """Decode an escaped file name back to the original."""
    return url_decode(file_name)


def land_files(
    archive_df: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each row's ``csv_text`` to a file named after its ``file_name``, from the executors.

    Each file is written to a hidden temporary path and then renamed, so a retried task or a streaming reader never sees
    a partial file. ``subfolder`` optionally partitions the files into folders under ``folder``.
    """
    root_uri = folders.qualify_path(archive_df.sparkSession, folder)
    folders.make_folder(archive_df.sparkSession, root_uri)

    def write_partition(rows) -> None:
        from posixpath import dirname
        from urllib.parse import quote
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        file_system, base_path = FileSystem.from_uri(
            quote(root_uri, safe=":/@").replace("s3a://", "s3://", 1)
        )
        for path, text in rows:
            target_path = f"{base_path}/{path}"
            temp_path = f"{dirname(target_path)}/.{uuid4().hex}"
            file_system.create_dir(dirname(target_path))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.encode())
            file_system.move(temp_path, target_path)

    parts = (
        [escape_file_name("file_name")]
        if subfolder is None
        else [subfolder.cast("string"), escape_file_name("file_name")]
    )
    archive_df.select(concat_ws("/", *parts), "csv_text").foreachPartition(
        write_partition
    )
