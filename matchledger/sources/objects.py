"""Distributed file listing and Parquet footer validation for a landing area, using Arrow.

Spark's built-in listing is avoided because it collects results in a single process and omits empty
files and names that start with ``_`` or ``.``, and one corrupt footer fails its schema inference.

For small files, the per-file overhead of Spark's reader far exceeds the cost of reading the rows.
The task that validates a small file already has it open, so it compacts it into a bundle with other
files of the same schema, and Spark reads the bundles instead.
"""

import errno
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache, lru_cache, partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DataType, StructType

from matchledger.operators.upsert import union_by_name
from matchledger.schema import BOOLEAN, FEED_SCHEMAS, STRING
from matchledger.sources.bundles import BundleWriter
from matchledger.sources.listing import LOCATION_COLUMNS
from matchledger.sources.scratch import materialize_with_metric

FOOTER_SCHEMA = """
    bucket string, object_key string, feed string, size_bytes bigint, landed_at timestamp_ltz,
    landed_ns bigint, verdict string, offenders array<string>, error_text string,
    row_count bigint, path string, member string, read_schema string"""

# Files within both the size limit and the row count limit are compacted.
SMALL_FILE_BYTES = 256 * 1024
_SMALL_FILE_ROWS = 65_536

# Writer artifacts to skip: temporary output, success markers and checksums.
_LEFTOVER_NAMES = ("_temporary", "_SUCCESS")
_LEFTOVER_SUFFIX = ".crc"
# Object keys that Spark's Parquet reader skips or cannot address, even when passed explicitly.
_HIDDEN_FROM_SPARK = re.compile(r"/[_.][^/]*\Z|\._COPYING_\Z|:")
# Exceptions Arrow raises when it cannot open or decode a file.
_READ_ERRORS = (OSError, UnicodeError, pa.ArrowException)

_FOLDERS_PER_TASK = 256
# Tasks exceed the minimum only once every core has a task; larger tasks produce fewer bundles.
_LEAST_FILES_PER_TASK = 256
_MOST_FILES_PER_TASK = 8192


def list_objects(root: str, buckets: DataFrame, scratch_dir: str) -> DataFrame:
    """List ``bucket`` and ``object_key`` for every file in ``buckets``, except writer artifacts.

    Each task traverses a bounded number of folders and defers the rest to the next round of tasks.
    """
    folders_df = buckets.withColumn("object_key", F.lit(""))
    folder_count = 1
    file_dfs = []
    while folder_count:
        partitioned_df = folders_df.select(*LOCATION_COLUMNS).repartition(
            folder_count // 32 + 1, *LOCATION_COLUMNS
        )
        entries_df = partitioned_df.mapInArrow(
            partial(_list_folders, root),
            "bucket string, object_key string, is_folder boolean",
        )
        entries_df, folder_count = materialize_with_metric(
            entries_df, F.count_if("is_folder"), scratch_dir
        )
        folders_df = entries_df.where("is_folder")
        file_dfs.append(entries_df.where("NOT is_folder").select(*LOCATION_COLUMNS))
    return union_by_name(*file_dfs)


def check_footers(
    root: str, files_df: DataFrame, count: int, staging: str
) -> DataFrame:
    """Validate the footers of the ``count`` feed files in ``files_df``.

    Returns one ``FOOTER_SCHEMA`` row per file that exists. The verdict is ``ok`` if the file passed
    the checks so far, or else one of ``unreadable``, ``empty``, ``not_parquet``,
    ``missing_columns``, ``damaged`` and ``bad_value``. Spark can read a valid file from ``path``
    with ``read_schema``. For a small file, ``path`` is a bundle in the ``staging`` folder and
    ``member`` identifies the file's rows in it. A larger file has no ``member`` and is copied to
    ``staging`` only if Spark does not support its name or column types.
    """
    schema = StructType.fromDDL(FOOTER_SCHEMA)
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_waves = count // (num_cores * _MOST_FILES_PER_TASK) + 1
    num_tasks = min(count // _LEAST_FILES_PER_TASK + 1, num_cores * num_waves)
    partitioned_df = files_df.select(*LOCATION_COLUMNS, "feed").repartition(
        num_tasks, *LOCATION_COLUMNS
    )
    check_partition = partial(_check_batches, root, staging, to_arrow_schema(schema))
    return partitioned_df.mapInArrow(check_partition, schema)


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a:", "s3:", 1), safe=":/@"))


def _make_path_resolver(root: str) -> Callable[[str, str], tuple[fs.FileSystem, str]]:
    """Return a resolver from bucket and key to file system and path, connecting once per bucket."""
    connect_bucket = cache(lambda bucket: connect(root + bucket))

    def resolve_path(bucket: str, key: str) -> tuple[fs.FileSystem, str]:
        filesystem, base_path = connect_bucket(bucket)
        return filesystem, f"{base_path}/{key}"

    return resolve_path


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    resolve_path = _make_path_resolver(root)
    pending = deque(folder for batch in batches for folder in batch.to_pylist())
    for _ in range(len(pending) + _FOLDERS_PER_TASK):
        if not pending:
            return
        bucket, prefix = pending.popleft().values()
        filesystem, path = resolve_path(bucket, prefix)
        files = []
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=bool(prefix))
        ):
            location = {"bucket": bucket, "object_key": prefix + entry.base_name}
            if entry.base_name in _LEFTOVER_NAMES:
                continue
            if entry.type == fs.FileType.Directory:
                pending.append(location | {"object_key": location["object_key"] + "/"})
            elif not entry.base_name.endswith(_LEFTOVER_SUFFIX):
                files.append(location | {"is_folder": False})
        if files:
            yield pa.RecordBatch.from_pylist(files)
    if pending:
        yield pa.RecordBatch.from_pylist(
            [folder | {"is_folder": True} for folder in pending]
        )


def _check_batches(
    root: str, staging: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    resolve_path = _make_path_resolver(root)
    bundle_writer = BundleWriter(staging, connect)
    for batch in batches:
        footer_rows = []
        for file in batch.to_pylist():
            if result := _check_footer(resolve_path, bundle_writer, **file):
                footer_rows.append(file | result)
            # A bundle write error must fail the task rather than be attributed to an input file.
            bundle_writer.flush_if_full()
        yield pa.RecordBatch.from_pylist(footer_rows, schema)
    bundle_writer.flush()


def _check_footer(
    resolve_path: Callable,
    bundle_writer: BundleWriter,
    bucket: str,
    object_key: str,
    feed: str,
) -> dict | None:
    """Return a file's metadata and footer validation result, or None if it does not exist."""
    # Messages are untrusted input: reject paths that could escape the landing area or alias
    # another path to the same file.
    segments = {bucket, *object_key.split("/")}
    if segments & {"", ".", ".."} or "/" in bucket or "\0" in bucket + object_key:
        return None
    metadata, verdict = {}, "unreadable"
    try:
        filesystem, path = resolve_path(bucket, object_key)
        info = filesystem.get_file_info(path)
        if not info.is_file:
            return None
        metadata = {
            "size_bytes": info.size,
            "landed_at": info.mtime,
            "landed_ns": info.mtime_ns,
        }
        if not info.size:
            return metadata | _failure_verdict("empty", "the file has no bytes")
        with filesystem.open_input_file(path) as input_file:
            verdict = "not_parquet"
            parquet_file = pq.ParquetFile(input_file)
            file_schema = parquet_file.schema_arrow.remove_metadata()
            verdict = "damaged"
            result, schema, needs_rewrite = _resolve_read_schema(file_schema, feed)
            if schema is None:
                return metadata | result
            must_copy = needs_rewrite or bool(_HIDDEN_FROM_SPARK.search(object_key))
            return (
                metadata
                | result
                | _prepare_for_spark(
                    parquet_file, info.size, schema, must_copy, bundle_writer
                )
            )
    except _READ_ERRORS as error:
        if getattr(error, "errno", None) == errno.ENAMETOOLONG:
            return None
        return metadata | _failure_verdict(verdict, f"{type(error).__name__}: {error}")


def _failure_verdict(
    verdict: str, error_text: str, offenders: list[str] | None = None
) -> dict:
    return {"verdict": verdict, "error_text": error_text, "offenders": offenders or []}


@lru_cache(maxsize=1024)
def _resolve_read_schema(
    own: pa.Schema, feed: str
) -> tuple[dict, pa.Schema | None, bool]:
    """Validate the file schema ``own`` against the feed's schema.

    Returns the validation result, the read schema (None if invalid), and whether the file must be
    rewritten before Spark can read it.
    """
    if schema_error := _find_schema_error(own, feed):
        return schema_error, None, False
    names = FEED_SCHEMAS[feed].names
    source_types = [own.field(name).type for name in names]
    schema = pa.schema(zip(names, map(_to_readable_type, source_types)))
    read_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True).simpleString()
    result = {"verdict": "ok", "offenders": [], "read_schema": read_schema}
    return result, schema, any(map(_needs_rewrite, source_types))


def _find_schema_error(own: pa.Schema, feed: str) -> dict | None:
    expected_schema = FEED_SCHEMAS[feed]
    checks = [
        (
            "missing_columns",
            "lacks the columns",
            lambda field: field.name not in own.names,
        ),
        (
            "damaged",
            "repeats the columns",
            lambda field: own.names.count(field.name) > 1,
        ),
        (
            "bad_value",
            "has types that cannot be converted in",
            lambda field: not _is_convertible(
                own.field(field.name).type, field.dataType
            ),
        ),
    ]
    for verdict, message, is_invalid in checks:
        if invalid_columns := sorted(
            field.name for field in expected_schema if is_invalid(field)
        ):
            return _failure_verdict(
                verdict,
                f"the file {message}: {', '.join(invalid_columns)}",
                invalid_columns,
            )
    return None


def _is_convertible(own: pa.DataType, target_type: DataType) -> bool:
    type_checks = [pa.types.is_string, pa.types.is_integer]
    if target_type != BOOLEAN:
        type_checks += [pa.types.is_floating, pa.types.is_decimal128]
    if target_type in (BOOLEAN, STRING):
        type_checks += [pa.types.is_boolean]
    if target_type == STRING:
        type_checks += [pa.types.is_date32, pa.types.is_timestamp]
    return any(is_type(_to_readable_type(own)) for is_type in type_checks)


def _to_readable_type(own: pa.DataType) -> pa.DataType:
    """Map a column's Arrow type to one that Spark can read."""
    if pa.types.is_dictionary(own):
        return _to_readable_type(own.value_type)
    if own in (
        pa.large_string(),
        pa.string_view(),
        pa.binary(),
        pa.large_binary(),
        pa.null(),
    ):
        return pa.string()
    if pa.types.is_timestamp(own):
        return pa.timestamp("us", own.tz)
    if pa.types.is_unsigned_integer(own):
        return pa.decimal128(20)
    return pa.float32() if own == pa.float16() else own


def _needs_rewrite(own: pa.DataType) -> bool:
    """Return whether a column needs rewriting for Spark to read it as :func:`_to_readable_type`."""
    in_nanoseconds = pa.types.is_timestamp(own) and own.unit == "ns"
    return (
        in_nanoseconds
        or pa.types.is_unsigned_integer(own)
        or own in (pa.null(), pa.float16())
    )


def _prepare_for_spark(
    parquet_file: pq.ParquetFile,
    size_bytes: int,
    schema: pa.Schema,
    must_copy: bool,
    bundle_writer: BundleWriter,
) -> dict:
    names = schema.names
    row_count = parquet_file.metadata.num_rows
    result = {"row_count": row_count}
    if size_bytes <= SMALL_FILE_BYTES and row_count <= _SMALL_FILE_ROWS:
        try:
            return result | bundle_writer.add(
                parquet_file.read(names, use_threads=False), schema
            )
        except _READ_ERRORS:
            if must_copy:
                raise
            readable_count = _count_readable_rows(parquet_file, names)
            return _failure_verdict(
                "damaged", f"only {readable_count} of its {row_count} rows can be read"
            )
    if must_copy:
        result["path"] = f"{bundle_writer.folder}/{uuid.uuid4().hex}.parquet"
        filesystem, path = connect(result["path"])
        with pq.ParquetWriter(path, schema, filesystem=filesystem) as writer:
            for batch in parquet_file.iter_batches(columns=names):
                writer.write_batch(batch.select(names).cast(schema, safe=False))
    return result


def _count_readable_rows(parquet_file: pq.ParquetFile, names: list[str]) -> int:
    """Count the rows before the first corrupt row group."""
    count = 0
    with suppress(*_READ_ERRORS):
        for group_index in range(parquet_file.num_row_groups):
            count += len(
                parquet_file.read_row_group(group_index, names, use_threads=False)
            )
    return count
