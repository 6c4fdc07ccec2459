"""Small-file compaction within a task, so that Spark lists and opens only a few large files."""

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

# The bundle column that identifies each row's source file.
MEMBER_COLUMN = "member"

_HELD_BYTES = 32 * 2**20


class BundleWriter:
    """Compacts files that share a schema into Parquet bundles in ``folder``, preserving row order.

    Bundle names are random, so a failed task's output is never mistaken for that of its retry.
    """

    def __init__(
        self,
        folder: str,
        resolve_filesystem: Callable[[str], tuple[fs.FileSystem, str]],
    ):
        self.folder = folder
        self._connect = resolve_filesystem
        self._held: dict[pa.Schema, tuple[str, list[pa.Table]]] = {}
        self._held_bytes = 0

    def add(self, rows: pa.Table, schema: pa.Schema) -> dict:
        """Buffer a file's rows and return the ``path`` and ``member`` they have once flushed."""
        if rows.schema != schema:
            rows = rows.select(schema.names).cast(schema, safe=False)
        if schema not in self._held:
            self._held[schema] = uuid.uuid4().hex, []
        name, tables = self._held[schema]
        member_id = f"{name}-{len(tables)}"
        tables.append(
            rows.append_column(MEMBER_COLUMN, pa.repeat(member_id, len(rows)))
        )
        self._held_bytes += tables[-1].get_total_buffer_size()
        return {"path": self._path(name), MEMBER_COLUMN: member_id}

    def flush_if_full(self) -> None:
        """Flush if the buffer has reached its size limit."""
        if self._held_bytes >= _HELD_BYTES:
            self.flush()

    def flush(self) -> None:
        """Write all buffered rows and clear the buffer."""
        for name, tables in self._held.values():
            filesystem, path = self._connect(self._path(name))
            # One file's metadata must not change how Spark reads the rows of the others.
            bundle = pa.concat_tables(tables).replace_schema_metadata()
            pq.write_table(bundle, path, filesystem=filesystem)
        self._held, self._held_bytes = {}, 0

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
