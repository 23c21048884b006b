"""SQL views of the latest warehouse version, for sessions that share only the warehouse folder with the loaders.

Spark re-resolves a view defined in SQL text on every query. Each view scans the whole table folder, where every
write is a partition, and prunes partitions that are not in the latest manifest. Queries therefore see all
committed loads and no uncommitted data.
"""

from __future__ import annotations

from wakehouse.sources.folders import NO_SUCCESS_MARKER
from wakehouse.sources.warehouse import MANIFEST_COLUMNS, VERSIONS_FOLDER, Snapshot
from wakehouse.tables import OTHER_PARTITION, Table

_NO_VERSION = "none"


def register_live_view(snapshot: Snapshot, table: Table) -> None:
    """Register a temporary view with the table's name and current schema. The table need not exist yet."""
    table, root = snapshot.as_stored(table), snapshot.root
    _write_schema_placeholders(snapshot, table)
    folder_expr = f"'{table.name}/write=' || write"
    if table.partitioning:
        folder_expr += (
            f" || '/{table.partitioning.column}=' || {table.partitioning.column}"
        )
    snapshot.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW `{table.name}` AS
        WITH versions AS (
            SELECT inline(array(from_json(value, '{MANIFEST_COLUMNS}')))
            FROM text.`{root.path(VERSIONS_FOLDER)}/{{[0-9]*,{_NO_VERSION}}}` WITH ('ignoreMissingFiles' = 'true'))
        SELECT {", ".join(f"`{name}`" for name in table.columns)}
        FROM parquet.`{root.path(table.name)}`
        WHERE array_contains((SELECT max_by(folders['{table.name}'], version) FROM versions), {folder_expr})
        """)


def _write_schema_placeholders(snapshot: Snapshot, table: Table) -> None:
    """Write empty placeholders, since Spark rejects paths without files and infers the schema from the first file.

    Placeholders are not listed in any manifest. Schema evolution is additive, so the widest is named to sort first.
    """
    root = snapshot.root
    prefix = f"write=-{9999 - len(table.columns)}-"
    if not root.exists(f"{VERSIONS_FOLDER}/{_NO_VERSION}"):
        root.write_text(f"{VERSIONS_FOLDER}/{_NO_VERSION}", "", overwrite=True)
    if not root.last_match(
        f"{table.name}/{prefix}*/{'[a-z]*/' if table.partitioning else ''}part-*"
    ):
        folder = root.reserve(f"{table.name}/{prefix}")
        if table.partitioning:
            folder += f"/{table.partitioning.column}={OTHER_PARTITION}"
        snapshot.read_folders(table, []).write.options(**NO_SUCCESS_MARKER).parquet(
            root.path(folder)
        )
