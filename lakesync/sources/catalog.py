"""Named tables and namespaces with their own storage, exposed to SQL through the Spark catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as Entry

from lakesync.errors import LakesyncError, UnknownTable
from lakesync.functions.columns import quote_identifier, quote_identifiers, sql_text
from lakesync.sources.storage import Folder, globs_by_filesystem, location_of
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

# Comment prefix identifying catalog entries that lakesync owns and may replace. Followed by the table location.
_COMMENT = "Current version of the lakesync table at "

# Maximum number of characters that the Hive metastore stores for a location.
MAX_LOCATION_LENGTH = 4000

# Suffix added to the original table's name when it is kept as a backup after a takeover.
TAKEOVER_BACKUP_SUFFIX = "_before_lakesync"


class Namespace:
    """A schema in the Spark catalog. By default, each table is stored at ``<location>/<table name>``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.sql_name = ".".join(quote_identifiers(name.split(".")))
        if not spark.catalog.databaseExists(self.sql_name):
            raise UnknownTable(f"there is no namespace {name}")
        self.location = location_of(
            spark.catalog.getDatabase(self.sql_name).locationUri
        )

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> Namespace:
        """Create the namespace if it does not exist, at ``location`` or by default in the Spark warehouse."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {'.'.join(quote_identifiers(name.split('.')))}"
        requested_location = Folder(spark, location).location if location else None
        spark.sql(
            f"{statement} LOCATION {sql_text(requested_location)}"
            if requested_location
            else statement
        )
        namespace = cls(spark, name)
        if requested_location not in (None, namespace.location):
            raise LakesyncError(
                f"namespace {name} already exists at {namespace.location}"
            )
        return namespace

    @classmethod
    def starting_with(cls, spark: SparkSession, prefix: str) -> list[Namespace]:
        """List the namespaces in the current catalog whose names start with ``prefix``."""
        return [
            cls(spark, database.name)
            for database in spark.catalog.listDatabases(f"{prefix}*")
        ]

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> tuple[Namespace, str]:
        """Split ``table``, ``schema.table`` or ``catalog.schema.table`` into its namespace and table name."""
        namespace, _, table = name.rpartition(".")
        return cls(spark, namespace or spark.catalog.currentDatabase()), table

    def table(self, name: str, location: str | None = None) -> NamedTable:
        """Return the named table, which need not exist yet. A new table is stored at ``location``, if given."""
        return NamedTable(self, name, location)

    def register(self, name: str, location: str) -> NamedTable:
        """Register the table stored at ``location`` in this namespace, preserving its version history."""
        table = self.table(name, location)
        table.register()
        return table

    def take_over(self, name: str) -> NamedTable:
        """Like :meth:`table`, but migrate the table to lakesync if another tool created it.

        Its rows are copied once, and the original is kept as ``<name>_before_lakesync``.
        Call this again to complete an interrupted migration.
        """
        name = name.lower()
        entry = self.entry(name)
        table_copy = Table(self.spark, f"{self.location}/{name}_lakesync")
        if entry and not _get_table_location(entry):
            table_copy.replace(self.spark.table(self.qualified(name)))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} RENAME TO {self.qualified(name + TAKEOVER_BACKUP_SUFFIX)}"
            )
            entry = None
        return (
            self.register(name, table_copy.location)
            if not entry and table_copy.exists()
            else self.table(name)
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified SQL name of a table in this namespace."""
        return f"{self.sql_name}.{quote_identifier(name)}"

    def entry(self, name: str) -> Entry | None:
        """Return the catalog entry for ``name``, or None if there is none."""
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        return (
            catalog.getTable(qualified_name)
            if catalog.tableExists(qualified_name)
            else None
        )

    def is_foreign(self, name: str) -> bool:
        """Return whether ``name`` refers to a catalog table created by another tool."""
        entry = self.entry(name)
        return entry is not None and not _get_table_location(entry)

    def table_names(self) -> list[str]:
        """Return the sorted table names in this namespace, excluding temporary views."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.sql_name}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def raw_folder(self, name: str) -> str:
        """Create a folder for raw files alongside the tables if it does not exist, and return its location."""
        folder = Folder(self.spark, f"{self.location}/{name}")
        folder.create()
        return folder.location


class NamedTable(Table):
    """A table whose current version is registered in the catalog for read-only SQL access.

    The catalog entry is an external table, or a view if the version excludes files or has too many folders
    to fit in one location. Dropping either deletes no data. A name already registered to another table is
    rejected before anything is written.
    """

    def __init__(self, namespace: Namespace, name: str, location: str | None = None):
        self.namespace = namespace
        self.name = name.lower()
        self.sql_name = namespace.qualified(self.name)
        entry = namespace.entry(self.name)
        registered_location = _get_table_location(entry) if entry else None
        if entry and not registered_location:
            raise UnknownTable(
                f"{self.sql_name} exists, but is not a table of this library; it can be taken over"
            )
        super().__init__(
            namespace.spark,
            location or registered_location or f"{namespace.location}/{self.name}",
        )
        if registered_location not in (None, self.location):
            raise LakesyncError(
                f"{self.sql_name} already exists at {registered_location}"
            )

    @classmethod
    def resolve(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> NamedTable:
        """Resolve a name of the form ``table``, ``schema.table`` or ``catalog.schema.table``."""
        return cls(*Namespace.of(spark, name), location)

    def companion(self, suffix: str) -> NamedTable:
        """Return the table ``<name>_<suffix>`` in the same namespace. A new one is stored alongside this table."""
        name = f"{self.name}_{suffix}"
        return self.namespace.table(
            name, None if self.namespace.entry(name) else f"{self.location}_{suffix}"
        )

    def commit(self, version: Version) -> Version:
        """Commit a version and point the catalog entry at its files."""
        version = super().commit(version)
        self.register()
        return version

    def register(self) -> None:
        """Create or update the catalog entry. Must be repeated after a restart if the catalog is not persistent."""
        version = self.version()
        # Spark rejects inserts into multi-path relations, so the empty folders protect shared data from SQL writes.
        patterns = globs_by_filesystem([*version.paths, *self._empty_folders()])
        if (
            version.file_condition()
            or len(patterns) > 1
            or len(patterns[0]) > MAX_LOCATION_LENGTH
        ):
            self._register_view(version)
        else:
            self._register_external(version, patterns[0])

    def unregister(self) -> None:
        """Drop the catalog entry, keeping all versions and their data."""
        if entry_type := self._entry_type():
            self.spark.sql(
                f"DROP {'VIEW' if entry_type == 'VIEW' else 'TABLE'} {self.sql_name}"
            )

    def describe(self) -> dict[str, str]:
        """Return the table's name, catalog type and location, plus the entry's data location or view text."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name}").collect()
        details = {row.col_name: row.data_type for row in rows}
        return {
            "name": f"{self.namespace.name}.{self.name}",
            "type": details["Type"],
            "location": self.location,
            "data": details.get("Location") or details["View Text"],
        }

    def _register_external(self, version: Version, path_glob: str) -> None:
        if (
            self._entry_type() == "EXTERNAL"
            and self.spark.table(self.sql_name).schema == version.schema.toNullable()
        ):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} SET LOCATION {sql_text(path_glob)}"
            )
            return
        self.unregister()
        self.spark.catalog.createTable(
            self.sql_name,
            path_glob,
            "parquet",
            version.schema,
            _COMMENT + self.location,
        )

    def _register_view(self, version: Version) -> None:
        if self._entry_type() != "VIEW":
            self.unregister()
        columns = ", ".join(quote_identifiers(version.schema.names))
        file_filter = version.file_condition() or "true"
        queries = (
            f"SELECT {columns} FROM parquet.{quote_identifier(path_glob)} WHERE {file_filter}"
            for path_glob in globs_by_filesystem(version.paths)
        )
        comment = sql_text(_COMMENT + self.location)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} COMMENT {comment} AS {' UNION ALL '.join(queries)}"
        )

    def _entry_type(self) -> str | None:
        entry = self.namespace.entry(self.name)
        return entry.tableType if entry else None

    def _empty_folders(self) -> list[str]:
        folders = [
            Folder(self.spark, f"{self.location}/_empty/{name}") for name in "ab"
        ]
        for folder in folders:
            folder.create()
        return [folder.location for folder in folders]


def _get_table_location(entry: Entry) -> str | None:
    """Return the table location for a lakesync catalog entry, or None for any other entry."""
    comment = entry.description or ""
    return (
        comment.removeprefix(_COMMENT)
        if comment.startswith(_COMMENT) and entry.tableType != "MANAGED"
        else None
    )
