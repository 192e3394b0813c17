"""Versioned Parquet tables in the output directory, with atomic single-table and multi-table commits.

Overwriting a Parquet directory in place exposes partial data during the write and loses the old data
on failure. Each write therefore goes to a new directory, and a small version manifest lists the directories
that make up the table. A version in a release is committed only once the release manifest lists the table::

    <root>/<table>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/<table>/versions/00000007.json
    <root>/releases/<id>.json

A run interrupted before its final manifest leaves the previous versions current, and a job can read the
table it is overwriting. This module never deletes data; :meth:`Warehouse.superseded` lists what can be
removed. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybarn.operators.lineage import materialize, create_scratch_dir
from tallybarn.storage import Storage

log = logging.getLogger(__name__)

MAX_LOGGED_FINDINGS = 5
# Boolean columns that are true when a row passes a data quality check.
CHECK_RESULT_COLUMNS = ("passed", "is_single")


@dataclass(frozen=True)
class _TableVersion:
    stamp: str | None = None
    view: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    lineage: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None
    release: str | None = None
    number: int = 0

    def keeping(
        self, predicate: Callable[[str], bool], **changes: object
    ) -> _TableVersion:
        folders, lineage = (
            {k: mapping[k] for k in filter(predicate, mapping)}
            for mapping in (self.folders, self.lineage)
        )
        return dataclasses.replace(self, folders=folders, lineage=lineage, **changes)


class Warehouse:
    """Table store under ``root`` on any Hadoop file system. Defaults to a new scratch directory.

    Each version has two optional metadata fields: ``stamp`` is a fingerprint of its inputs, and ``view`` is a SQL
    query over ``{stored}`` that is applied on read. Partitions are identified by relative path, e.g. ``year=7/``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else create_scratch_dir(spark)
        self._storage = Storage(spark, self.root)
        self._release: str | None = None
        self._drafted: set[str] = set()

    # Reading

    def exists(self, name: str) -> bool:
        """Return whether the table has been published."""
        return self.version(name) > 0

    def stamp(self, name: str) -> str | None:
        """Return the input fingerprint of the current version, if any."""
        return self._current(name).stamp

    def version(self, name: str) -> int:
        """Return the current version number, which increases each time the table is published."""
        return self._current(name).number

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        return self._shown(name, self._current(name))

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of several tables, even if a release commits concurrently."""
        previous_versions = None
        while (
            versions := [self._current(name) for name in names]
        ) != previous_versions:
            previous_versions = versions
        return list(map(self._shown, names, versions))

    def read_stored(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the stored rows without applying the table's view, optionally limited to ``partitions``."""
        return self._scan(
            name,
            self._current(name).keeping(
                lambda part: partitions is None or part in partitions
            ),
        )

    def lineage(self, name: str) -> dict[str, str]:
        """Return a token per partition that changes whenever its data may have changed."""
        version = self._current(name)
        return version.folders | version.lineage

    def sizes(self, name: str) -> dict[str, tuple[int, int]]:
        """Return the file count and size in bytes of each partition."""
        folders = self._current(name).folders.items()
        return {
            part: self._storage.usage(f"{self.root}/{name}/data/{write_dir}/{part}")
            for part, write_dir in folders
        }

    def tables(self) -> list[str]:
        """List the published top-level tables, which excludes findings, logs and extracts."""
        return [name for name in self._storage.list(self.root) if self.exists(name)]

    def superseded(self, name: str) -> list[str]:
        """List the data directories not referenced by the current version or a later uncommitted one."""
        current_number = self._current(name).number
        referenced = set()
        for version in self._newest_first(name):
            if version.number < current_number:
                break
            referenced.update(
                f"{write_dir}/{partition}"
                for partition, write_dir in version.folders.items()
            )
        ancestors = {
            path[: i + 1]
            for path in referenced
            for i, char in enumerate(path)
            if char == "/"
        }

        def find_unused(parent: str) -> Iterator[str]:
            for child in self._storage.list(f"{self.root}/{name}/data/{parent}"):
                if "=" in child and (path := f"{parent}{child}/") not in referenced:
                    yield from (
                        find_unused(path)
                        if path in ancestors
                        else [f"{self.root}/{name}/data/{parent}{child}"]
                    )

        return list(find_unused(""))

    # Writing

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        stamp: str | None = None,
        view: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return it as read back from storage."""
        return self._publish(name, rows, partition_by, _TableVersion(stamp, view), {})

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        cleared: Iterable[object] = (),
        stamp: str | None = None,
        view: str | None = None,
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the full table.

        ``cleared`` lists partitions to drop even if absent from ``rows``, as values of the first partition column
        or tuples for the leading columns. Values must be dates, numbers or strings that need no path escaping.
        """
        cleared_prefixes = tuple(
            partition_name(partition_by, values) for values in cleared
        )
        base = self._current(name).keeping(
            lambda part: not part.startswith(cleared_prefixes), stamp=stamp, view=view
        )
        return self._publish(name, rows, partition_by, base, {})

    def replace_snapshots(
        self, name: str, rows: DataFrame, snapshots: DataFrame
    ) -> DataFrame:
        """Overwrite the partitions of incoming snapshots, including empty snapshots, and keep all others.

        ``snapshots`` holds only the partition columns, for each source file of ``rows``. The output is rebalanced
        so that a snapshot's file count depends on its size rather than on the number of upstream tasks.
        """
        cleared = snapshots.distinct().collect() if self.exists(name) else ()
        return self.replace_partitions(
            name, rows.hint("rebalance", *snapshots.columns), snapshots.columns, cleared
        )

    def refresh_partitions(
        self,
        name: str,
        build_fn: Callable[[list], DataFrame],
        partition_by: Sequence[str],
        source_tokens: Mapping[object, str],
        stamp: str | None = None,
        view: str | None = None,
    ) -> DataFrame:
        """Refresh the table incrementally. ``source_tokens`` maps partition values to a token of all their inputs.

        ``build_fn`` receives only new or stale partitions. Partitions missing from ``source_tokens`` are dropped.
        """
        tokens = {
            partition_name(partition_by, values): token
            for values, token in source_tokens.items()
        }
        unchanged = dict(tokens.items() & self.lineage(name).items())
        stale = [
            values
            for values, part in zip(source_tokens, tokens)
            if part not in unchanged
        ]
        log.info(
            "%s: rebuilding %s, keeping %d partitions", name, stale, len(unchanged)
        )
        rows = (
            self.read_stored(name, ()) if unchanged and not stale else build_fn(stale)
        )
        base = self._current(name).keeping(
            unchanged.__contains__, stamp=stamp, view=view
        )
        return self._publish(name, rows, partition_by, base, tokens)

    def rewrite(
        self, name: str, rows: DataFrame, without: Collection[str] = ()
    ) -> DataFrame:
        """Rewrite the unchanged ``rows`` of some partitions to new files and drop the partitions in ``without``.

        The stamp, view and lineage are preserved.
        """
        version = self._current(name)
        partition_by = list(partition_columns(next(iter(version.folders))))
        base = version.keeping(lambda part: part not in without)
        return self._publish(
            name, rows, partition_by, base, base.folders | base.lineage
        )

    def merge(
        self,
        name: str,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: str,
    ) -> DataFrame:
        """Publish ``merge_fn(existing, batch)``, or just the batch if the table does not exist yet.

        ``partition_by`` must be an immutable calendar column. Only the batch's partitions are rewritten.
        """
        if not self.exists(name):
            return self.replace(name, batch, [partition_by])
        batch = materialize(batch, self.spark)
        affected_partitions = collect_partition_values(batch, partition_by)
        merged = merge_fn(
            self.read(name).filter(F.col(partition_by).isin(affected_partitions)), batch
        )
        return self.replace_partitions(
            name, merged, [partition_by], cleared=affected_partitions
        )

    # Releases (multi-table transactions)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit this instance's writes in the block atomically via one manifest; commit nothing if it raises.

        Staged versions are visible only to this instance. Nested blocks join the outer transaction.
        """
        if self._release:
            yield
            return
        self._release = uuid.uuid4().hex
        try:
            yield
            if self._drafted:
                self._storage.create_text(
                    self._release_file(self._release), json.dumps(sorted(self._drafted))
                )
        finally:
            self._release, self._drafted = None, set()

    def hold_back(self, name: str) -> None:
        """Exclude a table from the open release so that it stays at its previous version."""
        self._drafted.discard(name)

    def resume(self, name: str, stamp: str) -> DataFrame | None:
        """Return the table if its current or latest uncommitted version matches ``stamp``, otherwise ``None``.

        A matching uncommitted version from an interrupted run is republished.
        """
        if (current := self._current(name)).stamp == stamp:
            return self._shown(name, current)
        latest = next(self._newest_first(name), current)
        return self._add_version(name, latest) if latest.stamp == stamp else None

    # Data quality findings

    def report(self, name: str, findings: DataFrame) -> DataFrame:
        """Publish all of ``findings`` as table ``findings/<name>`` and log a sample."""
        return log_findings(name, self.replace(f"findings/{name}", findings))

    def found(self, name: str) -> bool:
        """Return whether ``findings/<name>`` has any rows, counting only failures if it has a check result column."""
        findings = self.read(f"findings/{name}")
        for result_column in set(CHECK_RESULT_COLUMNS) & set(findings.columns):
            findings = findings.filter(~F.col(result_column))
        return not findings.isEmpty()

    def _publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        base: _TableVersion,
        tokens: dict[str, str],
    ) -> DataFrame:
        write_dir = f"write=w{uuid.uuid4().hex}"
        write_path = f"{self.root}/{name}/data/{write_dir}"
        rows.write.partitionBy(*partition_by).parquet(write_path)
        partitions = [""]
        for key in partition_by:
            partitions = [
                f"{parent}{child}/"
                for parent in partitions
                for child in self._storage.list(f"{write_path}/{parent}")
                if child.startswith(f"{key}=")
            ]
        new_folders = dict.fromkeys(partitions, write_dir)
        base = base.keeping(
            lambda part: part not in new_folders, schema=rows.schema.jsonValue()
        )
        return self._add_version(
            name,
            dataclasses.replace(
                base, folders=base.folders | new_folders, lineage=base.lineage | tokens
            ),
        )

    def _add_version(self, name: str, version: _TableVersion) -> DataFrame:
        next_number = next(self._newest_first(name), _TableVersion()).number + 1
        version = dataclasses.replace(
            version, number=next_number, release=self._release
        )
        self._storage.create_text(
            f"{self.root}/{name}/versions/{next_number:08d}.json",
            json.dumps(asdict(version)),
        )
        if self._release:
            self._drafted.add(name)
        log.info("wrote version %d of %s", next_number, name)
        return self._shown(name, version)

    def _scan(self, name: str, version: _TableVersion) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.root}"
            )
        data_dir = f"{self.root}/{name}/data"
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{data_dir}/{write_dir}/{partition}"
            for partition, write_dir in version.folders.items()
        ]
        df = self.spark.read.schema(schema).option("basePath", data_dir).parquet(*paths)
        return df.selectExpr(*[f"`{column}`" for column in schema.names])

    def _shown(self, name: str, version: _TableVersion) -> DataFrame:
        stored = self._scan(name, version)
        return self.spark.sql(version.view, stored=stored) if version.view else stored

    def _current(self, name: str) -> _TableVersion:
        return next(
            (
                version
                for version in self._newest_first(name)
                if self._is_live(name, version)
            ),
            _TableVersion(),
        )

    def _newest_first(self, name: str) -> Iterator[_TableVersion]:
        versions_dir = f"{self.root}/{name}/versions"
        for file_name in reversed(self._storage.list(versions_dir)):
            if file_name.endswith(".json"):
                yield _TableVersion(
                    **json.loads(self._storage.read_text(f"{versions_dir}/{file_name}"))
                )

    def _is_live(self, name: str, version: _TableVersion) -> bool:
        if version.release in (None, self._release):
            return version.release is None or name in self._drafted
        manifest_path = self._release_file(version.release)
        return self._storage.exists(manifest_path) and name in json.loads(
            self._storage.read_text(manifest_path)
        )

    def _release_file(self, release_id: str) -> str:
        return f"{self.root}/releases/{release_id}.json"


def partition_name(partition_by: Sequence[str], values: object) -> str:
    """Build the partition path for a value, or tuple of values, of the leading ``partition_by`` columns."""
    leading_values = values if isinstance(values, tuple) else (values,)
    return "".join(
        f"{key}={value}/" for key, value in zip(partition_by, leading_values)
    )


def partition_columns(partition: str) -> dict[str, str]:
    """Parse a partition path into a mapping of column names to raw string values."""
    return dict(segment.split("=", 1) for segment in partition.split("/")[:-1])


def in_partitions(partitions: Iterable[str]) -> Column:
    """Build a predicate that matches rows in ``partitions`` and supports partition pruning."""
    specs = list(map(partition_columns, partitions))
    if not all(specs) or not specs:
        return F.lit(bool(specs))
    partition_key = F.concat_ws("/", *[F.col(name).cast("string") for name in specs[0]])
    return partition_key.isin(["/".join(spec.values()) for spec in specs])


def collect_partition_values(rows: DataFrame, partition: str) -> list:
    """Collect the distinct values of a low-cardinality calendar partition column (day, month or year)."""
    return [row[0] for row in rows.select(partition).distinct().collect()]


def log_findings(name: str, findings: DataFrame) -> DataFrame:
    """Log up to ``MAX_LOGGED_FINDINGS`` rows as warnings and return ``findings`` unchanged."""
    sample = findings.limit(MAX_LOGGED_FINDINGS + 1).collect()
    for row in sample[:MAX_LOGGED_FINDINGS]:
        log.warning("%s: %.300s", name, row.asDict())
    if len(sample) > MAX_LOGGED_FINDINGS:
        log.warning("%s: and more", name)
    return findings
