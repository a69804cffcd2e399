"""Complete versions of the rebuilt tables, published all together.

Each rebuild writes its tables into a new folder, a *release*, which is a
:class:`~vaultline.plans.storage.WarehouseStore` of its own::

    <root>/<release>/<layer>/<table>/
    <root>/_published/<release>        empty file, written last

Creating that one empty file publishes all tables of the release at once, on any
file system.  A rebuild that fails leaves a folder that no reader looks at, and the
earlier release stays as it was.  Releases are never changed, so queries already
running on an old one finish; dropping old ones is left to the storage's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vaultline.plans.storage import WarehouseStore, child_names, write_text


class Releases:
    """The releases under one folder, numbered in the order they are begun."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> WarehouseStore:
        """An empty release to write tables to; nobody reads it yet."""
        begun = [name for name in child_names(self.spark, f"{self.root}/_published") if name[:8].isdigit()]
        number = max((int(name[:8]) for name in begun), default=0) + 1
        # Two rebuilds begun at the same time get folders of their own.
        return WarehouseStore(self.spark, f"{self.root}/{number:08d}-{uuid.uuid4().hex[:8]}")

    def publish(self, release: WarehouseStore) -> None:
        """Make a complete release the one that readers see."""
        name = release.root.rpartition("/")[2]
        write_text(self.spark, f"{self.root}/_published/{name}", "")

    def current(self) -> WarehouseStore | None:
        """The newest published release, or None before the first."""
        published = [name for name in child_names(self.spark, f"{self.root}/_published") if name[:8].isdigit()]
        return WarehouseStore(self.spark, f"{self.root}/{max(published)}") if published else None

    def read_table(self, layer: str, name: str) -> DataFrame:
        """A table as the newest published release has it."""
        release = self.current()
        if release is None:
            raise LookupError(f"nothing is published under {self.root}")
        return release.read_table(layer, name)
