"""Output tables under a root folder, replaced together and without loss when runs overlap.

Data goes to a new folder each time and is never changed. A catalog, one small file per
version, says which folders make up each table. A run publishes by creating the next
version's file, which only one run can do; the other then repeats its change on top of the
new version. So readers see complete versions only, a stopped run leaves nothing visible, and
what others published meanwhile stays. Tables can be cut into parts, so that a few parts are
replaced without copying the rest.

Creating a file that must not exist is atomic on HDFS and on object stores with conditional
writes; on a local disk it is a check followed by a write.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "versions"
WHOLE = ""


@dataclass(frozen=True)
class Table:
    """A published table: its schema as JSON and the folder of each part, relative to the root."""

    schema: str
    parts: Mapping[str, str]

    def with_parts(self, new: Table, replaced: Callable[[str], bool]) -> Table:
        """This table with the parts that `replaced` names taken from `new`."""
        return Table(new.schema, {**{k: v for k, v in self.parts.items() if not replaced(k)}, **new.parts})


@dataclass(frozen=True)
class Catalog:
    """One version of everything under a root. marks: what jobs note about their progress."""

    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def updated(self, tables: Mapping[str, Table], **marks: int) -> Catalog:
        return replace(self, tables={**self.tables, **tables}, marks={**self.marks, **marks})


def _file(spark: SparkSession, *path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(*path))
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _names(spark: SparkSession, *folder: str) -> list[str]:
    files, path = _file(spark, *folder)
    return [x.getPath().getName() for x in files.listStatus(path)] if files.exists(path) else []


def _read(spark: SparkSession, root: str, number: int) -> Catalog | None:
    """A version's catalog; None if its writer stopped before it wrote anything."""
    files, path = _file(spark, root, VERSIONS, f"{number:010d}")
    for _ in range(50):
        stream = files.open(path)
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if text.endswith("\n"):
            given = json.loads(text)
            return Catalog(number, {k: Table(**v) for k, v in given["tables"].items()}, given["marks"])
        time.sleep(0.1)
    return None


def current(spark: SparkSession, root: str) -> Catalog:
    """The newest version under `root`; without tables if nothing has been published."""
    numbers = sorted((int(n) for n in _names(spark, root, VERSIONS) if n.isdigit()), reverse=True)
    found = next((c for n in numbers if (c := _read(spark, root, n))), Catalog())
    return replace(found, number=numbers[0] if numbers else 0)


def change(spark: SparkSession, root: str, edit: Callable[[Catalog], Catalog]) -> Catalog:
    """Publish edit(newest version) as the next version.

    If another run publishes first, `edit` is called again with what that run published.
    Nothing is published if it returns the catalog it was given.
    """
    while True:
        base = current(spark, root)
        new = edit(base)
        if new is base:
            return base
        text = json.dumps({"number": base.number + 1, "marks": dict(new.marks),
                           "tables": {k: {"schema": t.schema, "parts": dict(t.parts)} for k, t in new.tables.items()}})
        files, path = _file(spark, root, VERSIONS, f"{base.number + 1:010d}")
        try:
            out = files.create(path, False)
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception):
                continue
            raise
        out.write(f"{text}\n".encode())
        out.close()
        return replace(new, number=base.number + 1)


def new_folder() -> str:
    """Name of a data folder that no run has used; later ones sort after earlier ones."""
    return f"data-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, root: str, name: str, part: str | None = None) -> Table:
    """Write df to a new folder, one part for each value of the SQL expression `part`; not yet
    published."""
    folder = os.path.join(new_folder(), name)
    if part is None:
        df.write.parquet(os.path.join(root, folder))
        return Table(df.schema.json(), {WHOLE: folder})
    df.withColumn("__part", F.expr(part)).write.partitionBy("__part").parquet(os.path.join(root, folder))
    found = [n for n in _names(df.sparkSession, root, folder) if n.startswith("__part=")]
    return Table(df.schema.json(), {n.removeprefix("__part="): f"{folder}/{n}" for n in found})


def read_table_parts(spark: SparkSession, root: str, table: Table, parts: Collection[str] | None = None) -> DataFrame:
    """Rows of a table, or of some of its parts only."""
    schema = StructType.fromJson(json.loads(table.schema))
    folders = [os.path.join(root, v) for k, v in table.parts.items() if parts is None or k in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_tables(tables: Mapping[str, DataFrame], root: str,
                 parts: Mapping[str, str] | None = None) -> dict[str, int]:
    """Write whole tables and publish them together; returns the rows of each.

    Other tables under `root` stay as they are.
    """
    new = {name: written(df, root, name, (parts or {}).get(name)) for name, df in tables.items()}
    spark = next(iter(tables.values())).sparkSession
    counts = {name: read_table_parts(spark, root, table).count() for name, table in new.items()}
    change(spark, root, lambda catalog: catalog.updated(new))
    return counts


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest published version."""
    table = current(spark, root).tables.get(name)
    if table is None:
        raise FileNotFoundError(f"no table {name} has been published under {root}")
    return read_table_parts(spark, root, table)


def retired_folders(spark: SparkSession, root: str, keep: int = 5) -> DataFrame:
    """Data folders that none of the newest `keep` versions uses, with the last that did.

    Give them to the storage's own clean-up once no reader is that far behind; nothing here
    deletes files. Folders of runs that have not published yet are never listed.
    """
    newest = current(spark, root).number
    kind = "struct<number: int, tables: map<string, struct<parts: map<string, string>>>>"
    versions = spark.read.text(os.path.join(root, VERSIONS)).select(F.from_json("value", kind).alias("v"))
    folders = F.flatten(F.transform(F.map_values("v.tables"), lambda t: F.map_values(t["parts"])))
    return (versions.select("v.number", F.explode(folders).alias("folder")).groupBy("folder")
            .agg(F.max("number").alias("last_version")).filter(F.col("last_version") <= newest - keep))
