"""Session-level helpers: the shared work folder, written intermediate tables and
size-checked broadcasts.

Intermediate tables that many jobs start from (the bronze table above all) are
written once as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back.  A written table cuts the lineage, so
a lost executor costs a re-read of Parquet rather than a recomputation of the
unpivot, the donor search and the join.  The folder name carries a fingerprint
of the input files (path, size, modification time), so a changed input never
reuses a stale table.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.RLock()

#: How large tables are written.  Times rise from reading to reading, so their differences take a
#: fraction of the space that times or a dictionary of them would.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary#data_hora": "false"}


def work_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/") if d else None


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


_CODE_VERSION: list[str] = []


def code_version() -> str:
    """Hash of this package's source files, so a changed job never reuses a table built by older code."""
    if not _CODE_VERSION:
        import pathlib

        root = pathlib.Path(__file__).resolve().parent
        h = hashlib.sha1()
        for f in sorted(root.rglob("*.py")):
            h.update(f.relative_to(root).as_posix().encode())
            h.update(f.read_bytes())
        _CODE_VERSION.append(h.hexdigest()[:10])
    return _CODE_VERSION[0]


#: How file statuses are written out: path, whether it is a folder, and the rest with length and times.
_STATUS = re.compile(r"path=(.*?); isDirectory=(true|false);(.*?)(?=FileStatus\{path=|$)", re.DOTALL)
_SIZE_AND_TIME = re.compile(r"\b(?:length|modification_time)=\d+")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the files behind ``paths``: their names, sizes and modification times."""
    h = hashlib.sha1()
    for path in paths:
        fs, p, jvm = _hadoop_fs(spark, path)
        # A folder's files come over as one text, however many there are.
        text = jvm.scala.runtime.ScalaRunTime.stringOf
        listings = [text(fs.globStatus(p))]
        while listings:
            for name, is_folder, about in _STATUS.findall(listings.pop()):
                if is_folder == "true":
                    listings.append(text(fs.listStatus(jvm.org.apache.hadoop.fs.Path(name))))
                else:
                    h.update(f"{name}|{'|'.join(_SIZE_AND_TIME.findall(about))};".encode())
        h.update(f"#{path}".encode())
    return h.hexdigest()[:16]


def stored_table(
    spark: SparkSession,
    name: str,
    inputs: list[str],
    build,
    *,
    version: str = "1",
) -> DataFrame:
    """Return table ``name`` built by ``build()`` from ``inputs``, written once per input state."""
    return spark.read.parquet(stored_path(spark, name, inputs, build, version=version))


def stored_path(
    spark: SparkSession, name: str, inputs: list[str], build, *, version: str = "1", buckets: tuple[int, list[str]] | None = None,
    rows_per_file: int = 0,
) -> str:
    """Folder of table ``name`` for the present state of ``inputs``.

    A table that isn't there yet is written under a unique temporary name and renamed into
    place when complete, so readers never see a partial table.  ``buckets`` gives the number
    of files and the columns by which rows are dealt to them; ``rows_per_file`` limits a file's rows.
    """
    base = shared_dir(spark)
    key = f"{name}-v{version}-{code_version()}-{input_fingerprint(spark, inputs)}"
    final = f"{base}/smogline-tables/{key}"
    with _LOCK:
        fs, final_path, jvm = _hadoop_fs(spark, final)
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(final + "/_SUCCESS")):
            tmp = f"{base}/smogline-tables/_tmp-{key}-{uuid.uuid4().hex}"
            if buckets is None:
                build().write.options(**COMPACT, maxRecordsPerFile=rows_per_file).mode("errorifexists").parquet(tmp)
            else:
                draft = table_name(tmp)
                build().write.options(**COMPACT).bucketBy(buckets[0], *buckets[1]).option("path", tmp).format("parquet").saveAsTable(draft)
                spark.sql(f"DROP TABLE {draft}")  # the files stay
            fs.mkdirs(final_path.getParent())
            if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), final_path):
                # Another writer finished first; its table is complete and identical.
                if not fs.exists(jvm.org.apache.hadoop.fs.Path(final + "/_SUCCESS")):
                    raise RuntimeError(f"could not publish table {final}")
    return final


def parts_for(spark: SparkSession, path: str, part_bytes: int = 2 * 1024 * 1024) -> int:
    """In how many parts to deal out the table at ``path``, so that a task can hold one in memory."""
    fs, p, _ = _hadoop_fs(spark, path)
    return max(1, -(-fs.getContentSummary(p).getLength() // part_bytes))


def stored_buckets(
    spark: SparkSession, name: str, inputs: list[str], build, keys: list[str], n_buckets: int, *, order: str, version: str = "1"
) -> DataFrame:
    """Like ``stored_table``, with all rows of the same ``keys`` in one of ``n_buckets`` files, sorted by them and ``order``.

    Later groupings, windows and joins by these keys read the files as they are: no row is moved.
    """
    def dealt() -> DataFrame:
        return build().repartition(n_buckets, *keys).sortWithinPartitions(*keys, order)

    path = stored_path(spark, name, inputs, dealt, version=version, buckets=(n_buckets, keys))
    table = f"smogline_{hashlib.sha1(path.encode()).hexdigest()}"
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) "
            f"INTO {n_buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(table)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared work folder for one job's outputs.

    On a cluster ``spark.checkpoint.dir`` must name a folder that all executors share.
    """
    path = f"{shared_dir(spark)}/smogline-runs/{name}-{uuid.uuid4().hex}"
    for made in _NOTED:
        made.append(path)
    return path


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder; a session on a single machine that names none gets a temporary one."""
    if work_dir(spark) is None:
        if not re.match(r"local(\[[^,]*\])?$", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="smogline-"))
    return work_dir(spark)


def table_name(path: str) -> str:
    """A catalog name for a table kept in a folder that ``scratch_path`` named."""
    return re.sub(r"\W", "_", path.rpartition("/")[2])


#: Lists that take down the folders named by ``scratch_path``.
_NOTED: list[list[str]] = []


@contextmanager
def noting_scratch(made: list[str]) -> Iterator[None]:
    """Add to ``made`` every scratch folder that the enclosed steps name."""
    _NOTED.append(made)
    try:
        yield
    finally:
        _NOTED.remove(made)


def drop_scratch(spark: SparkSession, made: list[str]) -> None:
    """Delete the scratch folders of steps whose results are no longer read, with their tables."""
    while made:
        path = made.pop()
        spark.sql(f"DROP TABLE IF EXISTS {table_name(path)}")
        fs, p, _ = _hadoop_fs(spark, path)
        fs.delete(p, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage.

    Steps that need a result more than once, or that must survive a lost executor without
    working it out again, start from such a table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged, so the planner falls back to a shuffle join (and AQE may still
    switch to a broadcast at run time from the measured size).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast columns to ``spec``, a ``"name type, name type"`` list."""
    parts, depth, cur = [], 0, ""
    for ch in spec:
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
            continue
        depth += (ch == "<") - (ch == ">")
        cur += ch
    parts.append(cur)
    cols = []
    for part in parts:
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*cols)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's default parallelism when its input has fewer partitions.

    A few large input files can give fewer splits than there are cores; a
    round-robin repartition of the (still wide, not yet unpivoted) rows then
    lets the expensive stages use every core.  Large inputs already have
    more splits than cores and are left as they are, with no shuffle added.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
