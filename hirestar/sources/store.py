"""A warehouse in hash buckets, of which a load batch rewrites only those it touches.

Rows of dimensions are placed by their names, and rows about postings by job_id.
A batch reads the buckets that its own keys fall into, applies itself to them, and
writes these buckets anew into a folder of its own.  The change log and the rejects
only grow.  ``_commits/<n>.json`` names the folder in which each bucket now lives; it
is written under a temporary name and renamed, which is atomic on HDFS and POSIX file
systems.  Readers and restarts use the highest ``n`` only, so a batch stopped half-way
leaves a folder that nothing reads.  Paths go through Hadoop's FileSystem, so the store
can live on any shared file system Spark can write to.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hirestar import schemas
from hirestar.functions.skills import skill_tokens
from hirestar.functions.text import norm_key
from hirestar.plans.load import Warehouse
from hirestar.sources.conform import conform_postings

#: Which columns place a row of each table in a bucket.
KEYS = {
    "dim_company": ["company_name"], "dim_location": ["city", "country"], "dim_role": ["role_name"],
    "dim_portal": ["portal_name"], "dim_date": ["full_date"], "dim_skill": ["skill_name"],
    "fact_job": ["job_id"], "job_skill": ["job_id"], "job_phrase": ["job_id"], "job_entity": ["job_id"],
}
LOGS = ["audit_log", "rejects"]
TABLES = [*KEYS, *LOGS]


class WarehouseStore:
    """``buckets`` is fixed by the first commit; choose it so that a bucket of the
    largest table fits one task."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self.buckets = buckets
        found = self.latest()
        if found:
            self.buckets = found["buckets"]

    def _names(self, folder: str) -> list[str]:
        path = self._Path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def latest(self) -> dict | None:
        """The record of the last committed batch, or None."""
        numbers = [int(name[:-5]) for name in self._names(f"{self.root}/_commits")
                   if name.endswith(".json") and name[:-5].isdigit()]
        if not numbers:
            return None
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{max(numbers)}.json"))
        try:
            jvm = self.spark.sparkContext._jvm
            text = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return json.loads(text)

    def _bucket(self, table: str, *columns: Column) -> Column:
        keys = [norm_key(c) if table.startswith("dim_") and table != "dim_date" else c for c in columns]
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def touched(self, postings: DataFrame) -> dict[str, set[int]]:
        """The buckets that raw posting versions fall into, for each table."""
        rows = conform_postings(postings).withColumnRenamed("posting_date", "full_date")

        def place(table: str, bucket: Column) -> Column:
            return F.struct(F.lit(table).alias("table"), bucket.alias("bucket"))

        places = [place(t, self._bucket(t, *map(F.col, names))) for t, names in KEYS.items() if t != "dim_skill"]
        skills = F.transform(F.coalesce(skill_tokens("skills_string"), F.array().cast("array<string>")),
                             lambda t: place("dim_skill", self._bucket("dim_skill", t)))
        found: dict[str, set[int]] = defaultdict(set)
        # At most one row for each table and bucket.
        for table, bucket in rows.select(F.inline(F.concat(F.array(*places), skills))).distinct().collect():
            found[table].add(bucket)
        return found

    def _table(self, name: str, paths: list[str]) -> DataFrame:
        schema = schemas.WAREHOUSE[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, touched: dict[str, set[int]] | None = None) -> Warehouse:
        """The last committed warehouse; with ``touched``, only these buckets and no logs."""
        record = self.latest()
        if record is None:
            return Warehouse.empty(self.spark)

        def bucketed(name: str) -> DataFrame:
            live = defaultdict(list)
            for bucket, folder in record["tables"].get(name, {}).items():
                if touched is None or int(bucket) in touched[name]:
                    live[folder].append(bucket)
            return self._table(name, [f"{self.root}/data/{folder}/{name}/bucket={{{','.join(own)}}}"
                                      for folder, own in live.items()])

        with ThreadPoolExecutor(max_workers=8) as pool:
            tables = dict(zip(KEYS, pool.map(bucketed, KEYS)))
        for name in LOGS:
            folders = record["logs"].get(name, []) if touched is None else []
            tables[name] = self._table(name, [f"{self.root}/data/{folder}/{name}" for folder in folders])
        return Warehouse(tables, record["counters"], record["last_seq"])

    def commit(self, batch: Warehouse, touched: dict[str, set[int]], last_seq: int | None, **extra) -> dict:
        """Write what a batch made of the ``touched`` buckets, and its log rows; then
        record atomically where everything lives.  Fails if another batch came first."""
        before = self.latest() or {"n": 0, "tables": {}, "logs": {}}
        folder = uuid.uuid4().hex

        def write(name: str) -> None:
            rows = batch[name].select(*schemas.WAREHOUSE[name].fieldNames())
            out = f"{self.root}/data/{folder}/{name}"
            if name in LOGS:
                rows.write.parquet(out)
            else:
                (rows.withColumn("bucket", self._bucket(name, *map(F.col, KEYS[name]))).repartition("bucket")
                 .write.partitionBy("bucket").parquet(out))

        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, TABLES))
        tables = {}
        for name in KEYS:
            kept = {b: f for b, f in before["tables"].get(name, {}).items() if int(b) not in touched[name]}
            new = [n.partition("=")[2] for n in self._names(f"{self.root}/data/{folder}/{name}") if "=" in n]
            tables[name] = kept | dict.fromkeys(new, folder)
        logs = {name: before["logs"].get(name, []) + [folder] for name in LOGS}
        record = {"n": before["n"] + 1, "buckets": self.buckets, "last_seq": last_seq, "counters": batch.counters,
                  "tables": tables, "logs": logs, **extra}
        final = self._Path(f"{self.root}/_commits/{record['n']}.json")
        temporary = self._Path(f"{self.root}/_commits/.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(temporary, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(temporary, final):
            raise RuntimeError(f"batch {record['n']} is already committed")
        return record
