"""The bronze log: landing raw rows as JSON payloads with lineage, and reading
them back per entity.

Every raw row becomes one bronze row: its fields (all but the landing path)
packed as a JSON object of their stored text, NULL fields left out, plus the
source system, entity, landing path, one batch id and one ingestion time
shared by all entities of the run.

Every run appends its rows as a new version of the log, partitioned by ingestion
date. What a stopped run left behind is in no version, so ``read_committed`` does not
see it, and the next run lands those rows again. Many runs leave many small files;
``compact`` merges them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.commerce import ENTITIES, entity
from tidemark.operators.typed import is_json_object, parse_payload
from tidemark.session import new_run_folder, use_utc
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.versions import Version, current_version, hadoop_fs, publish, read_current

BRONZE_SCHEMA = (
    "payload string, source_system string, entity string, source_file string,"
    " ingestion_ts timestamp, ingestion_date date, batch_id string"
)
BRONZE_COLUMNS = ("payload", "source_system", "entity", "source_file", "ingestion_ts", "ingestion_date", "batch_id")


def run_clock() -> dt.datetime:
    """One UTC instant for a run, at microsecond precision."""
    return dt.datetime.now(dt.timezone.utc)


def pack_rows(raw: DataFrame, entity_name: str, source_system: str, batch_id: str, ingestion_ts: dt.datetime) -> DataFrame:
    """Bronze rows for one entity's raw rows; values are kept exactly as stored."""
    fields = [c for c in raw.columns if c != "source_file"]
    ts = F.lit(ingestion_ts).cast("timestamp")
    return raw.select(
        F.to_json(F.struct(*fields)).alias("payload"),
        F.lit(source_system).alias("source_system"),
        F.lit(entity_name).alias("entity"),
        F.col("source_file"),
        ts.alias("ingestion_ts"),
        F.to_date(ts).alias("ingestion_date"),
        F.lit(batch_id).alias("batch_id"),
    )


def read_committed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Rows of the bronze log at a path, without those of runs that never completed."""
    return read_current(spark, bronze_path, BRONZE_SCHEMA)


def append_bronze(rows: DataFrame, bronze_path: str, batch_id: str, notes: Mapping | None = None) -> dict[str, int]:
    """Append the rows of one batch as a new version of the log; rows landed per entity.

    Counts are read back from the files just written.
    """
    spark = rows.sparkSession
    before = current_version(spark, bronze_path)
    after = publish(rows, bronze_path, "ingestion_date", based_on=before, notes=notes)
    new = set(after.folders) - set(before.folders if before else ())
    landed = after.read(spark, new).where(F.col("batch_id") == batch_id).groupBy("entity").agg(F.count("*").alias("rows"))
    return dict.fromkeys(sorted(ENTITIES), 0) | {r["entity"]: r["rows"] for r in landed.collect()}


def _files(spark: SparkSession, folder: str) -> list[int]:
    """Sizes of the data files in a folder."""
    fs, path = hadoop_fs(spark, folder)
    return [s.getLen() for s in fs.listStatus(path) if not s.getPath().getName().startswith(("_", "."))]


def compact(spark: SparkSession, bronze_path: str, target_bytes: int = 128 << 20) -> Version | None:
    """Merge the files of each ingestion date into as few of about ``target_bytes`` as hold them.

    No row changes. Dates that have no file too many keep theirs. The old version stays
    readable until the new one is listed, and the old files stay for those who read them.
    """
    version = current_version(spark, bronze_path)
    if version is None:
        return None
    files, size = Counter(), Counter()
    for folder in version.folders:
        sizes = _files(spark, f"{version.table_dir}/{folder}")
        date = folder.rpartition("=")[2]
        files[date] += len(sizes)
        size[date] += sum(sizes)
    wanted = {date: max(1, -(-size[date] // target_bytes)) for date in files}
    dates = [date for date in files if files[date] > wanted[date]]
    if not dates:
        return version
    shares = F.broadcast(spark.createDataFrame([(dt.date.fromisoformat(d), wanted[d]) for d in dates], "ingestion_date date, files long"))
    rows = version.read(spark, version.holding("ingestion_date", dates)).join(shares, "ingestion_date")
    # Rows are dealt in turn, so copies of one payload do not fill a file; a task that is repeated deals alike.
    dealt = rows.withColumn("file", F.monotonically_increasing_id() % F.col("files"))
    tasks = min(sum(wanted[d] for d in dates), 10_000)
    arranged = dealt.repartition(tasks, "ingestion_date", "file").select(*version.schema.fieldNames())
    return publish(arranged, bronze_path, "ingestion_date", based_on=version, replaces=dates, rebalance=False)


def landing_rows(
    raw_tables: dict[str, DataFrame], source_system: str, batch_id: str, ingestion_ts: dt.datetime
) -> DataFrame:
    parts = [pack_rows(df, name, source_system, batch_id, ingestion_ts) for name, df in raw_tables.items()]
    return reduce(DataFrame.unionByName, parts)


def ingest(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    bronze_path: str,
    source_system: str = "storefront",
    known_bronze: DataFrame | None = None,
    batch_id: str | None = None,
    ingestion_ts: dt.datetime | None = None,
) -> tuple[str, dict[str, int]]:
    """Land raw rows of every entity in the bronze log; returns batch id and counts.

    With ``known_bronze``, rows from a landing file that the bronze log already
    holds for the same entity are skipped, which makes reruns and restarts
    land each file exactly once.
    """
    batch_id = batch_id or str(uuid.uuid4())
    ingestion_ts = ingestion_ts or run_clock()
    rows = landing_rows(raw_tables, source_system, batch_id, ingestion_ts)
    if known_bronze is not None:
        landed_files = known_bronze.select("entity", "source_file").distinct()
        rows = rows.join(landed_files, ["entity", "source_file"], "left_anti").select(*BRONZE_COLUMNS)
    return batch_id, append_bronze(rows, bronze_path, batch_id)


def raw_tables_of(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, tables_dir, spec.raw_table) for spec in ENTITIES.values()}


def entity_rows(bronze: DataFrame, entity_name: str) -> DataFrame:
    return bronze.where(F.col("entity") == F.lit(entity_name))


def malformed_payloads(bronze: DataFrame) -> DataFrame:
    return bronze.where(~is_json_object("payload"))


def reingested_files(bronze: DataFrame) -> DataFrame:
    """Landing files loaded by two or more ingest runs."""
    return (
        bronze.groupBy("entity", "source_file")
        .agg(
            F.count_distinct("batch_id").alias("runs"),
            F.count(F.lit(1)).alias("rows"),
            F.min("ingestion_ts").alias("first_ingested"),
            F.max("ingestion_ts").alias("last_ingested"),
        )
        .where(F.col("runs") >= 2)
    )


# --- queries over a table folder ------------------------------------------------


def bronze_ingest_job(spark: SparkSession, tables_dir: str, source_system: str = "storefront") -> DataFrame:
    """Land every raw row in a new bronze log; returns the rows this run landed."""
    use_utc(spark)
    store = new_run_folder(spark, "bronze")
    path = table_path(store, "bronze_log")
    batch_id, _ = ingest(spark, raw_tables_of(spark, tables_dir), path, source_system)
    return read_committed(spark, path).where(F.col("batch_id") == batch_id)


def bronze_ingest_new_files_job(
    spark: SparkSession, tables_dir: str, source_system: str = "storefront", store_root: str | None = None
) -> DataFrame:
    """Land only rows from landing files the bronze log does not hold yet.

    Known are the given log and what earlier runs landed in ``store_root``, by
    default a new folder. Returns the rows this run landed.
    """
    use_utc(spark)
    store = store_root or new_run_folder(spark, "bronze")
    path = table_path(store, "bronze_log")
    known = read_table(spark, tables_dir, "bronze_log").select(*BRONZE_COLUMNS).unionByName(read_committed(spark, path))
    batch_id, _ = ingest(spark, raw_tables_of(spark, tables_dir), path, source_system, known_bronze=known)
    return read_committed(spark, path).where(F.col("batch_id") == batch_id)


def bronze_entity_rows(spark: SparkSession, tables_dir: str, entity_name: str = "orders") -> DataFrame:
    """Bronze rows of one entity (exact name), all columns, repeats kept."""
    return entity_rows(read_table(spark, tables_dir, "bronze_log"), entity_name)


def bronze_malformed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose payload is not a JSON object, kept with their raw text."""
    return malformed_payloads(read_table(spark, tables_dir, "bronze_log"))


def bronze_reingested_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that two or more ingest runs loaded into bronze."""
    return reingested_files(read_table(spark, tables_dir, "bronze_log"))


def _parse(entity_name):
    spec = entity(entity_name)

    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        use_utc(spark)
        return parse_payload(entity_rows(read_table(spark, tables_dir, "bronze_log"), spec.name), spec)

    query.__name__ = f"bronze_parse_{spec.name}"
    query.__doc__ = f"Bronze {spec.name} payloads parsed into typed, trimmed rows with lineage."
    return query


bronze_parse_customers = _parse("customers")
bronze_parse_products = _parse("products")
bronze_parse_orders = _parse("orders")
bronze_parse_transactions = _parse("transactions")
bronze_parse_events = _parse("events")
