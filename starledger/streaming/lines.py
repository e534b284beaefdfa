"""Continuous loads of order lines joined to their order headers.

Headers and lines arrive as separate streams, in any order: a line may
come before its header, and some headers never come. Both streams are
mapped to one envelope and processed together by ``foreachBatch``:

* the batch's headers are added to a header store;
* the batch's lines plus the lines still waiting from earlier batches are
  joined to every header stored so far;
* lines that found their header are written to the output, the others
  become the new waiting set;
* per-month revenue of the lines written in the batch is stored as a
  partial aggregate.

The header store is partitioned by micro-batch and by a hash bucket of
the order key. Lines carry the same bucket; each batch collects the set
of buckets its lines fall in (at most ``buckets`` numbers) and reads only
those partitions of the store, so a small batch does not scan the whole
history. A large batch is joined in more tasks, so that no task's share grows
with the batch.

Every write goes to a folder named after the micro-batch id and replaces
it. Structured Streaming re-runs an unfinished batch with the same id and
the same input after a restart, so a stop at any point neither loses nor
duplicates a row: the sink is idempotent per batch. ``finish`` writes the
lines still waiting (whose header never came) with NULL header fields,
again into a folder it replaces, so calling it after more input arrives
keeps the output exact.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.functions.expressions import exact_line_total, float_line_total, month_start
from starledger.schemas import SOURCE_SCHEMAS
from starledger.sources.warehouse import is_missing_path

LINE_FIELDS = [("product_id", T.LongType()), ("unit_price", T.DecimalType(19, 4)),
               ("quantity", T.IntegerType()), ("discount", T.DecimalType(5, 4)),
               ("amount", T.DecimalType(38, 8)), ("line_total", T.DoubleType())]
HEADER_FIELDS = [("customer_code", T.StringType()), ("employee_id", T.LongType()),
                 ("ship_via", T.LongType()), ("order_date", T.TimestampNTZType())]
ENVELOPE_FIELDS = [("source_system", T.StringType()), ("kind", T.StringType()),
                   ("order_id", T.LongType())] + LINE_FIELDS + HEADER_FIELDS
KEY = ["source_system", "order_id"]
#: Hash buckets of the header store.
DEFAULT_BUCKETS = 64


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int").alias("_bucket")


def _envelope(df: DataFrame, source_system: str, kind: str, **cols) -> DataFrame:
    """Map one input stream onto the common envelope; absent fields NULL."""
    out = []
    for name, dtype in ENVELOPE_FIELDS:
        if name == "source_system":
            out.append(F.lit(source_system).alias(name))
        elif name == "kind":
            out.append(F.lit(kind).alias(name))
        elif name in cols:
            out.append(cols[name].cast(dtype).alias(name))
        elif name == "order_id":
            out.append(F.col("order_id").cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, with the declared schema. The table is
    a ``<table>.parquet`` file or folder; it is named by a one-character
    glob so that the file source accepts either form (a plain path must be
    a folder) and new files in a folder are picked up as they land."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}.parque[t]")


def source_a_envelopes(spark: SparkSession, source_dir: str, max_files: int | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    lines = read_stream(spark, source_dir, "order_lines", max_files)
    amount = exact_line_total(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    lines = _envelope(lines, "A", "line", product_id=F.col("product_id"),
                      unit_price=F.col("unit_price"), quantity=F.col("quantity"),
                      discount=F.col("discount"), amount=amount,
                      line_total=amount.cast("double"))
    headers = read_stream(spark, source_dir, "order_headers", max_files)
    headers = _envelope(headers, "A", "header", customer_code=F.col("customer_code"),
                        employee_id=F.col("employee_id"), ship_via=F.col("ship_via"),
                        order_date=F.col("order_date"))
    return lines, headers


def source_b_envelopes(spark: SparkSession, source_dir: str, max_files: int | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    lines = read_stream(spark, source_dir, "bo_order_lines", max_files)
    total = float_line_total(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    lines = _envelope(lines, "B", "line", product_id=F.col("product_id"), line_total=total)
    headers = read_stream(spark, source_dir, "bo_orders", max_files)
    headers = _envelope(headers, "B", "header", order_date=F.col("order_date"))
    return lines, headers


@dataclass
class LineHeaderJoin:
    """The stateful per-batch join. ``root`` holds the header store, the
    waiting lines, the monthly partial sums and the output table. With
    ``keep_lines`` off only the monthly partial sums are kept (lines whose
    header never comes have no month, so they never count). A batch of more than
    ``rows_per_task`` rows is dealt out by order before the join, to tasks of about so many rows at most.
    The batch is read again for each step, not cached: cached parts are as large as files."""

    spark: SparkSession
    root: str
    buckets: int = DEFAULT_BUCKETS
    keep_lines: bool = True
    rows_per_task: int = 1_000_000

    @property
    def output_path(self) -> str:
        return f"{self.root}/lines"

    def _path(self, area: str, batch_id: int) -> str:
        return f"{self.root}/{area}/batch={batch_id:012d}"

    def _read_or_none(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise

    def _empty(self, fields) -> DataFrame:
        schema = T.StructType([T.StructField(n, t) for n, t in fields])
        return self.spark.createDataFrame([], schema)

    def _store_schema(self) -> T.StructType:
        fields = [("source_system", T.StringType()), ("order_id", T.LongType()), *HEADER_FIELDS,
                  ("batch", T.LongType()), ("_bucket", T.IntegerType())]
        return T.StructType([T.StructField(n, t) for n, t in fields])

    def _write_unmatched(self, waiting: DataFrame) -> None:
        """Replace the output's lines without a header."""
        waiting.select(*KEY, *[n for n, _ in LINE_FIELDS],
                       *[F.lit(None).cast(t).alias(n) for n, t in HEADER_FIELDS]) \
            .write.mode("overwrite").parquet(f"{self.root}/lines/batch=unmatched")

    def _no_lines(self) -> DataFrame:
        return self._empty([("source_system", T.StringType()), ("order_id", T.LongType())]
                           + LINE_FIELDS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.keep_lines:
            # Lines given up by an earlier ``finish`` may find their header now.
            self._write_unmatched(self._no_lines())
        headers = batch.where(F.col("kind") == "header") \
            .select(*KEY, *[n for n, _ in HEADER_FIELDS], _bucket(self.buckets))
        (headers.write.mode("overwrite").partitionBy("_bucket")
                .parquet(self._path("headers", batch_id)))
        lines = batch.where(F.col("kind") == "line") \
            .select(*KEY, *[n for n, _ in LINE_FIELDS], _bucket(self.buckets))
        waiting = self._read_or_none(self._path("waiting", batch_id - 1)) \
            if batch_id > 0 else None
        candidates = lines if waiting is None else lines.unionByName(waiting)
        rows = batch.count() if waiting is None else batch.count() + waiting.count()
        if rows > self.rows_per_task:
            tasks = max(-(-rows // self.rows_per_task), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            candidates = candidates.repartition(tasks, *KEY, "_bucket")
        needed = [row[0] for row in candidates.select("_bucket").distinct().collect()]
        # The declared schema also reads a store without any header yet.
        store = (self.spark.read.schema(self._store_schema()).parquet(f"{self.root}/headers")
                 .where((F.col("batch") <= batch_id) & F.col("_bucket").isin(needed))
                 .drop("batch").withColumn("_found", F.lit(True)))
        joined = candidates.join(store, [*KEY, "_bucket"], "left").persist()
        try:
            found = joined.where(F.col("_found").isNotNull()).drop("_found", "_bucket")
            if self.keep_lines:
                found.write.mode("overwrite").parquet(self._path("lines", batch_id))
            (joined.where(F.col("_found").isNull())
                   .select(*KEY, *[n for n, _ in LINE_FIELDS], "_bucket")
                   .write.mode("overwrite").parquet(self._path("waiting", batch_id)))
            monthly = (found.where(F.col("order_date").isNotNull())
                       .groupBy("source_system",
                                month_start(F.col("order_date")).alias("year_month"))
                       .agg(F.sum("amount").alias("amount"),
                            F.sum("line_total").alias("line_total")))
            monthly.write.mode("overwrite").parquet(self._path("monthly", batch_id))
            self.spark.range(1).write.mode("overwrite").parquet(self._path("done", batch_id))
        finally:
            joined.unpersist()

    def last_batch(self) -> int | None:
        """The newest finished batch; its waiting lines may well be none."""
        done = self._read_or_none(f"{self.root}/done")
        return None if done is None else done.select(F.max("batch")).first()[0]

    def finish(self) -> None:
        """Write the lines whose header never arrived, header fields NULL."""
        if not self.keep_lines:
            return
        last = self.last_batch()
        self._write_unmatched(self._no_lines() if last is None else self.spark.read.schema(
            self._no_lines().schema).parquet(self._path("waiting", last)))

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).drop("batch")

    def monthly(self) -> DataFrame:
        partials = self._read_or_none(f"{self.root}/monthly")
        if partials is None:
            return self._empty([("source_system", T.StringType()), ("year_month", T.DateType()),
                                ("amount", T.DecimalType(38, 8)), ("line_total", T.DoubleType())])
        return partials.drop("batch")


def run_line_stream(spark: SparkSession, streams: list[DataFrame], root: str,
                    checkpoint: str | None = None, job: LineHeaderJoin | None = None
                    ) -> LineHeaderJoin:
    """Process everything available on ``streams`` (an availableNow
    trigger), then write the unmatched lines. Resumes from ``checkpoint``
    (default: ``root/_checkpoint``) when run again."""
    job = job or LineHeaderJoin(spark, root.rstrip("/"))
    union = streams[0]
    for other in streams[1:]:
        union = union.unionByName(other)
    query = (union.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", checkpoint or f"{job.root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    job.finish()
    return job


def start_line_stream(spark: SparkSession, streams: list[DataFrame], root: str,
                      processing_time: str = "1 minute", checkpoint: str | None = None):
    """Run the join continuously with a processing-time trigger and return
    the running query and its state. Call ``job.finish()`` once the input
    is known to be complete to write the lines whose header never came."""
    job = LineHeaderJoin(spark, root.rstrip("/"))
    union = streams[0]
    for other in streams[1:]:
        union = union.unionByName(other)
    query = (union.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", checkpoint or f"{job.root}/_checkpoint")
             .trigger(processingTime=processing_time).start())
    return query, job


# -- queries ----------------------------------------------------------------------------------

ENRICHED_COLUMNS = ["order_id", "product_id", "customer_code", "employee_id", "ship_via",
                    "order_date", "quantity", "unit_price", "discount", "line_total"]


def _stream_root(spark: SparkSession, source_dir: str, name: str, root: str | None) -> str:
    """The folder of a stream's state: a new one for each run, unless the caller
    names one to resume."""
    from starledger.session import default_output_dir
    return root or default_output_dir(spark, source_dir, f"streams/{name}-{uuid.uuid4()}")


def stream_order_lines_enriched(spark: SparkSession, source_dir: str, root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous load of source A lines joined to their headers; returns
    the loaded table."""
    lines, headers = source_a_envelopes(spark, source_dir, max_files_per_trigger)
    job = run_line_stream(spark, [lines, headers],
                          _stream_root(spark, source_dir, "enriched", root))
    return job.lines().select(*ENRICHED_COLUMNS)


def stream_revenue_by_month(spark: SparkSession, source_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly revenue kept up to date as orders stream in; late orders
    count in their own order month. The result adds up the per-batch
    partial sums."""
    lines, headers = source_a_envelopes(spark, source_dir, max_files_per_trigger)
    target = _stream_root(spark, source_dir, "monthly", root).rstrip("/")
    job = run_line_stream(spark, [lines, headers], target,
                          job=LineHeaderJoin(spark, target, keep_lines=False))
    return (job.monthly().groupBy("year_month")
               .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,8)"))
                    .cast("double").alias("revenue")))


def stream_unified_lines(spark: SparkSession, source_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous feed of both systems' lines into one conformed table."""
    a_lines, a_headers = source_a_envelopes(spark, source_dir, max_files_per_trigger)
    b_lines, b_headers = source_b_envelopes(spark, source_dir, max_files_per_trigger)
    job = run_line_stream(spark, [a_lines, a_headers, b_lines, b_headers],
                          _stream_root(spark, source_dir, "unified", root))
    return job.lines().select("source_system", "order_id", "product_id", "order_date",
                              "line_total")
