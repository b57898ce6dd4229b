"""Export and load messages as JSON Lines files, with `data` encoded in base64."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import utc_date
from gaugehouse.operators.columns import select_with_pushdown_barrier, all_not_null
from gaugehouse.operators.concurrency import run_concurrently
from gaugehouse.sources import schemas
from gaugehouse.sources.messages import KIND_OR_OTHER, with_record_type
from gaugehouse.sources.scratch import staged
from gaugehouse.sources.table import MicroBatch, Table
from gaugehouse.streaming.job import MAX_BATCH_BYTES, TableJob, create_file_reader

# Gzip files are not splittable, so a single task has to read each file in full.
LINES_PER_GZIP_FILE = 250_000


def export_landing(
    landing: DataFrame, output_dir: str, files: int | None = None, *, gzip: bool = False
) -> None:
    """Export landing rows to a new directory, preserving payload bytes and microsecond precision.

    If `files` is not set, each partition is written to one file without a shuffle. With `gzip`
    there is no shuffle either: partitions are split into compressed files with a capped line
    count, and `files` is the minimum number of files, provided there are enough rows.
    """
    if gzip:
        lines_per_file = min(
            max(landing.count() // (files or 1), 1), LINES_PER_GZIP_FILE
        )
        writer = landing.write.options(
            compression="gzip", maxRecordsPerFile=lines_per_file
        )
    else:
        writer = (landing.repartition(files, "message_id") if files else landing).write
    writer.json(output_dir, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` and add the landing columns, plus a `reason` if it is not a valid message."""
    schema = f"{schemas.LANDING}, unread string"
    parsed = lines.selectExpr(
        "*",
        f"from_json(line, '{schema}', map('columnNameOfCorruptRecord', 'unread')) AS parsed",
    )
    has_required_fields = all_not_null(
        ["parsed.subscription_name", "parsed.message_id", "parsed.publish_time"]
    )
    # `from_json` stops after one object and would silently drop a second one on the same line.
    reason = f"""CASE
        WHEN NOT json_array_length(concat('[', line, ']')) <=> 1 THEN 'unreadable_line'
        WHEN parsed.unread IS NOT NULL THEN 'wrong_type'
        WHEN NOT {has_required_fields} THEN 'incomplete_envelope' END"""
    columns = {name: f"parsed.{name}" for name in schemas.column_names(schemas.LANDING)}
    return select_with_pushdown_barrier(
        parsed, lines.columns, columns | {"reason": reason}
    )


class ExportLoader(TableJob):
    """Loads exported files into a landing table partitioned by kind and publish date.

    Spark's file source tracks processed files, so each file is loaded exactly once, even if the
    same directory is loaded repeatedly or the job restarts.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.landing = Table(
            spark,
            f"{root}/landing",
            f"{schemas.LANDING}, record_type string, publish_date date",
            "Messages loaded from exported files",
            partition_by={"record_type": "record_type", "publish_date": "publish_date"},
        )
        self.rejected_lines = Table(
            spark,
            f"{root}/rejected_lines",
            "file string, line string, reason string",
            "Lines of exported files that are not messages",
        )

    def load(self, input_dir: str, *, max_batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Load the files in `input_dir` that have not been loaded yet."""
        files = create_file_reader(self.spark, max_batch_bytes).text(input_dir)
        lines = files.selectExpr("_metadata.file_path AS file", "value AS line")
        self.start(lines).awaitTermination()

    def apply(self, batch: DataFrame, step: MicroBatch) -> None:
        lines = parse_export_lines(batch).selectExpr(
            "* EXCEPT (line)", "IF(reason IS NULL, NULL, line) AS line"
        )
        with staged(lines) as parsed:
            messages = with_record_type(parsed.where("reason IS NULL")).selectExpr(
                "* EXCEPT (record_type)",
                f"{KIND_OR_OTHER} AS record_type",
                f"{utc_date('publish_time')} AS publish_date",
            )
            run_concurrently(
                self.spark,
                lambda: self.landing.append(messages, step=step),
                lambda: self.rejected_lines.append(
                    parsed.where("reason IS NOT NULL"), step=step
                ),
            )

    def result(self) -> DataFrame:
        return self.landing.read()
