"""Readers for an exported store and its feeds, each a Parquet file or directory of a fixed name."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave import schemas
from crawlweave.files import Folder
from crawlweave.session import configure
from crawlweave.state import CrawlState

SCHEMAS = {
    **{f"crawl_{name}": spec.schema for name, spec in schemas.STORE_TABLES.items()},
    "crawl_batches": schemas.CRAWL_BATCHES,
    "staged_pages": schemas.STAGED_PAGES,
    "failure_updates": schemas.FAILURE_UPDATES,
    "id_changes": schemas.ID_CHANGES,
    "url_requests": schemas.URL_REQUESTS,
    "search_queries": schemas.SEARCH_QUERIES,
    "backup_rows": schemas.BACKUP_ROWS,
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files. By default, each micro-batch reads all new files."""
    reader = spark.readStream.schema(schema)
    if files_per_delivery is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    # Spark would otherwise skip a file that arrives with a modification time over a week old.
    return reader.option("maxFileAge", "36500d").parquet(path)


class DataFolder:
    """Reads the tables of a data folder with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str) -> DataFrame:
        # The file stream source accepts a single file only if its path is a glob pattern.
        return read_parquet_stream(
            self.spark, f"{self.path}/{{{name}.parquet}}", SCHEMAS[name]
        )

    def requested(self, action: str) -> DataFrame:
        """Return the ``url`` of every operator request with the given action."""
        return self.read("url_requests").filter(F.col("action") == action).select("url")

    def store_locations(self) -> dict[str, str]:
        """Return the path of each exported store table. All five must exist."""
        files = {f"crawl_{name}.parquet" for name in schemas.STORE_TABLES}
        if missing := files - set(Folder(self.spark, self.path).names()):
            raise FileNotFoundError(f"{self.path} lacks {', '.join(sorted(missing))}.")
        return {name: self.location(f"crawl_{name}") for name in schemas.STORE_TABLES}

    @cached_property
    def state(self) -> CrawlState:
        """The crawl state loaded from the exported store."""
        return CrawlState(
            **{name: self.read(f"crawl_{name}") for name in self.store_locations()}
        )
