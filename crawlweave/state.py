"""An immutable container for the five core crawl tables."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlweave.plans.frames import empty_frame
from crawlweave.schemas import STORE_TABLES


@dataclasses.dataclass(frozen=True, eq=False)
class CrawlState:
    """The full state of a crawl. Operators return a new state and leave the old one usable.

    Attributes:
        urls: Every known URL, with its ID and crawl status.
        links: Links as crawled, with aliases unresolved.
        redirects: The latest redirect from each URL.
        pages: Page content, keyed by canonical URL.
        ranks: The published link ranks.
        last_id: The highest ID ever assigned, even if its URL has been deleted. ``None`` if not
            recorded, in which case the highest stored ID is used.
    """

    urls: DataFrame
    links: DataFrame
    redirects: DataFrame
    pages: DataFrame
    ranks: DataFrame
    last_id: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> CrawlState:
        """Create a state from the given tables, defaulting the rest to empty."""
        missing = STORE_TABLES.keys() - tables.keys()
        empty_tables = {
            name: empty_frame(spark, STORE_TABLES[name].schema) for name in missing
        }
        return cls(**tables, **empty_tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORE_TABLES}

    def replace(self, **changes: DataFrame | int) -> CrawlState:
        return dataclasses.replace(self, **changes)

    def highest_id(self) -> int:
        """Return the ID high-water mark. All higher IDs are unused."""
        if self.last_id is not None:
            return self.last_id
        return max(self.urls.agg(F.max("id")).first()[0] or 0, 0)
