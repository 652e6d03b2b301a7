"""Command-line interface: ``python -m crawlweave COMMAND --option value ...``.

Every option can also be set with an environment variable: CRAWLWEAVE_ plus its uppercase name.
A command exits with an error if a required option is not provided either way.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from crawlweave import schemas
from crawlweave.jobs import cycle, indexing, ingest, maintenance, ranking
from crawlweave.operators.graph.pagerank import RankSettings
from crawlweave.operators.graph.standings import get_top_ranked_deterministic
from crawlweave.operators.integrity import check_integrity
from crawlweave.operators.listings import get_table_sizes
from crawlweave.queries.catalog import all_queries
from crawlweave.session import build_session
from crawlweave.sources.snapshots import Snapshot
from crawlweave.sources.store import Store
from crawlweave.sources.tables import DataFolder, read_parquet_stream
from crawlweave.streaming import crawl_monitors, evictions, failure_monitors
from crawlweave.streaming.deliveries import start_stream
from crawlweave.streaming.service import RANK_INTERVAL, CrawlService

_COMMANDS: dict[str, Callable] = {}
_OPTION_HELP = {
    "store": "folder of the store",
    "data": "data folder with an exported store and its feeds",
    "batches": "Parquet folder of crawl batches",
    "archive": "folder of archived batches, as JSON lines",
    "pages": "Parquet folder of one typed batch",
    "updates": "Parquet folder of failure updates",
    "requests": "Parquet folder of operator requests",
    "changes": "Parquet folder of id changes",
    "backup": "Parquet folder of backup rows",
    "searches": "Parquet folder of search queries",
    "output": "folder to write to",
    "now": "time of the load, in ISO format (default: the current time in UTC)",
    "damping": "share of a URL's rank that follows its links",
    "epsilon": "summed change below which ranking stops",
    "max_iterations": "most steps of a ranking",
    "rank_interval": "seconds between two rankings",
    "poll_seconds": "keep running and look for input this often (default: end with the input)",
    "buckets": "number of buckets",
    "table": "name of the table",
    "per_host": "most URLs per host",
    "name": "name of the run or query",
    "kind": "plain, signed, phrase, languages or spelling",
    "parts": "number of folders per table",
}
_SEARCH_FUNCTIONS = {
    "plain": indexing.search,
    "signed": partial(indexing.search, signs=True),
    "phrase": indexing.search_phrases,
    "languages": indexing.count_languages,
    "spelling": indexing.suggest_spellings,
}


def command(name: str) -> Callable:
    """Register a function as a subcommand. Its parameters after ``spark`` become CLI options."""
    return lambda handler: _COMMANDS.setdefault(name, handler)


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


@command("open")
def _open(spark: SparkSession, store: str) -> None:
    """Open a store, create any missing tables and show table sizes."""
    get_table_sizes(Store.open(spark, store).state).show()


@command("import")
def _import(spark: SparkSession, store: str, data: str) -> None:
    """Create a store by copying the tables in a data directory."""
    Store.new(spark, store).publish(DataFolder(spark, data).state)


@command("bootstrap")
def _bootstrap(spark: SparkSession, store: str, archive: str) -> None:
    """Create a store from an archive of batches."""
    ingest.bootstrap_store(spark, archive, store)


@command("restore")
def _restore(spark: SparkSession, store: str, backup: str) -> None:
    """Create a store from the valid rows of a backup."""
    maintenance.restore(spark, _read_parquet(spark, backup, schemas.BACKUP_ROWS), store)


@command("ingest")
def _ingest(spark: SparkSession, store: str, batches: str) -> None:
    """Merge each unprocessed batch into the store atomically."""
    ingest.ingest_batches(
        Store.open(spark, store), _read_parquet(spark, batches, schemas.CRAWL_BATCHES)
    )


@command("replay")
def _replay(spark: SparkSession, store: str, batches: str, updates: str) -> None:
    """Replay batches and failure updates, interleaved in timestamp order."""
    ingest.replay_feeds(
        Store.open(spark, store),
        _read_parquet(spark, batches, schemas.CRAWL_BATCHES),
        _read_parquet(spark, updates, schemas.FAILURE_UPDATES),
    )


@command("load")
def _load(
    spark: SparkSession, store: str, pages: str, now: datetime | None = None
) -> None:
    """Bulk load one batch, quarantine invalid records and show record counts by outcome."""
    batch = _read_parquet(spark, pages, schemas.STAGED_PAGES)
    result = ingest.bulk_load(Store.open(spark, store), batch, now or datetime.now(UTC))
    result.outcomes.groupBy("outcome").count().show()


@command("load-strictly")
def _load_strict(
    spark: SparkSession, store: str, pages: str, now: datetime | None = None
) -> None:
    """Bulk load one batch, rejecting the entire batch if any record is invalid."""
    batch = _read_parquet(spark, pages, schemas.STAGED_PAGES)
    ingest.load_strict(Store.open(spark, store), batch, now or datetime.now(UTC))


@command("load-and-rank")
def _load_and_rank(
    spark: SparkSession, store: str, pages: str, now: datetime | None = None
) -> None:
    """Load a new crawl, publish it with updated ranks and show the top 20 URLs."""
    batch = _read_parquet(spark, pages, schemas.STAGED_PAGES)
    ranked = ranking.load_and_rank(
        Store.open(spark, store), batch, now or datetime.now(UTC)
    )
    get_top_ranked_deterministic(ranked.state).orderBy("position").show(truncate=False)


@command("rank")
def _rank(
    spark: SparkSession,
    store: str,
    damping: float = RankSettings.damping,
    epsilon: float = RankSettings.epsilon,
    max_iterations: int = RankSettings.max_iterations,
) -> None:
    """Recompute PageRank and replace the published ranks."""
    ranking.refresh_ranks(
        Store.existing(spark, store), RankSettings(damping, epsilon, max_iterations)
    )


@command("evict")
def _evict(spark: SparkSession, store: str, updates: str) -> None:
    """Apply failure updates and evict URLs with too many failures."""
    maintenance.evict(
        Store.existing(spark, store),
        _read_parquet(spark, updates, schemas.FAILURE_UPDATES),
    )


@command("delete")
def _delete(spark: SparkSession, store: str, requests: str) -> None:
    """Delete the URLs listed in requests whose action is 'delete'."""
    delete_requests = _read_parquet(spark, requests, schemas.URL_REQUESTS).filter(
        "action = 'delete'"
    )
    maintenance.delete(Store.existing(spark, store), delete_requests)


@command("rekey")
def _rekey(spark: SparkSession, store: str, changes: str) -> None:
    """Update URL ids, rejecting changes that would violate a key constraint."""
    maintenance.rekey(
        Store.existing(spark, store), _read_parquet(spark, changes, schemas.ID_CHANGES)
    )


@command("prune")
def _prune(spark: SparkSession, store: str) -> None:
    """Remove unreferenced URLs that have never been fetched."""
    maintenance.prune(Store.existing(spark, store))


@command("check")
def _check(spark: SparkSession, store: str) -> int:
    """Check the store's integrity constraints. Exit with status 1 if any are violated."""
    violations = (
        check_integrity(Store.existing(spark, store).state)
        .filter("violations > 0")
        .collect()
    )
    for row in violations:
        print(f"{row.table_name}: {row.violations} rows break {row.rule}")
    return 1 if violations else 0


@command("bucket")
def _bucket(spark: SparkSession, store: str, buckets: int) -> None:
    """Bucket the pages table by id to avoid shuffling it in later jobs."""
    Store.existing(spark, store).bucket_pages(buckets)


@command("partition")
def _partition(spark: SparkSession, store: str, parts: int) -> None:
    """Split each table into the given number of partitions so small changes rewrite only a few."""
    Store.existing(spark, store).snapshot.publish(parts=parts)


@command("export")
def _export(spark: SparkSession, store: str, table: str, output: str) -> None:
    """Export the latest version of a table or side table to a plain Parquet directory."""
    Snapshot.latest(spark, store).read(table).write.parquet(output)


@command("list-unused")
def _list_unused(spark: SparkSession, store: str) -> None:
    """List directories referenced only by older snapshots. Nothing is deleted."""
    for folder in Snapshot.latest(spark, store).unused_folders():
        print(folder)


@command("frontier")
def _frontier(spark: SparkSession, store: str, per_host: int = 10) -> None:
    """Write the next fetch list and mark its URLs as queued."""
    maintenance.hand_out_frontier(Store.existing(spark, store), per_host)


@command("index")
def _index(spark: SparkSession, store: str) -> None:
    """Build the search index. Subsequent jobs keep it in sync with the pages table."""
    Store.existing(spark, store).rebuild_index(places=True)


@command("search")
def _search(
    spark: SparkSession, store: str, searches: str, output: str, kind: str = "plain"
) -> None:
    """Query the stored index. By default, write each query's top ten pages by text and rank."""
    if kind not in _SEARCH_FUNCTIONS:
        raise SystemExit(
            f"There is no search of the kind {kind!r}. Choose {_OPTION_HELP['kind']}."
        )
    queries = _read_parquet(spark, searches, schemas.SEARCH_QUERIES)
    _SEARCH_FUNCTIONS[kind](Store.existing(spark, store), queries).write.parquet(output)


@command("cycle")
def _cycle(
    spark: SparkSession,
    store: str,
    name: str,
    batches: str,
    updates: str,
    searches: str,
) -> None:
    """Ingest, evict, rank, index and search. Reuse the run name to resume an interrupted run."""
    cycle.run_cycle(
        Store.open(spark, store),
        name,
        _read_parquet(spark, batches, schemas.CRAWL_BATCHES),
        _read_parquet(spark, updates, schemas.FAILURE_UPDATES),
        _read_parquet(spark, searches, schemas.SEARCH_QUERIES),
    )


@command("serve")
def _serve(
    spark: SparkSession,
    store: str,
    batches: str,
    rank_interval: float = RANK_INTERVAL,
    poll_seconds: float | None = None,
) -> None:
    """Merge batches as they arrive and refresh the ranks periodically."""
    feed = read_parquet_stream(spark, batches, schemas.CRAWL_BATCHES)
    CrawlService(feed, store, rank_interval, poll_seconds=poll_seconds).run()


@command("watch-evictions")
def _watch_evictions(
    spark: SparkSession, store: str, updates: str, poll_seconds: float | None = None
) -> None:
    """Evict URLs as failure updates arrive, and log the evictions in the store."""
    feed = read_parquet_stream(spark, updates, schemas.FAILURE_UPDATES)
    start_stream(
        feed, store, "failures", evictions.evict_delivery, poll_seconds
    ).awaitTermination()


@command("watch-throughput")
def _watch_throughput(
    spark: SparkSession, batches: str, output: str, poll_seconds: float | None = None
) -> None:
    """Track hourly throughput per crawler."""
    feed = read_parquet_stream(spark, batches, schemas.CRAWL_BATCHES)
    start_stream(
        feed, output, "feed", crawl_monitors.count_throughput, poll_seconds
    ).awaitTermination()


@command("watch-discovery")
def _watch_discovery(
    spark: SparkSession,
    store: str,
    batches: str,
    output: str,
    poll_seconds: float | None = None,
) -> None:
    """Maintain a table of discovered URLs that were not in the store when monitoring began."""
    known_urls = crawl_monitors.urls_known_at_start(spark, store, output)
    process_batch = partial(crawl_monitors.discover_addresses, known=known_urls)
    feed = read_parquet_stream(spark, batches, schemas.CRAWL_BATCHES)
    start_stream(feed, output, "feed", process_batch, poll_seconds).awaitTermination()


@command("watch-changes")
def _watch_changes(
    spark: SparkSession, batches: str, output: str, poll_seconds: float | None = None
) -> None:
    """Track how often each URL's content changes."""
    feed = read_parquet_stream(spark, batches, schemas.CRAWL_BATCHES)
    process_batch = crawl_monitors.track_content_changes
    start_stream(feed, output, "feed", process_batch, poll_seconds).awaitTermination()


@command("watch-outages")
def _watch_outages(
    spark: SparkSession, updates: str, output: str, poll_seconds: float | None = None
) -> None:
    """Maintain a table of failure bursts per host."""
    feed = read_parquet_stream(spark, updates, schemas.FAILURE_UPDATES)
    start_stream(
        feed, output, "feed", failure_monitors.detect_outages, poll_seconds
    ).awaitTermination()


@command("watch-recoveries")
def _watch_recoveries(
    spark: SparkSession,
    updates: str,
    batches: str,
    output: str,
    poll_seconds: float | None = None,
) -> None:
    """Maintain a table that matches failures with later successful fetches."""
    feeds = failure_monitors.both_feeds(
        read_parquet_stream(spark, updates, schemas.FAILURE_UPDATES),
        read_parquet_stream(spark, batches, schemas.CRAWL_BATCHES),
    )
    process_batch = failure_monitors.match_recoveries
    start_stream(feeds, output, "feed", process_batch, poll_seconds).awaitTermination()


@command("query")
def _query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory and write or show the result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    env_var = f"CRAWLWEAVE_{parameter.name.upper()}"
    default = os.environ.get(env_var) or parameter.default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=datetime.fromisoformat if option_type is datetime else option_type,
        default=default,
        required=default is inspect.Parameter.empty,
        help=f"{_OPTION_HELP[parameter.name]} [{env_var}]",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crawlweave", description=__doc__.split("\n\n")[1]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crawlweave").setLevel(logging.INFO)
    return _COMMANDS[options.pop("command")](build_session(), **options) or 0
