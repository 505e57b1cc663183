"""Build, update and read a warehouse from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright import schemas
from martwright.plans import build, feeds, incremental
from martwright.report.bundle import load_report
from martwright.report.headlines import build_takeaways
from martwright.session import build_session
from martwright.sources.layouts import read_with_schema
from martwright.sources.weather import read_weather_files, get_site_weather
from martwright.storage.catalog import register_tables
from martwright.storage.warehouse import Warehouse
from martwright.streaming import layers, totals
from martwright.streaming.batches import read_landing

JOB_PACKAGES = (
    "sources",
    "models",
    "quality",
    "report",
    "plans",
    "analytics",
    "learning",
)

# For each streamed table: the function that starts the stream, and the schema of its input.
STREAMS = {
    "stg_orders": (layers.start_staging, schemas.RIDE_ORDERS),
    "fct_orders": (layers.start_order_facts, schemas.RIDE_ORDERS),
    "mart_kpis": (totals.start_monthly_kpis, schemas.RIDE_ORDERS),
    "quality_totals": (totals.start_quality_checks, schemas.RIDE_ORDERS),
    "hourly_zone_demand": (totals.start_zone_demand, schemas.TRIPS),
}

MAX_DISPLAY_ROWS = 100


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``jobs`` module, by name."""
    modules = [import_module(f"martwright.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the warehouse and its report from trip files and a weather response."""

    def primary() -> feeds.Feed:
        weather = None
        if options.weather:
            response = read_weather_files(spark, [options.weather])
            named = response.withColumn("site", lit(options.weather))
            weather = get_site_weather(named, options.weather, required=True)
        return feeds.trip_feed(
            spark, options.trips, weather, options.row_cap, options.faults
        )

    def fallback() -> feeds.Feed:
        if options.fallback == "generated":
            return feeds.generated_feed(spark, faults=options.faults)
        return feeds.retail_feed(spark, options.fallback)

    warehouse = Warehouse(spark, options.warehouse)
    if options.fallback:
        tables = build.refresh_warehouse(warehouse, primary, fallback)
    else:
        tables = build.build_warehouse(warehouse, primary())
    _show(tables.read("quality_checks"))


def resume(spark: SparkSession, options: Namespace) -> None:
    """Complete a refresh that was stopped."""
    _show(
        build.resume_build(Warehouse(spark, options.warehouse)).read("quality_checks")
    )


def finish(spark: SparkSession, options: Namespace) -> None:
    """Build every layer and the report on the raw layer that is stored."""
    _show(
        build.finish_build(Warehouse(spark, options.warehouse)).read("quality_checks")
    )


def share(spark: SparkSession, options: Namespace) -> None:
    """Enter the tables in Spark's catalog, so that other sessions can query them by name."""
    register_tables(Warehouse(spark, options.warehouse), options.database)


def report(spark: SparkSession, options: Namespace) -> None:
    """Print the published report."""
    bundle = load_report(spark, build.report_root(Warehouse(spark, options.warehouse)))
    print(
        build_takeaways(bundle.row_counts, bundle.tests, bundle.monthly_kpis)
        .first()
        .summary
    )
    for name, member in bundle.members().items():
        print(f"\n{name}")
        _show(member.orderBy(member.columns[0]))


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement over the warehouse's tables."""
    Warehouse(spark, options.warehouse).snapshot().register_views()
    _write_or_show(spark.sql(options.statement), options)


def load_trips(spark: SparkSession, options: Namespace) -> None:
    """Add newly landed trip deliveries, through to the report if there is a full build."""
    loaded = incremental.load_new_deliveries(
        Warehouse(spark, options.warehouse), options.landing
    )
    print(f"Deliveries loaded: {', '.join(loaded) or 'none'}")


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Merge a delivery of orders into the table of each order's latest version."""
    delivery = read_with_schema(
        spark, options.orders, schemas.RIDE_ORDERS, schemas.OPTIONAL_ORDER_COLUMNS
    )
    ranges = incremental.upsert_orders(Warehouse(spark, options.warehouse), delivery)
    print(f"Id ranges rewritten: {len(ranges)}")


def refresh_months(spark: SparkSession, options: Namespace) -> None:
    """Add a delivery of orders and rebuild only the months that it touches."""
    delivery = read_with_schema(
        spark, options.orders, schemas.RIDE_ORDERS, schemas.OPTIONAL_ORDER_COLUMNS
    )
    restated = incremental.refresh_months(Warehouse(spark, options.warehouse), delivery)
    _show(restated.orderBy("order_month"))


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    start, schema = STREAMS[options.table]
    if _accepts_parameter(start, "customers"):
        if not options.customers:
            raise SystemExit(f"streaming {options.table} needs --customers")
        customers = read_with_schema(spark, [options.customers], schemas.CUSTOMERS)
        start = partial(start, customers=customers)
    arrivals = read_landing(spark, options.landing, schema)
    warehouse = Warehouse(spark, options.warehouse)
    start(arrivals, warehouse=warehouse, interval=options.interval).awaitTermination()


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the folders and manifests that are no longer used, for a retention job to expire."""
    warehouse = Warehouse(spark, options.warehouse)
    bundle = Warehouse(spark, build.report_root(warehouse))
    for path in warehouse.superseded() + bundle.superseded():
        print(path)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run one job on the input tables of a data folder."""
    job = find_jobs()[options.job]
    if options.warehouse:
        if not _accepts_parameter(job, "root"):
            raise SystemExit(
                f"{options.job} stores no table; use --output to keep its result"
            )
        job = partial(job, root=options.warehouse)
    _write_or_show(job(spark, options.data), options)


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="martwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, needs_warehouse: bool = True) -> Callable:
        name = action.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="the warehouse's root"
        )
        return subparser.add_argument

    option = command(refresh)
    option(
        "--trips", nargs="+", required=True, help="Parquet files or folders of trips"
    )
    option("--weather", help="JSON file with the weather service's response")
    option("--row-cap", type=int, help="load a uniform sample of this many trips")
    option(
        "--faults",
        action="store_true",
        help="damage the orders to show the cleaning at work",
    )
    option(
        "--fallback",
        help="if the load fails, use 'generated' data or this retail data folder",
    )
    command(resume)
    command(finish)
    command(share)(
        "--database", required=True, help="the database that gets the tables"
    )
    command(report)
    command(superseded)
    option = command(sql)
    option("statement")
    option("--output", help="write the result to this new Parquet folder")
    command(load_trips)(
        "--landing", required=True, help="folder with one entry per delivery"
    )
    for action in (upsert, refresh_months):
        command(action)(
            "--orders", nargs="+", required=True, help="Parquet files of raw orders"
        )
    option = command(stream)
    option("table", choices=STREAMS)
    option("--landing", required=True, help="folder in which the files appear")
    option(
        "--customers", help="Parquet table of customers, for fct_orders and mart_kpis"
    )
    option(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    option = command(run, needs_warehouse=False)
    option(
        "job", choices=find_jobs(), metavar="job", help="a name from the 'jobs' command"
    )
    option("--data", required=True, help="folder with the input tables")
    option("--output", help="write the result to this new Parquet folder")
    commands.add_parser("jobs", help="List the jobs that 'run' knows.").set_defaults(
        action=None
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = build_parser().parse_args(arguments)
    if options.action is None:
        for name, job in find_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=60)
