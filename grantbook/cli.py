"""The command line: build a warehouse, export it, search it, and run any query by name."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from grantbook.catalogue import Query, discover_queries
from grantbook.feeds.context import Context
from grantbook.feeds.ledger import FundingFeeds
from grantbook.plans.export import summarize_export, export_warehouse
from grantbook.plans.ingest import RawStore
from grantbook.plans.publish import publish
from grantbook.plans.rebuild import rebuild, rebuild_from_folder, rebuild_from_lines
from grantbook.reports.communes import commune_cards, rank_communes_with_context
from grantbook.reports.search import Search, search_beneficiaries, search_communes
from grantbook.reports.views import commune_summary
from grantbook.rules import (
    CONTIGUOUS_CODE_SLICES,
    DEFAULT_RULES,
    SPLIT_CODE_SLICES,
    Rules,
)
from grantbook.session import start_session
from grantbook.sources.warehouse import TABLE_SCHEMAS, Warehouse
from grantbook.workspace import passing_scratch


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:33}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grantbook").setLevel(logging.INFO)
    with passing_scratch():
        options.run(start_session(options.master, dict(options.conf)), options)


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the tables, check reports and export of a warehouse from the raw feeds."""
    warehouse = Warehouse(spark, options.warehouse)
    rules = Rules(
        departments=None if options.nationwide else tuple(options.departments),
        region=options.region,
        agency_code_pieces=(
            SPLIT_CODE_SLICES if options.split_agency_code else CONTIGUOUS_CODE_SLICES
        ),
    )
    if options.tables:
        feeds = FundingFeeds.from_tables(spark, options.tables)
        context = Context.from_tables(spark, options.tables)
        build = rebuild(feeds, context, warehouse, rules)
    elif options.files:
        build = rebuild_from_folder(options.files, warehouse, rules, options.multi_line)
    else:
        build = rebuild_from_lines(
            RawStore(spark, options.store).lines(), warehouse, rules, options.multi_line
        )
    for name, report in {
        **build.checks,
        "export": summarize_export(build.result_sets),
    }.items():
        print(name)
        _show(
            report.orderBy(*report.columns[:3]), options, vertical=name == "spot_check"
        )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the JSON result sets again from the stored tables."""
    _show(
        summarize_export(export_warehouse(Warehouse(spark, options.warehouse))), options
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Add the landed files that are not yet in a raw store to it."""
    loaded = RawStore(spark, options.store).ingest_folder(options.files, options.force)
    print(f"Files loaded: {loaded}")


def _search(spark: SparkSession, options: Namespace) -> None:
    """Find communes by code or name, or beneficiaries by name."""
    warehouse = Warehouse(spark, options.warehouse)
    requests = [Search(options.text, options.department)]
    ledger = warehouse.read("ledger")
    if options.subject == "communes":
        cards = commune_cards(
            rank_communes_with_context(
                commune_summary(ledger), Context.if_in_warehouse(warehouse)
            )
        )
        hits = search_communes(cards, requests)
    else:
        hits = search_beneficiaries(ledger, requests)
    _show(hits.drop("request_no").orderBy("rank_no"), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement over the tables and views of a warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    publish({name: warehouse.read(name) for name in TABLE_SCHEMAS})
    _show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the named queries on a folder of input tables, or on a built warehouse."""
    query = discover_queries()[options.name]
    result = query(
        spark,
        options.tables or options.warehouse,
        **_parse_query_parameters(query, dict(options.param)),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def _parse_query_parameters(query: Query, given: dict[str, str]) -> dict[str, object]:
    """Each value is a text, or a JSON list. The objects in a list become requests like the query's default ones."""
    accepted = {
        parameter.name: parameter.default
        for parameter in list(signature(query).parameters.values())[2:]
    }
    if unknown := given.keys() - accepted.keys():
        raise SystemExit(
            f"{query.__name__} has no parameter {min(unknown)}; it takes: {', '.join(accepted) or 'none'}"
        )

    def parsed(name: str, text: str) -> object:
        if not text.startswith("["):
            return text
        return [
            type(accepted[name][0])(**item) if isinstance(item, dict) else item
            for item in json.loads(text)
        ]

    return {name: parsed(name, text) for name, text in given.items()}


def _show(rows: DataFrame, options: Namespace, vertical: bool = False) -> None:
    rows.show(options.rows, truncate=60, vertical=vertical)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="grantbook", description="Consolidate and analyse public grants on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        name: str,
        run: Callable[[SparkSession, Namespace], None],
        has_warehouse: bool = True,
    ):
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        added.add_argument(
            "--master",
            help="Spark master; by default the one that Spark is configured with",
        )
        added.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
        )
        added.add_argument(
            "--rows", type=int, default=40, help="how many rows of a result to print"
        )
        if has_warehouse:
            added.add_argument(
                "--warehouse",
                required=True,
                help="folder of the stored tables and the export",
            )
        return added

    rebuilding = command("rebuild", _rebuild)
    inputs = rebuilding.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--tables", help="folder of the raw feeds as Parquet tables")
    inputs.add_argument("--files", help="folder of landed CSV and JSON files")
    inputs.add_argument("--store", help="raw store kept by the ingest command")
    rebuilding.add_argument(
        "--multi-line",
        action=BooleanOptionalAction,
        default=True,
        help="quoted CSV fields may hold line breaks",
    )
    scope = rebuilding.add_mutually_exclusive_group()
    scope.add_argument(
        "--departments", nargs="+", default=DEFAULT_RULES.departments, metavar="CODE"
    )
    scope.add_argument("--nationwide", action="store_true", help="keep all departments")
    rebuilding.add_argument(
        "--region",
        default=DEFAULT_RULES.region,
        help="the green fund's name for the region",
    )
    rebuilding.add_argument(
        "--split-agency-code",
        action="store_true",
        help="locate agency awards by characters 3-4 and 6-8 of the id",
    )

    command("export", _export)

    ingesting = command("ingest", _ingest, has_warehouse=False)
    ingesting.add_argument(
        "--files", required=True, help="folder of landed CSV and JSON files"
    )
    ingesting.add_argument("--store", required=True, help="folder of the raw store")
    ingesting.add_argument(
        "--force", action="store_true", help="also load files that are already stored"
    )

    searching = command("search", _search)
    searching.add_argument("subject", choices=["communes", "beneficiaries"])
    searching.add_argument("text")
    searching.add_argument("--department")

    command("sql", _sql).add_argument("statement")

    querying = command("query", _query, has_warehouse=False)
    querying.add_argument("name", choices=discover_queries(), metavar="NAME")
    folders = querying.add_mutually_exclusive_group(required=True)
    folders.add_argument("--tables", help="folder of the input tables")
    folders.add_argument(
        "--warehouse", help="built warehouse, for the queries that need no raw feed"
    )
    querying.add_argument(
        "--param",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a text or a JSON list",
    )
    querying.add_argument(
        "--output", help="new folder to write the result to as Parquet"
    )
    return parser
