"""The command line: one subcommand per job, run against a store."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.learning.attribution import product_effects
from tillhouse.operators.paging import DEFAULT_LIMIT, MAX_LIMIT, page
from tillhouse.plans import builds, full_run, refresh
from tillhouse.plans.deliveries import load_changed_files
from tillhouse.plans.intake import ingest_pushes
from tillhouse.plans.loads import load_named_files
from tillhouse.plans.quarantine import refresh_quarantine
from tillhouse.plans.steps import SUCCESS, StepResult, run_steps
from tillhouse.plans.translations import save_replies
from tillhouse.queries.dataset import Dataset
from tillhouse.reports import campaigns, feedback, operations, quality, sales, sketches
from tillhouse.session import start_session
from tillhouse.sources.archive import archive_feedback
from tillhouse.sources.drop_folder import CSV, FEEDBACKS, DropFolder
from tillhouse.sources.pushes import PUSH_COLUMNS
from tillhouse.sources.store import Store
from tillhouse.streaming.files import (
    stream_campaign_files,
    stream_feedback_files,
    stream_sales_files,
)
from tillhouse.streaming.platform import await_all, stream_all_sources
from tillhouse.streaming.pushes import landed_pushes, stream_feedback_intake
from tillhouse.streaming.sentiment import CampaignSentiment, NegativeAlerts
from tillhouse.streaming.traffic import stream_push_traffic
from tillhouse.tables import (
    CAMPAIGN_PRODUCT,
    FEEDBACK,
    GOLD_FEEDBACK_BY_CAMPAIGN,
    GOLD_SALES_BY_MONTH,
    GOLD_SALES_BY_PRODUCT,
    INGESTION_LOG,
    SALES,
    SILVER_FEEDBACK,
    SILVER_SALES,
)
from tillhouse.text.full_rules import score_texts_fully
from tillhouse.text.scoring import Scorer
from tillhouse.text.sentiment import score_texts
from tillhouse.text.translation import REPLY_COLUMNS
from tillhouse.text.translator import Translator

# A command returns the results of its steps if it ran any, or rows to show.
Command = Callable[[Store, argparse.Namespace], Sequence[StepResult] | DataFrame | None]

# Each report with the stored tables that it takes.
REPORTS = {
    "rank-products": (sales.rank_products, GOLD_SALES_BY_PRODUCT),
    "revenue-by-country": (
        lambda monthly: sales.revenue_by(monthly, "country"),
        GOLD_SALES_BY_MONTH,
    ),
    "revenue-over-time": (
        lambda monthly: sales.revenue_by(monthly, "year", "month"),
        GOLD_SALES_BY_MONTH,
    ),
    "revenue-growth": (sales.revenue_growth, GOLD_SALES_BY_MONTH),
    "top-products": (sales.top_products_per_country, GOLD_SALES_BY_MONTH),
    "dashboard-totals": (sales.dashboard_totals, SILVER_SALES),
    "amount-quantiles": (sketches.amount_quantiles, SILVER_SALES),
    "rank-campaigns": (feedback.rank_campaigns, GOLD_FEEDBACK_BY_CAMPAIGN),
    "sentiment-by-product": (feedback.sentiment_by_product, SILVER_FEEDBACK),
    "sentiment-by-all-products": (
        feedback.sentiment_by_all_products,
        SILVER_FEEDBACK,
        CAMPAIGN_PRODUCT,
    ),
    "sentiment-trend": (feedback.campaign_sentiment_trend, SILVER_FEEDBACK),
    "worst-comments": (feedback.campaign_worst_comments, SILVER_FEEDBACK),
    "frequent-comments": (sketches.frequent_comments, FEEDBACK),
    "product-effects": (product_effects, SILVER_FEEDBACK, CAMPAIGN_PRODUCT),
    "product-scorecard": (
        campaigns.product_month_scorecard,
        SILVER_SALES,
        SILVER_FEEDBACK,
    ),
    "sentiment-by-market": (
        campaigns.sentiment_by_market,
        SILVER_SALES,
        SILVER_FEEDBACK,
    ),
    "campaign-conversion": (
        campaigns.campaign_conversion,
        SILVER_SALES,
        SILVER_FEEDBACK,
    ),
    "campaign-lift": (
        campaigns.campaign_sales_lift,
        SILVER_SALES,
        FEEDBACK,
        CAMPAIGN_PRODUCT,
    ),
    "campaign-overlap": (campaigns.campaign_overlap_groups, CAMPAIGN_PRODUCT),
    "constraints": (quality.check_constraints, SALES, FEEDBACK, CAMPAIGN_PRODUCT),
    "reconcile-sales": (quality.reconcile_sales_layers, SALES, SILVER_SALES),
    "amount-discrepancies": (quality.amount_discrepancy_report, SILVER_SALES),
    "price-outliers": (quality.price_outliers, SILVER_SALES),
    "spelling-variants": (quality.spelling_variants, SILVER_SALES),
    "mapping-audit": (quality.campaign_mapping_audit, FEEDBACK, CAMPAIGN_PRODUCT),
    "load-health": (operations.load_health_by_month, INGESTION_LOG),
    "file-status": (operations.file_load_status, INGESTION_LOG),
    "build-outages": (operations.build_outages, INGESTION_LOG),
}

_TABLES = {table.name: table for table in tables.CORE_TABLES}


def _create_tables(store: Store, _args: argparse.Namespace) -> DataFrame:
    """Create the missing tables and leave the others alone."""
    full_run.create_tables(store)
    return operations.table_counts(store, tables.CORE_TABLES)


def _adopt(store: Store, args: argparse.Namespace) -> None:
    """Start a bronze table or the log from existing Parquet data, without copying it."""
    store.adopt(_TABLES[args.table], args.location)


def _run(store: Store, args: argparse.Namespace) -> Sequence[StepResult]:
    """Load both drop folders and rebuild silver and gold, or finish an interrupted run."""
    translator = (
        Translator(pkgutil.resolve_name(args.translator)) if args.translator else None
    )
    return full_run.run_all(
        store, *_folders(store, args), _load_scorer(store, args), translator
    ).steps


def _load(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load the named files into a bronze table, whatever they are called, and show their log entries."""
    return load_named_files(store, _TABLES[args.table], args.paths).or_raise().log


def _load_changed(store: Store, args: argparse.Namespace) -> Sequence[StepResult]:
    """Load only the files of both drop folders that are new, repaired or edited."""
    return load_changed_files(store, *_folders(store, args)).steps


def _refresh(store: Store, args: argparse.Namespace) -> Sequence[StepResult]:
    """Bring silver and gold up to date from only what has changed in bronze and in the saved replies."""
    scorer = _load_scorer(store, args)
    steps = [refresh.sales_step(store), refresh.feedback_step(store, scorer)]
    if args.translator:
        full_run.translate_feedback(
            store, scorer, Translator(pkgutil.resolve_name(args.translator))
        )
    return run_steps(store, steps)


def _save_replies(store: Store, args: argparse.Namespace) -> None:
    """Add translation replies, stored as Parquet, to those of the store."""
    replies = store.spark.read.schema(tables.to_ddl(REPLY_COLUMNS)).parquet(
        args.location
    )
    print(f"saved {save_replies(store, _load_scorer(store, args), replies)} replies")


def _silver(store: Store, args: argparse.Namespace) -> Sequence[StepResult]:
    """Rebuild the silver tables from bronze."""
    return run_steps(store, builds.silver_steps(_load_scorer(store, args)))


def _gold(store: Store, _args: argparse.Namespace) -> Sequence[StepResult]:
    """Rebuild the gold tables from silver."""
    return run_steps(store, builds.gold_steps())


def _backfill(store: Store, args: argparse.Namespace) -> Sequence[StepResult]:
    """Score the silver feedback that has no score yet, without translation."""
    return [builds.sentiment_backfill_step(_load_scorer(store, args)).run(store)]


def _ingest_pushes(store: Store, args: argparse.Namespace) -> None:
    """Add a backlog of pushes, stored as Parquet, to bronze feedback."""
    ingest_pushes(
        store,
        store.spark.read.schema(tables.to_ddl(PUSH_COLUMNS)).parquet(args.location),
    )


def _archive(store: Store, args: argparse.Namespace) -> None:
    """Write bronze feedback to a folder as numbered JSON files."""
    print(f"wrote {len(archive_feedback(store.read(FEEDBACK), args.location))} files")


def _quarantine(store: Store, _args: argparse.Namespace) -> None:
    """Rebuild the table of sales that cleaning drops."""
    print(f"quarantined {refresh_quarantine(store)} sales")


def _stream_pushes(store: Store, args: argparse.Namespace) -> None:
    """Take landing pushes into bronze; with --models, also keep campaign sentiment and alerts current."""
    followers = (
        [
            kind(_load_scorer(store, args))
            for kind in (CampaignSentiment, NegativeAlerts)
        ]
        if args.models
        else []
    )
    pushes = landed_pushes(store.spark, args.location)
    stream_feedback_intake(store, pushes, followers, args.interval).awaitTermination()


def _stream_traffic(store: Store, args: argparse.Namespace) -> None:
    """Keep the hourly counts of landing pushes current."""
    stream_push_traffic(
        store, landed_pushes(store.spark, args.location), args.interval
    ).awaitTermination()


def _watch_sales(store: Store, args: argparse.Namespace) -> None:
    """Keep bronze, silver and gold sales current as CSV files land."""
    folder = DropFolder(store.spark, args.location, CSV)
    stream_sales_files(store, folder, interval=args.interval).awaitTermination()


def _watch_campaigns(store: Store, args: argparse.Namespace) -> None:
    """Add new campaign and product pairs to bronze as mapping files land; with --models, silver and gold follow."""
    folder = DropFolder(store.spark, args.location, CSV)
    stream_campaign_files(
        store, folder, _load_scorer(store, args), interval=args.interval
    ).awaitTermination()


def _watch_feedback(store: Store, args: argparse.Namespace) -> None:
    """Upsert feedback files into bronze as they land; with --models, silver and gold follow."""
    folder = DropFolder(store.spark, args.location, FEEDBACKS)
    stream_feedback_files(
        store, folder, _load_scorer(store, args), interval=args.interval
    ).awaitTermination()


def _stream_all(store: Store, args: argparse.Namespace) -> None:
    """Watch both drop folders and the landing folder of pushes, and keep all of silver and gold current."""
    await_all(
        stream_all_sources(
            store,
            *_folders(store, args),
            args.location,
            _load_scorer(store, args),
            args.interval,
        )
    )


def _page(store: Store, args: argparse.Namespace) -> DataFrame:
    """Show a page of a table in id order."""
    return page(store.read(_TABLES[args.table]), ["id"], args.limit, args.offset)


def _monthly_sales(store: Store, args: argparse.Namespace) -> DataFrame:
    """Show a page of monthly sales, newest month first."""
    monthly = store.read(GOLD_SALES_BY_MONTH)
    return sales.page_sales_by_month(
        monthly, args.country, args.product, args.limit, args.offset
    )


def _log(store: Store, args: argparse.Namespace) -> DataFrame:
    """Show the latest entries of the run log."""
    return operations.recent_runs(store.read(INGESTION_LOG), args.limit)


def _totals(store: Store, _args: argparse.Namespace) -> DataFrame:
    """Show each table's row count and control total."""
    return operations.control_totals(store)


def _report(store: Store, args: argparse.Namespace) -> DataFrame:
    """Compute a report from the stored tables."""
    report, *inputs = REPORTS[args.name]
    return report(*map(store.read, inputs))


def _superseded(store: Store, _args: argparse.Namespace) -> None:
    """List the data folders that no current table uses, for a retention job to expire."""
    for folder in store.superseded_folders():
        print(folder)


def _folders(store: Store, args: argparse.Namespace) -> tuple[DropFolder, DropFolder]:
    return DropFolder(store.spark, args.csv, CSV), DropFolder(
        store.spark, args.feedback, FEEDBACKS
    )


def _load_scorer(store: Store, args: argparse.Namespace) -> Scorer | None:
    if not args.models:
        return None
    return Dataset(store.spark, args.models).scorer(
        score_texts_fully if args.full_rules else score_texts
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Sales and campaign feedback analytics on Spark."
    )
    parser.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output",
        help=f"write rows to this new Parquet folder, instead of showing up to {MAX_LIMIT}",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *arguments: tuple[str, dict]) -> None:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)

    models_help = "the folder with language_profiles, translation_replies and sentiment_lexicon as NAME.parquet"
    full_rules = (
        "--full-rules",
        {"action": "store_true", "help": "also score idioms, emoticons and emoji"},
    )
    scoring = [("--models", {"required": True, "help": models_help}), full_rules]
    optional_scoring = [("--models", {"help": models_help}), full_rules]
    translator = (
        "--translator",
        {
            "help": "module:function that takes a list of texts and returns them in English"
        },
    )
    folders = [("--csv", {"required": True}), ("--feedback", {"required": True})]
    location = ("location", {})
    watching = [
        location,
        (
            "--interval",
            {
                "help": "such as '1 minute'; without it, work off what has landed and end"
            },
        ),
    ]
    paging = [
        ("--limit", {"type": int, "default": DEFAULT_LIMIT}),
        ("--offset", {"type": int, "default": 0}),
    ]

    add(_create_tables)
    add(
        _adopt,
        (
            "table",
            {
                "choices": [
                    table.name for table in (*tables.BRONZE_TABLES, INGESTION_LOG)
                ]
            },
        ),
        location,
    )
    add(_run, *folders, *scoring, translator)
    add(
        _load,
        ("table", {"choices": [table.name for table in tables.BRONZE_TABLES]}),
        ("paths", {"nargs": "+"}),
    )
    add(_load_changed, *folders)
    add(_refresh, *scoring, translator)
    add(_save_replies, location, *scoring)
    add(_silver, *scoring)
    add(_gold)
    add(_backfill, *scoring)
    add(_ingest_pushes, location)
    add(_archive, location)
    add(_quarantine)
    add(_stream_pushes, *watching, *optional_scoring)
    add(_stream_traffic, *watching)
    add(_watch_sales, *watching)
    add(_watch_campaigns, *watching, *optional_scoring)
    add(_watch_feedback, *watching, *optional_scoring)
    add(_stream_all, *watching, *folders, *scoring)
    add(_page, ("table", {"choices": list(_TABLES)}), *paging)
    add(_monthly_sales, ("--country", {}), ("--product", {}), *paging)
    add(_log, ("--limit", {"type": int, "default": operations.DEFAULT_LOG_LIMIT}))
    add(_totals)
    add(_report, ("name", {"choices": list(REPORTS)}))
    add(_superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any of its steps failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    outcome = args.command(
        Store(SparkSession.getActiveSession() or start_session(), args.store), args
    )
    if isinstance(outcome, DataFrame):
        if args.output:
            outcome.write.parquet(args.output)
        else:
            outcome.show(MAX_LIMIT, truncate=80)
        return 0
    for step in outcome or ():
        print(f"{step.table_name}: {step.status} {step.error_message or ''}".rstrip())
    return int(any(step.status != SUCCESS for step in outcome or ()))
