"""Forecast daily returns for a panel of price series."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from panelcast import settings
from panelcast.errors import InputError
from panelcast.jobs import daily, ingest
from panelcast.jobs.alerts import run_alerts
from panelcast.jobs.per_series import run_per_series
from panelcast.jobs.requests import run_requests
from panelcast.jobs.research import run_research
from panelcast.jobs.schedule import PerSeriesSchedule, Schedule
from panelcast.market import MarketContext, Market
from panelcast.models.direction import ALERT_CONFIDENCE
from panelcast.models.params import PRODUCTION, QUICK
from panelcast.operators.bars import scan_bars
from panelcast.operators.relational import replace_columns
from panelcast.session import build_session
from panelcast.sources.bucketed import publish_bucketed, read_bucketed
from panelcast.sources.forecast_log import ForecastLog
from panelcast.sources.log_csv import export_log, read_log_lines
from panelcast.sources.tables import FILE_FORMATS, read_table, stream_table
from panelcast.streaming.feeds import AllFeedsForecasts, feed_events

_PRESETS = {"production": PRODUCTION, "quick": QUICK}

_OPTIONS = {
    "bars": {"required": True, "help": "downloaded bars"},
    "context": {
        "required": True,
        "help": "bars of the market proxy and the volatility index",
    },
    "earnings": {"help": "earnings dates; without them no day is flagged"},
    "format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "format of the input files",
    },
    "market-symbol": {
        "default": settings.CONTEXT_SYMBOLS["spy"],
        "help": "in the context feed",
    },
    "volatility-symbol": {
        "default": settings.CONTEXT_SYMBOLS["vix"],
        "help": "likewise",
    },
    "today": {
        "type": date.fromisoformat,
        "help": "day of the run, if not the present one",
    },
    "start": {
        "type": date.fromisoformat,
        "default": settings.HISTORY_START,
        "help": "first bar",
    },
    "end": {
        "type": date.fromisoformat,
        "help": "first day to leave out; overrides --end-policy",
    },
    "end-policy": {
        "choices": settings.END_POLICIES,
        "default": settings.DEFAULT_END_POLICY,
        "help": "stop after the previous weekday, or include today",
    },
    "retrain": {
        "choices": settings.RETRAIN_POLICIES,
        "help": "when to replace saved models: by default never, or weekly for a scheduled night",
    },
    "window-years": {
        "type": int,
        "default": settings.WINDOW_YEARS,
        "help": "0 trains on all",
    },
    "cv": {"action": "store_true", "help": "run the walk-forward evaluation first"},
    "boosting": {
        "choices": list(_PRESETS),
        "default": "production",
        "help": "training effort",
    },
    "confidence": {
        "type": float,
        "default": ALERT_CONFIDENCE,
        "help": "probability to alert at",
    },
    "models-dir": {"required": True, "help": "folder of the saved models"},
    "log": {"required": True, "help": "folder of the stored forecast log"},
    "series": {"nargs": "+", "help": "load only these series"},
    "files": {"required": True, "help": "a CSV log, or a folder of them"},
    "series-id": {
        "help": "whose logs they are, if the files are not named after their series"
    },
    "quarantine": {"help": "folder for the damaged lines"},
    "store": {"required": True, "help": "folder to write to"},
    "report": {"help": "folder for the list of skipped series"},
    "watchlist": {"help": "series to account for even if they have no bars"},
    "at": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the run, if not the present one",
    },
    "requests": {
        "required": True,
        "help": "run requests, each with its own series and settings",
    },
    "per-series": {"action": "store_true", "help": "give every series its own models"},
    "publish": {
        "help": "folder for a bucketed copy of the bars, which features never shuffle"
    },
    "bucketed": {
        "action": "store_true",
        "help": "--bars is a folder that ingest has published",
    },
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
}

_HISTORY_OPTIONS = ("today", "start", "end", "end-policy")
_PARQUET_FEED_OPTIONS = (
    "bars",
    "context",
    "earnings",
    "market-symbol",
    "volatility-symbol",
)
_FEED_OPTIONS = (*_PARQUET_FEED_OPTIONS, "format")
_MARKET_OPTIONS = (*_FEED_OPTIONS, "bucketed", *_HISTORY_OPTIONS)


def _build_history(args: argparse.Namespace) -> settings.HistoryRange:
    today = args.today or date.today()
    return settings.HistoryRange.for_run(today, args.start, args.end, args.end_policy)


def _read_raw_bars(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, "daily_bars", args.bars, args.format)


def _get_context_symbols(args: argparse.Namespace) -> dict[str, str]:
    return {"spy": args.market_symbol, "vix": args.volatility_symbol}


def _load_market_context(
    spark: SparkSession, args: argparse.Namespace, history: settings.HistoryRange
) -> MarketContext:
    return MarketContext(
        read_table(spark, "context_bars", args.context, args.format),
        read_table(spark, "earnings_dates", args.earnings, args.format),
        history,
        _get_context_symbols(args),
    )


def _load_market(spark: SparkSession, args: argparse.Namespace) -> Market:
    bars = (
        read_bucketed(spark, args.bars)
        if args.bucketed
        else _read_raw_bars(spark, args)
    )
    return Market(bars, _load_market_context(spark, args, _build_history(args)))


def _load_market_feeds(
    spark: SparkSession, args: argparse.Namespace, raw_bars: DataFrame
) -> Market:
    """Load the market with an open-ended date range, for jobs that compute their own end date."""
    open_ended_history = settings.HistoryRange(
        getattr(args, "start", date.min), date.max
    )
    return Market(raw_bars, _load_market_context(spark, args, open_ended_history))


def _build_run_settings(
    args: argparse.Namespace, default_retrain: str = settings.DEFAULT_RETRAIN_POLICY
) -> daily.RunSettings:
    boosting = _PRESETS[args.boosting]
    return daily.RunSettings(
        args.retrain or default_retrain, args.window_years, boosting=boosting
    )


def _print_preview(df: DataFrame) -> None:
    """Print the first rows, with prices rounded to two decimals and other numbers to six."""
    rounded_columns = {
        name: f"round({name}, {2 if name.endswith(('price', 'close')) else 6})"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    replace_columns(df, **rounded_columns).orderBy(*df.columns[:2]).show(truncate=False)


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load or retrain the models, forecast every series and log the forecasts."""
    run_settings = replace(_build_run_settings(args), evaluate=args.cv)
    log = ForecastLog(spark, args.log)
    run = daily.run_daily(
        _load_market(spark, args), args.models_dir, log, run_settings, args.report
    )
    print(f"Models: {run.reason}, trained through {run.bundle.trained_through}")
    if run.metrics is not None:
        print(*sorted(row.line for row in run.metrics.collect()), sep="\n")
    _print_preview(run.forecasts)


def _cmd_night(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one nightly batch: ingest new files, load or retrain, forecast, log and fill actuals."""
    feeds = _load_market_feeds(
        spark, args, stream_table(spark, "daily_bars", args.bars, None, args.format)
    )
    if args.watchlist:
        watchlist = read_table(spark, "watchlist", args.watchlist, args.format)
        feeds = replace(feeds, watchlist=watchlist)
    report_dir = args.report or f"{args.store}/reports"
    schedule_cls = PerSeriesSchedule if args.per_series else Schedule
    schedule = schedule_cls(spark, args.store, report_dir, ForecastLog(spark, args.log))
    _print_preview(
        schedule.run_night(feeds, args.at, _build_run_settings(args, "weekly"))
    )


def _cmd_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process a table of run requests, each with its own settings."""
    requests = read_table(spark, "run_requests", args.requests, args.format)
    log = ForecastLog(spark, args.log)
    params = _PRESETS[args.boosting]
    feeds = _load_market_feeds(spark, args, _read_raw_bars(spark, args))
    _print_preview(run_requests(requests, feeds, args.models_dir, log, params))


def _cmd_research(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate, train and forecast on the full history without saving anything."""
    _print_preview(
        run_research(_load_market(spark, args), params=_PRESETS[args.boosting])
    )


def _cmd_per_series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load or retrain the per-series models, forecast with them and log the forecasts."""
    market = _load_market(spark, args)
    log = ForecastLog(spark, args.log)
    run_settings = replace(_build_run_settings(args), evaluate=args.cv)
    run = run_per_series(market, args.models_dir, log, run_settings, args.report)
    print(f"Trained {run.retrained_series} series")
    if run.metrics is not None:
        _print_preview(run.metrics.select("series_id", "line"))
    _print_preview(run.forecasts)


def _cmd_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store an alert for each series whose next move is predicted with high confidence."""
    run_settings = daily.RunSettings(
        window_years=args.window_years, boosting=_PRESETS[args.boosting]
    )
    predictions = run_alerts(
        _load_market(spark, args), args.store, run_settings, args.confidence
    )
    _print_preview(predictions.filter("alert <> 'none'"))


def _cmd_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill forecasts for trading days missing from the log, using the saved models."""
    run_settings = daily.RunSettings(window_years=args.window_years)
    backfilled = daily.backfill_forecasts(
        _load_market(spark, args),
        args.models_dir,
        ForecastLog(spark, args.log),
        run_settings,
    )
    print(f"Logged {backfilled.count()} forecasts")


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh forecasts with the saved models as Parquet files arrive in the feed directories."""
    history = settings.HistoryRange(args.start, date.max)
    log = ForecastLog(spark, args.log)
    streaming_job = AllFeedsForecasts(
        spark, args.store, history, args.models_dir, log, _get_context_symbols(args)
    )
    events = feed_events(
        stream_table(spark, "daily_bars", args.bars),
        stream_table(spark, "context_bars", args.context),
        stream_table(spark, "earnings_dates", args.earnings) if args.earnings else None,
    )
    streaming_job.start(events, args.every).awaitTermination()


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge downloaded bars into the cleaned bars table."""
    bars = ingest.ingest_bars(
        _read_raw_bars(spark, args), args.store, _build_history(args), args.series
    )
    if args.publish:
        publish_bucketed(bars, args.publish)
    print(f"The table holds {bars.count()} bars")


def _cmd_settle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill in the log's actuals with the closing prices on the target dates."""
    ForecastLog(spark, args.log).settle(
        scan_bars(_read_raw_bars(spark, args), _build_history(args))
    )


def _cmd_import_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge CSV forecast logs into the stored log."""
    lines = read_log_lines(spark, args.files, args.series_id)
    merged = ingest.merge_logs(lines, ForecastLog(spark, args.log), args.quarantine)
    print(f"The log holds {merged.count()} rows")


def _cmd_export_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored log as one CSV file per series."""
    export_log(ForecastLog(spark, args.log).read(), args.store)


_MODEL_AND_LOG_OPTIONS = ("models-dir", "log")
_OUTPUT_OPTIONS = (*_MODEL_AND_LOG_OPTIONS, "report")
_TRAINING_OPTIONS = ("window-years", "boosting")
_SCHEDULE_OPTIONS = (
    "watchlist",
    "start",
    "at",
    "retrain",
    "per-series",
    "store",
    "log",
    "report",
)

_COMMANDS = {
    "daily": (
        _cmd_daily,
        (*_MARKET_OPTIONS, *_TRAINING_OPTIONS, "retrain", "cv", *_OUTPUT_OPTIONS),
    ),
    "night": (_cmd_night, (*_FEED_OPTIONS, *_TRAINING_OPTIONS, *_SCHEDULE_OPTIONS)),
    "requests": (
        _cmd_requests,
        (*_FEED_OPTIONS, "requests", "boosting", *_MODEL_AND_LOG_OPTIONS),
    ),
    "per-series": (
        _cmd_per_series,
        (*_MARKET_OPTIONS, *_TRAINING_OPTIONS, "retrain", "cv", *_OUTPUT_OPTIONS),
    ),
    "alerts": (
        _cmd_alerts,
        (*_MARKET_OPTIONS, *_TRAINING_OPTIONS, "confidence", "store"),
    ),
    "research": (_cmd_research, (*_MARKET_OPTIONS, "boosting")),
    "catch-up": (
        _cmd_catch_up,
        (*_MARKET_OPTIONS, "window-years", *_MODEL_AND_LOG_OPTIONS),
    ),
    "stream": (
        _cmd_stream,
        (*_PARQUET_FEED_OPTIONS, "start", *_MODEL_AND_LOG_OPTIONS, "store", "every"),
    ),
    "ingest": (
        _cmd_ingest,
        ("bars", "format", *_HISTORY_OPTIONS, "series", "store", "publish"),
    ),
    "settle": (_cmd_settle, ("bars", "format", *_HISTORY_OPTIONS, "log")),
    "import-log": (_cmd_import_log, ("files", "series-id", "log", "quarantine")),
    "export-log": (_cmd_export_log, ("log", "store")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
