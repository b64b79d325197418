"""Command-line interface for listing and running built-in queries and starting streaming jobs."""

import argparse
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from tidewatch.plans.catalog import queries
from tidewatch.service import Service, ServiceConfig
from tidewatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser("query", help="run a query over stored tables")
    query_parser.add_argument("name", choices=queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="the folder that holds the tables as <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; otherwise it is shown"
    )
    query_parser.set_defaults(run=_query)

    serve_parser = subparsers.add_parser("serve", help="run live jobs")
    serve_parser.add_argument("config", help="a TOML file like conf/service.toml")
    serve_parser.add_argument("jobs", nargs="+", help="for example: analytics checks")
    serve_parser.set_defaults(run=_serve)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidewatch").setLevel(logging.INFO)
    options.run(options)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    result_df = queries()[options.name](build_session(options.name), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _serve(options: argparse.Namespace) -> None:
    config = ServiceConfig.load(options.config)
    service = Service(build_session(f"tidewatch {' '.join(options.jobs)}"), config)
    with _graceful_shutdown_event() as stop_event:
        service.run(*options.jobs, stop=stop_event)


@contextmanager
def _graceful_shutdown_event() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM so jobs can shut down gracefully."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
