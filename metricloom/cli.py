"""Export and analyse the metrics of a fleet of processes."""

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from metricloom.operators.filters import standard_filter
from metricloom.options import ExportOptions, Gateway, JmxOptions, Period, RenameRule
from metricloom.plans.backfill import run_backfill
from metricloom.plans.export import run_export, run_export_from_updates
from metricloom.plans.publish import (
    run_configured_delivery,
    run_delivery,
    run_exposition,
)
from metricloom.queries.index import QUERIES
from metricloom.sinks.table import Table
from metricloom.sinks.transport import HttpTransport, RecordingTransport, Transport
from metricloom.sources.inputs import Inputs
from metricloom.streaming.exports import (
    ConfiguredExport,
    RegisteredExport,
    ReportExport,
)
from metricloom.streaming.job import StreamJob
from metricloom.streaming.updates import PublishedSeries


def export(inputs: Inputs, args: argparse.Namespace) -> None:
    """Export every stored report into a table of samples."""
    samples = run_export(inputs, args.output, args.options)
    if args.text:
        run_exposition(samples, args.output)
    print(f"{samples.count()} samples in {args.output}/samples")


def series(inputs: Inputs, args: argparse.Namespace) -> None:
    """Fold raw updates into the series that each process would publish now."""
    print(
        f"{run_export_from_updates(inputs, args.output, args.options).count()} samples in {args.output}/series"
    )


def backfill(inputs: Inputs, args: argparse.Namespace) -> None:
    """Export the days of history that are unfinished or have gained rows."""
    samples = run_backfill(
        inputs, args.output, args.options, args.max_days, args.before
    )
    print(f"{samples.count()} samples in {args.output}/samples")


def push(inputs: Inputs, args: argparse.Namespace) -> None:
    """Send the reports that have no receipt yet to one gateway."""
    run_delivery(
        inputs, args.output, _create_transport(args), args.options, args.gateway
    ).groupBy("outcome").count().show()


def push_configured(inputs: Inputs, args: argparse.Namespace) -> None:
    """Send each process's reports under its own settings to its own gateway."""
    receipts = run_configured_delivery(
        inputs, args.output, _create_transport(args), standard_filter, args.jmx_configs
    )
    receipts.groupBy("outcome").count().show()


def stream(inputs: Inputs, args: argparse.Namespace) -> None:
    """Export and send reports as their rows arrive, until interrupted."""
    streams = {table: inputs.stream(table) for table in args.options.source_tables}
    settings = (
        inputs["processes"],
        args.output,
        _create_transport(args),
        args.options,
        args.gateway,
    )
    if args.options.registered_only:
        _run_streaming_job(
            RegisteredExport(streams, inputs.stream("collector_events"), *settings),
            args,
        )
    else:
        _run_streaming_job(ReportExport(streams, *settings), args)


def stream_configured(inputs: Inputs, args: argparse.Namespace) -> None:
    """Export and send each process's reports under its own settings as they arrive, until interrupted."""
    streams = inputs.stream("readings"), inputs.stream("jmx_attributes")
    fixed = inputs["processes"], inputs["sink_properties"]
    _run_streaming_job(
        ConfiguredExport(
            *streams,
            *fixed,
            args.output,
            _create_transport(args),
            standard_filter,
            args.jmx_configs,
        ),
        args,
    )


def stream_series(inputs: Inputs, args: argparse.Namespace) -> None:
    """Accumulate raw updates as they arrive and send the series that changed, until interrupted."""
    updates = inputs.stream("updates")
    processes = inputs["processes"]
    _run_streaming_job(
        PublishedSeries(
            updates,
            processes,
            args.output,
            args.options,
            _create_transport(args),
            args.gateway,
        ),
        args,
    )


def query(inputs: Inputs, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show the result or store it as a table."""
    result = QUERIES[args.name](inputs.spark, inputs.folder)
    if args.output is None:
        result.show(truncate=60)
    else:
        print(
            f"{Table(inputs.spark, args.output).replace(result).count()} rows in {args.output}"
        )


def paths(inputs: Inputs, args: argparse.Namespace) -> None:
    """Print the folders from which any Parquet reader gets the current rows of the stored table INPUT."""
    print(*Table(inputs.spark, inputs.folder).plain_folders(), sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _add_validated_options(args)
        spark = SparkSession.builder.appName(f"metricloom {args.command}").getOrCreate()
        args.options.check(spark)
    except (ValueError, OSError) as error:
        parser.error(str(error))
    try:
        args.run(Inputs(spark, args.input), args)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"{error.getMessageParameters()['path']} does not exist")


def _build_parser() -> argparse.ArgumentParser:
    naming = argparse.ArgumentParser(add_help=False)
    naming.add_argument(
        "--filter",
        metavar="PATTERN",
        help="keep only the metrics whose whole raw name matches",
    )
    naming.add_argument(
        "--rename",
        nargs=2,
        metavar=("PATTERN", "REPLACEMENT"),
        help="rewrite sanitised names",
    )
    naming.add_argument(
        "--host-instance", action="store_true", help="use the host name as instance"
    )
    naming.add_argument(
        "--labels",
        metavar="K=V,...",
        help="labels for all processes, in place of their own",
    )
    naming.add_argument(
        "--group-key",
        metavar="K=V,...",
        help="a group key for all processes, in place of their own",
    )

    exporting = argparse.ArgumentParser(add_help=False, parents=[naming])
    switch = argparse.BooleanOptionalAction
    exporting.add_argument(
        "--registry", action=switch, default=True, help="collect registry readings"
    )
    exporting.add_argument(
        "--jmx", action=switch, default=False, help="collect bean attributes"
    )
    exporting.add_argument(
        "--own-collectors",
        action=switch,
        default=True,
        help="collect the applications' samples",
    )
    exporting.add_argument(
        "--jmx-config",
        type=Path,
        metavar="YAML",
        help="allow-list, lower-casing and rules",
    )
    exporting.add_argument(
        "--timestamps",
        action="store_true",
        help="stamp samples with the time of their report",
    )
    exporting.add_argument(
        "--registered-only", action="store_true", help="honour the events of collectors"
    )

    configuring = argparse.ArgumentParser(add_help=False)
    configuring.add_argument(
        "--named-jmx-config",
        nargs=2,
        action="append",
        metavar=("PATH", "YAML"),
        help="what processes mean by PATH",
    )

    sending = argparse.ArgumentParser(add_help=False)
    sending.add_argument(
        "--dry-run",
        action="store_true",
        help="record requests in OUTPUT/recorded and send nothing",
    )
    addressing = argparse.ArgumentParser(add_help=False)
    addressing.add_argument(
        "--address", default=Gateway.address, help="the gateway's host and port"
    )
    addressing.add_argument(
        "--protocol", default=Gateway.protocol, help="http or https"
    )

    parser = argparse.ArgumentParser(prog="metricloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        added.add_argument("--input", required=True, help="the folder of input tables")
        added.add_argument(
            "--output",
            required=run not in (query, paths),
            help="the folder for results",
        )
        added.set_defaults(run=run)
        return added

    command(export, exporting).add_argument(
        "--text", action="store_true", help="also write exposition text files"
    )
    command(series, naming)
    daily = command(backfill, exporting)
    daily.add_argument("--max-days", type=int, help="stop after this many days")
    daily.add_argument(
        "--before",
        type=date.fromisoformat,
        metavar="DATE",
        help="the first day to leave for later",
    )
    command(push, exporting, sending, addressing)
    command(push_configured, configuring, sending)
    for live in (
        command(stream, exporting, sending, addressing),
        command(stream_configured, configuring, sending),
        command(stream_series, naming, sending, addressing),
    ):
        live.add_argument(
            "--period", type=int, default=Period.length, help="the time between batches"
        )
        live.add_argument("--unit", default=Period.unit, help="the period's unit")
        live.add_argument("--once", action="store_true", help="catch up and exit")
    command(query).add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command(paths)
    return parser


def _add_validated_options(args: argparse.Namespace) -> None:
    args.options = _export_options(args)
    if "named_jmx_config" in args:
        args.jmx_configs = {
            path: _jmx_options(Path(file)) for path, file in args.named_jmx_config or []
        } or None
    if "address" in args:
        args.gateway = Gateway(args.address, args.protocol)
    if "period" in args:
        args.every = Period(args.period, args.unit)


def _export_options(args: argparse.Namespace) -> ExportOptions:
    options = ExportOptions()
    if "rename" in args:
        rename = args.rename and RenameRule(*args.rename)
        options = replace(
            options,
            name_filter=args.filter,
            rename=rename,
            host_instance=args.host_instance,
        )
        options = replace(options, labels=args.labels, group_key=args.group_key)
    if "jmx" in args:
        options = replace(
            options,
            registry=args.registry,
            jmx=args.jmx,
            own_collectors=args.own_collectors,
            timestamps=args.timestamps,
            registered_only=args.registered_only,
            beans=_jmx_options(args.jmx_config),
        )
    return options


def _jmx_options(file: Path | None) -> JmxOptions:
    return JmxOptions.from_yaml(file.read_text("utf-8")) if file else JmxOptions()


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.once:
        job.report()
    else:
        job.start(args.every).awaitTermination()


def _create_transport(args: argparse.Namespace) -> Transport:
    return (
        RecordingTransport(f"{args.output}/recorded")
        if args.dry_run
        else HttpTransport()
    )
