"""Commands for the streaming jobs."""

from liftworks.cli import options as opt
from liftworks.cli.options import CommandContext, command
from liftworks.plans.ingest import Collector
from liftworks.sources import schemas
from liftworks.streaming import behavior, experiments, ingest


@command(opt.SOURCE, opt.TABLE, opt.STREAM)
def stream_collect(call: CommandContext) -> None:
    """Run the collector on incoming request files."""
    collector = Collector(call.table(), call.args.output)
    requests = call.source_stream(schemas.INGEST_REQUESTS)
    ingest.collect_continuously(requests, collector, call.stream_run()).wait()


@command(opt.SOURCE, opt.STREAM)
def stream_dedup(call: CommandContext) -> None:
    """Deduplicate incoming events by event ID."""
    ingest.deduplicate(
        call.source_stream(schemas.EVENT_LOADS), call.stream_run()
    ).wait()


@command(opt.EVENTS, opt.DEFINITIONS, opt.STREAM)
def stream_assign(call: CommandContext) -> None:
    """Assign visitors to all valid experiments at their first page view."""
    ingest.assign_visitors(
        call.event_stream(), call.definitions(), call.stream_run()
    ).wait()


@command(opt.EVENTS, opt.STREAM)
def stream_journeys(call: CommandContext) -> None:
    """Update the journey table from the event stream."""
    behavior.track_journeys(call.event_stream(), call.stream_run()).wait()


@command(opt.EVENTS, opt.STREAM)
def stream_funnel(call: CommandContext) -> None:
    """Update the funnel from the event stream."""
    behavior.track_funnel(call.event_stream(), call.stream_run()).wait()


@command(opt.EVENTS, opt.STREAM)
def stream_hours(call: CommandContext) -> None:
    """Update hourly event and distinct user counts from the event stream."""
    behavior.track_hours(call.event_stream(), call.stream_run()).wait()


@command(opt.EVENTS, opt.STREAM, opt.RULES)
def stream_monitor(call: CommandContext) -> None:
    """Update each experiment's decision from the event stream and record changes."""
    monitor = experiments.ExperimentMonitor(
        call.event_stream(), call.stream_run(), call.rules()
    )
    monitor.start().wait()


@command(opt.EVENTS, opt.STREAM)
def stream_conversions(call: CommandContext) -> None:
    """Match assignments with the purchases that follow within seven days."""
    experiments.match_conversions(call.event_stream(), call.stream_run()).wait()
