"""Commands that run a query and display or store the result."""

import inspect
from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame

from roomtide.cli.context import CommandRegistry, Context
from roomtide.jobs import panels
from roomtide.plans.catalog import PLANS

COMMANDS = CommandRegistry()

RESULT_OPTIONS = {
    "output": {
        "help": "table to append the whole result to, instead of showing its first rows"
    },
    "rows": {"type": int, "default": 50, "help": "how many rows to show"},
}
SENSOR_OPTION = {"type": int, "help": "the one sensor to look at"}
PLAN_PARAMETERS = {
    "sensor": SENSOR_OPTION,
    "train_until": {
        "type": datetime.fromisoformat,
        "help": "end of a model's training period",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "time before which readings are rolled up",
    },
}


@COMMANDS.declare(
    panel={"choices": ("latest", "series", "sensors", "alerts"), "required": True},
    table="the alerts table for the panel 'alerts', else the metrics table",
    sensor=SENSOR_OPTION,
    **RESULT_OPTIONS,
)
def dashboard(context: Context, args: Namespace) -> None:
    """Run one dashboard panel's query against the alerts or metrics table."""
    table = context.at.table(args.table)
    match args.panel:
        case "latest":
            result = panels.get_gauge_values(table, args.sensor)
        case "series":
            result = panels.get_chart_series(table, args.sensor)
        case "sensors":
            result = panels.list_sensors(table)
        case _:
            result = panels.get_latest_alerts(table)
    _output_result(context, args, result)


@COMMANDS.declare(
    alerts="the alerts table",
    metrics="the metrics table",
    sensor=SENSOR_OPTION,
    **RESULT_OPTIONS,
)
def refresh_dashboard(context: Context, args: Namespace) -> None:
    """Run all dashboard panel queries against the alerts and metrics tables."""
    alerts, metrics = map(context.at.table, (args.alerts, args.metrics))
    _output_result(context, args, panels.refresh_panels(alerts, metrics, args.sensor))


@COMMANDS.declare(
    name={
        "choices": PLANS,
        "required": True,
        "metavar": "NAME",
        "help": ", ".join(PLANS),
    },
    data="folder with one Parquet table per name",
    **PLAN_PARAMETERS,
    **RESULT_OPTIONS,
)
def plan(context: Context, args: Namespace) -> None:
    """Run a predefined report, model or job on a data folder."""
    run_plan = PLANS[args.name]
    plan_kwargs = {
        name: vars(args)[name]
        for name in PLAN_PARAMETERS
        if vars(args)[name] is not None
    }
    accepted_params = inspect.signature(run_plan).parameters
    if unknown_params := set(plan_kwargs) - set(accepted_params):
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unknown_params))}")
    if "rules" in accepted_params:
        plan_kwargs["rules"] = context.rules
    _output_result(context, args, run_plan(context.spark, args.data, **plan_kwargs))


def _output_result(context: Context, args: Namespace, result: DataFrame) -> None:
    if args.output:
        context.at.table(args.output).append(result)
    else:
        result.show(args.rows, truncate=False)
