"""Command registration and config loading shared by all CLI commands."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from roomtide.rules import DEFAULT_RULES, Rules
from roomtide.session import build_session
from roomtide.sources.addresses import Addresses

# Either the help text for a required string option, or keyword arguments for add_argument.
Option = str | Mapping[str, Any]


@dataclass(frozen=True)
class Context:
    """The Spark session and settings used to run a command."""

    spark: SparkSession
    rules: Rules
    at: Addresses

    @classmethod
    def open(cls, command_name: str, config_path: Path | None) -> Context:
        """Start the Spark session and apply the config file, if provided."""
        settings = (
            json.loads(config_path.read_text(encoding="utf-8")) if config_path else {}
        )
        rules = DEFAULT_RULES.overridden(settings.pop("rules", {}))
        spark = build_session(
            f"roomtide-{command_name}", settings=settings.pop("spark", {})
        )
        return cls(spark, rules, Addresses(spark, **settings))


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler function."""

    run: Callable[[Context, Namespace], None]
    options: Mapping[str, Option]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers: Any) -> None:
        """Register this command as an argparse subparser."""
        summary = self.run.__doc__
        parser = subparsers.add_parser(self.name, help=summary, description=summary)
        for name, option in self.options.items():
            kwargs = (
                {"help": option, "required": True}
                if isinstance(option, str)
                else option
            )
            parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
        parser.add_argument(
            "--config", type=Path, help="JSON file of limits and connections"
        )
        parser.set_defaults(command=self)


class CommandRegistry(list[Command]):
    """The commands registered by one module."""

    def declare(self, **options: Option) -> Callable[[Callable], Callable]:
        """Register the decorated function as a command with the given options."""

        def register(handler: Callable) -> Callable:
            self.append(Command(handler, options))
            return handler

        return register
