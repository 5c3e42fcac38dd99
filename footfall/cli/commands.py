"""Helpers for defining CLI commands, and the options they share."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from footfall.operators.sessions import GAP_MINUTES

Option = tuple[str, dict]


@dataclass(frozen=True)
class Command:
    """A subcommand. ``run`` takes the lake and one argument per option, and may return a report."""

    run: Callable[..., DataFrame | None]
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Callable], Command]:
    """Return a decorator that exposes a function as a command, with its docstring as help text."""
    return lambda func: Command(func, options)


def collect_commands(*modules: ModuleType) -> list[Command]:
    """Return the commands in the given modules, in definition order."""
    members = [member for module in modules for member in vars(module).values()]
    return [member for member in members if isinstance(member, Command)]


def option(flag: str, **kwargs) -> Option:
    """Define a command argument to be passed to ``ArgumentParser.add_argument``."""
    return flag, kwargs


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


SOURCE_OPTION = option("source", help="a Parquet file or folder")
TABLE_OPTION = option("table", help="such as silver.sessions or gold.daily_revenue")
GAP_OPTION = option(
    "--gap-minutes", type=int, default=GAP_MINUTES, help="the pause that ends a session"
)

# Controls where the command's report is written. It is not passed to the command itself.
OUTPUT_OPTION = option(
    "--output", help="write the whole report here as Parquet, and do not show it"
)
