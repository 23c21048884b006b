"""Generate CLI subcommands from function signatures and docstrings, so each command is declared only once."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin, get_type_hints


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_CONVERTERS = {str: str, int: int, float: float, datetime: instant}


def get_public_functions(*modules: ModuleType) -> list[Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return [
        member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]


def add_command(subparsers: Any, name: str, function: Callable) -> None:
    """Add a subcommand for a function whose first parameter is the SparkSession.

    Parameters without a default are positional, and `now` defaults to the current time. Parameters whose types
    cannot be parsed from the command line are only available to Python callers.
    """
    description = inspect.getdoc(function)
    type_hints = get_type_hints(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(command=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        arg_options = _argparse_options(type_hints[parameter.name])
        default = datetime.now(UTC) if parameter.name == "now" else parameter.default
        if arg_options and default is parameter.empty:
            parser.add_argument(parameter.name, **arg_options)
        elif arg_options:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **arg_options
            )


def _argparse_options(type_hint: Any) -> dict[str, Any] | None:
    """Return the `add_argument` keyword arguments for a type hint, or None if the type is unsupported."""
    if get_origin(type_hint) is UnionType:
        return _argparse_options(get_args(type_hint)[0])
    if get_origin(type_hint) is Sequence:
        return {"type": _CONVERTERS[get_args(type_hint)[0]], "nargs": "*"}
    if type_hint is bool:
        return {"action": "store_true"}
    return {"type": _CONVERTERS[type_hint]} if type_hint in _CONVERTERS else None
