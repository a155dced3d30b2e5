"""Turns the functions of `commands` into subcommands, and runs the chosen one.

Arguments without a default are positional and the others are options. A check that fails ends with
status 1, so that a scheduler can raise the alarm.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from starloom.cli.commands import ARGUMENT_CHOICES, COMMANDS
from starloom.session import build_session


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    """All but the first, which takes the session."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_argument(usage: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    option = f"--{name.replace('_', '-')}"
    if parameter.kind is parameter.VAR_POSITIONAL:
        usage.add_argument(name, nargs="+")
    elif name in ARGUMENT_CHOICES:
        usage.add_argument(
            name,
            choices=sorted(ARGUMENT_CHOICES[name]),
            metavar=name,
            help="one of %(choices)s",
        )
    elif default is parameter.empty:
        usage.add_argument(name)
    elif default is False:
        usage.add_argument(option, action="store_true")
    else:
        usage.add_argument(
            option, type=str if default is None else type(default), default=default
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Lake and warehouse jobs for product reviews."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, function in COMMANDS.items():
        usage = subcommands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in _get_command_parameters(function):
            _add_argument(usage, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    given = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    function = COMMANDS[given["command"]]
    values, options = [], {}
    for parameter in _get_command_parameters(function):
        if parameter.kind is parameter.KEYWORD_ONLY:
            options[parameter.name] = given[parameter.name]
        else:
            values += (
                given[parameter.name]
                if parameter.kind is parameter.VAR_POSITIONAL
                else [given[parameter.name]]
            )
    passed = function(build_session(f"starloom {given['command']}"), *values, **options)
    return 1 if passed is False else 0
