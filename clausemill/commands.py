"""Functions as commands. The first parameter is the session; the others become options, parsed by their annotations."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from clausemill.session import build_session


def build_command_parser(
    program: str,
    description: str,
    functions: Sequence[Callable],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(run=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(options, parameter, option_help.get(parameter.name, ""))
    return parser


def run_command(
    parser: argparse.ArgumentParser, arguments: Sequence[str] | None = None
) -> None:
    """Run the command that the arguments name, and show the first rows of its report if it returns one."""
    options = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clausemill").setLevel(logging.INFO)
    result = options.pop("run")(build_session(), **options)
    if result is not None:
        result.orderBy(*result.columns[:2]).show(100, truncate=100)


def _add_option(
    options: argparse.ArgumentParser, parameter: inspect.Parameter, text: str
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        options.add_argument(flag, action="store_true", help=text)
    elif parameter.default is parameter.empty:
        options.add_argument(flag, type=parameter.annotation, required=True, help=text)
    else:
        text += "" if parameter.default is None else " (default: %(default)s)"
        options.add_argument(
            flag, type=parameter.annotation, default=parameter.default, help=text
        )
