"""Command-line interface: ``python -m hourlake COMMAND [OPTIONS]``.

Each command is a function that takes a SparkSession and one keyword argument per CLI option.
It returns True if it completed but found hours that need attention.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from hourlake.cli import analysis, export, lake, streams
from hourlake.cli.options import OPTIONS
from hourlake.session import get_session

COMMANDS = (*export.COMMANDS, *lake.COMMANDS, *streams.COMMANDS, *analysis.COMMANDS)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if an hour failed, and 2 for invalid options."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourlake").setLevel(logging.INFO)
    return (
        1
        if command(
            get_session(f"hourlake {_to_kebab_case(command.__name__)}"), **options
        )
        else 0
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hourlake", description="Export an ad request log to an hourly Parquet lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        summary = description.partition("\n")[0]
        name = _to_kebab_case(command.__name__)
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        option_kwargs = (
            {"required": True} if is_required else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            **option_kwargs,
            **OPTIONS[parameter.name],
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
