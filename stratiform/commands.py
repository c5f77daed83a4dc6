"""Build CLIs from plain functions. Each function is a subcommand, and its parameters become the options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratiform.session import build_session
from stratiform.sources.storage import releasing_scratch


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet file or directory, or a catalog table if ``source`` is ``table:NAME``."""
    scheme, _, table_name = source.partition(":")
    return spark.table(table_name) if scheme == "table" else spark.read.parquet(source)


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write ``df`` as Parquet to a new directory, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


@dataclass(frozen=True)
class CommandLine:
    """A CLI defined by handlers keyed by command name and ``argparse`` settings keyed by parameter name."""

    program: str
    description: str
    commands: Mapping[str, Callable[..., None]]
    options: Mapping[str, Mapping[str, object]]

    def parser(self) -> argparse.ArgumentParser:
        """Build the argument parser, with one subparser per command."""
        parser = argparse.ArgumentParser(
            prog=self.program, description=self.description
        )
        parser.add_argument(
            "--master", help="like local[8]; leave it out under spark-submit"
        )
        parser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )
        for name, handler in self.commands.items():
            subparser = subparsers.add_parser(
                name, help=summary(handler), description=summary(handler)
            )
            for param in inspect.signature(handler).parameters.values():
                if param.name != "spark":
                    kwargs = (
                        {"required": True}
                        if param.default is param.empty
                        else {"default": param.default}
                    )
                    subparser.add_argument(
                        f"--{param.name.replace('_', '-')}",
                        **kwargs,
                        **self.options[param.name],
                    )
        return parser

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run the selected command, passing a session if it takes ``spark``, then clean up its scratch directories."""
        options = vars(self.parser().parse_args(argv))
        handler = self.commands[options.pop("command")]
        master = options.pop("master")
        spark_conf = options.pop("conf")
        if "spark" in inspect.signature(handler).parameters:
            options["spark"] = build_session(master, dict(spark_conf or ()))
        with releasing_scratch():
            handler(**options)
