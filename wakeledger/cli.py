"""Command-line interface: ``python -m wakeledger <job> <source> [options]``.

Every job is a subcommand, and each of its parameters is an option of the same name.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wakeledger.jobs import JOBS
from wakeledger.session import preferring
from wakeledger.settings import Settings
from wakeledger.sources import files
from wakeledger.sources.inputs import Inputs, open_inputs
from wakeledger.sources.worksheets import read_worksheets

# Readers for sources other than a folder of tables, keyed by prefix (e.g. "catalog:shipping").
_INPUT_READERS = {"catalog": Inputs.from_catalog, "worksheets": read_worksheets}

# Streaming state grows with the number of scenarios, so keep it on disk rather than in memory.
_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_HELP = {
    "settings": "a TOML file with the settings that differ from the defaults",
    "out": "the folder that the job writes to; without it, nothing is kept",
    "feed": "a folder in which Parquet files arrive; without it, the source table is replayed",
}


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    nargs_kwargs = {}
    if typing.get_origin(param_type) is Sequence:
        (param_type,), nargs_kwargs = typing.get_args(param_type), {"nargs": "+"}
    converter = {int: int, float: float, datetime: _moment}.get(param_type, str)
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=_HELP.get(
            parameter.name, None if required else f"default: {parameter.default}"
        ),
        **(
            {"action": "store_true"}
            if param_type is bool
            else {"type": converter, **nargs_kwargs}
        ),
    )


def _add_job(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.add_argument(
        "source", help="a folder of tables, worksheets:<folder> or catalog:<database>"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        _add_option(parser, parameter)
    if inspect.signature(job).parameters["source"].annotation is not str:
        parser.add_argument(
            "--library", help="what scan_entities wrote, in place of the entities"
        )
    parser.add_argument(
        "--result", help="a new folder for the returned table, as Parquet"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeledger",
        description="Sea-freight emission inventories on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        _add_job(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its output to ``--result``, or show the first rows if that is unset."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    source = options.pop("source")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"wakeledger {job.__name__}").getOrCreate()

    prefix, _, location = source.partition(":")
    if prefix in _INPUT_READERS and location:
        source = _INPUT_READERS[prefix](spark, location)
    if library_path := options.pop("library", None):
        source = open_inputs(spark, source).with_library(spark, library_path)
    if "settings" in options:
        options["settings"] = Settings.from_toml(
            files.read_text(spark, options["settings"])
        )

    with preferring(spark, _STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER):
        result_df = job(spark, source, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
