"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from queuecast.jobs import JOBS, JOBS_BY_TOPIC
from queuecast.models.settings import Settings, expand_grid
from queuecast.operators.splits import Folds
from queuecast.plans.baselines.lag_blends import LagBlend
from queuecast.session import build_session
from queuecast.streaming.runner import Pace
from queuecast.streaming.serving import RefreshPolicy

# Parsers that convert an option's decoded JSON value to the type the job expects.
STRUCTURED_OPTION_PARSERS = {
    "grid": lambda axes: expand_grid(**axes),
    "settings": lambda fields: Settings(**fields),
    "folds": lambda fields: Folds(**fields),
    "blends": lambda pairs: tuple(LagBlend(*pair) for pair in pairs),
    "pace": lambda fields: Pace(**fields),
    "policy": lambda fields: RefreshPolicy(**fields),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    job_listing = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__:29}{_get_job_summary(job)}" for job in jobs),
            ]
        )
        for topic, jobs in JOBS_BY_TOPIC.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "queuecast", epilog=job_listing, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argparse_kwargs(parameter),
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("queuecast").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` kwargs that parse a job parameter as a flag, a string or JSON."""
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if parameter.annotation.startswith("str"):
        return {"default": default, "help": default and f"default: {default}"}

    def json_value(text: str):
        value = json.loads(text)
        return (
            STRUCTURED_OPTION_PARSERS[parameter.name](value)
            if parameter.name in STRUCTURED_OPTION_PARSERS
            else value
        )

    return {
        "default": default,
        "type": json_value,
        "help": _format_json_help(parameter.name, default),
    }


def _format_json_help(name: str, default: object) -> str:
    if name == "grid":
        axes = {
            setting: sorted(set(values))
            for setting, values in zip(Settings._fields, zip(*default))
        }
        return f"default: {json.dumps(axes)}"
    if name == "folds" and default is None:
        return f"such as {json.dumps(dataclasses.asdict(Folds()))}; by default with a gap if leak-free"
    if dataclasses.is_dataclass(default):
        return f"default: {json.dumps(dataclasses.asdict(default))}"
    return f"default: {json.dumps(default._asdict() if isinstance(default, Settings) else default)}"
