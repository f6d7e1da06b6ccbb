"""CLI argument definitions, declared once and shared across subcommands."""

import importlib
import inspect
import math
from argparse import ArgumentTypeError
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartilha.cli.commands import REPORTS, STREAMS, STREAMS_BY_STATE
from cartilha.entities import ENTITIES
from cartilha.jobs.lake import LAYERS
from cartilha.jobs.studies import STUDIES


def _parse_file_pattern(text: str) -> tuple[str, str]:
    entity_name, _, pattern = text.partition("=")
    if not pattern or entity_name not in [entity.name for entity in ENTITIES]:
        raise ArgumentTypeError(
            f"expected ENTITY=GLOB with a known entity, got {text!r}"
        )
    return entity_name, pattern


def _resolve_plan(text: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, func_name = text.partition(".")
    try:
        plan = getattr(
            importlib.import_module(f"cartilha.plans.{module_name}"), func_name, None
        )
    except ModuleNotFoundError:
        plan = None
    if (
        not inspect.isfunction(plan)
        or "data_dir" not in inspect.signature(plan).parameters
    ):
        raise ArgumentTypeError(f"no plan {text!r} in cartilha.plans")
    return plan


def _required_argument(help_text: str) -> dict:
    return {"required": True, "help": help_text}


ARGUMENTS = {
    # What to run.
    "layer": {"choices": LAYERS},
    "report": {"choices": list(REPORTS)},
    "study": {"choices": list(STUDIES)},
    "job": {"choices": [*STREAMS, *STREAMS_BY_STATE]},
    "plan": {"type": _resolve_plan, "help": "such as insights.rate_dispersion"},
    "query": {"help": "Spark SQL"},
    # Data locations.
    "--raw": _required_argument("folder of CSV files"),
    "--bronze": _required_argument("folder of the bronze layer"),
    "--silver": _required_argument("folder of the silver layer"),
    "--gold": _required_argument("folder of the gold layer"),
    "--lake": _required_argument("folder that holds all three layers"),
    "--inbox": _required_argument("folder of batch=<arrival time> folders"),
    "--revisions": _required_argument("Parquet table of revised results"),
    "--landed": _required_argument("output folder of the landing job"),
    "--data": _required_argument("dataset folder, or the bronze layer of a lake"),
    "--snapshot": _required_argument("folder that `snapshot --save` wrote"),
    "--output": _required_argument("folder to write to"),
    "--compacted": {
        "help": "output folder of `compact`, to be read instead of the small files"
    },
    "--context": {
        "help": "Parquet register of social and economic figures, for the models"
    },
    "--messages": {
        "help": "Parquet message log, for the risk of missing the 2030 goal"
    },
    "--database": {"default": "alfabetizacao", "help": "catalog database"},
    # Batch options.
    "--job-name": {"default": "cartilha", "help": "name stored in the lineage"},
    "--run-time": {"type": datetime.fromisoformat, "help": "ISO-8601; default: now"},
    "--files": {
        "type": _parse_file_pattern,
        "nargs": "+",
        "default": [],
        "metavar": "ENTITY=GLOB",
        "help": "files that aren't named after their entity",
    },
    "--bookmark": {
        "action": "store_true",
        "help": "take only dated deliveries that are new",
    },
    "--list": {
        "action": "store_true",
        "help": "give the offending rows instead of their counts",
    },
    "--deduplicate": {"action": "store_true", "help": "keep one row per record hash"},
    "--years": {"type": int, "nargs": "+", "help": "rebuild only these years"},
    "--year": {"type": int, "help": "the year to report on or to predict"},
    "--day": _required_argument("run date of the quarantine, as yyyyMMdd"),
    # Streaming options.
    "--source": _required_argument("kafka://host:port/topic, or a Parquet message log"),
    "--destination": _required_argument("kafka://host:port/topic, or a folder"),
    "--progress": _required_argument("folder for the stream's saved progress"),
    "--interval": {
        "help": "keep running, with a batch this often, such as '30 seconds'"
    },
    "--stop-after": {
        "type": float,
        "default": math.inf,
        "help": "seconds until the job stops",
    },
    "--batch-limit": {"type": int, "help": "most messages (Kafka) or files per batch"},
    "--file-mb": {"type": int, "default": 128, "help": "wanted file size"},
    # Output options.
    "--save": {
        "help": "new folder for the whole result as Parquet, instead of showing it"
    },
    "--rows": {"type": int, "default": 300, "help": "rows to show"},
}
