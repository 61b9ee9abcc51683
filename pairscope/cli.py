"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pairscope.jobs.end_to_end import SITE_CLUSTERS, run_end_to_end
from pairscope.jobs.join import JoinInput, run_join
from pairscope.jobs.loading import RejectedDeliveryError, folder_number, load_deliveries
from pairscope.jobs.sweep import K_GRID, run_sweep
from pairscope.jobs.training import CHECKPOINT_SECONDS, PairRules, run_sharded_training
from pairscope.operators.clustering.centers import COSINE, EUCLIDEAN
from pairscope.operators.clustering.lloyd import MAX_ITERATIONS
from pairscope.operators.clustering.store import load_centers, publish_model
from pairscope.operators.embeddings.training import (
    SHARDED,
    SYNCHRONOUS,
    TrainingSettings,
)
from pairscope.operators.hot_keys import HOT_THRESHOLD
from pairscope.operators.skew import SALT_BUCKETS
from pairscope.plans.catalog import discover_queries
from pairscope.runtime.folders import read_text_file
from pairscope.runtime.recipes import UsedFolderError
from pairscope.runtime.session import create_session
from pairscope.sources.delimited import SCORES, TableFormat
from pairscope.sources.load_targets import ColumnMismatchError, NamedTable
from pairscope.sources.tables import SCHEMAS, STORED_DIM, read_table
from pairscope.sources.text import MAX_COMPACTED_FILES, compact_files
from pairscope.streaming.base import StreamJob, stream_lines, stream_table
from pairscope.streaming.clustering import ClusterAssignmentJob, StreamingKMeansJob
from pairscope.streaming.loading import FileIngestionJob
from pairscope.streaming.traffic import (
    ViewEnrichmentJob,
    HotSitesJob,
    HourlyHotSitesJob,
    PairScoringJob,
)
from pairscope.streaming.training import ContinuousTrainingJob, TrainingProgressJob

log = logging.getLogger("pairscope")

Arguments = argparse.Namespace

_TRAINING_OPTIONS = {
    "dim": "values per vector",
    "batch_size": "pairs per batch",
    "rate": "learning rate",
    "n_negatives": "negatives per batch",
    "workers": "workers that take the files in turn",
    "lanes": "tasks or replicas that train side by side; about the cores of the cluster",
    "lane_batches": "batches that each of those takes before their changes merge",
    "report_lines": "lines of a worker per report",
    "epochs": "passes over the pairs",
    "max_steps": "limit on the batches of all workers",
    "seed": "seed of all random choices",
}

# Maps each streaming job to the standard Parquet table it reads, or to None for text input.
_STREAM_INPUTS = {
    "hot-sites": "impressions",
    "hourly-hot-sites": "impressions",
    "enrich-views": "impressions",
    "score-pairs": "impressions",
    "training-progress": "step_log",
    "label-vectors": None,
    "update-centers": None,
    "load-scores": None,
    "train": None,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(create_session(f"pairscope {args.command}", args.local), args)
    except (ColumnMismatchError, RejectedDeliveryError, UsedFolderError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="pairscope", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser.add_argument

    add_arg = add_command("join", _run_join_command, "left", "right", "output")
    add_arg("--keys", nargs="+", required=True)
    for side in ("left", "right"):
        add_arg(
            f"--{side}-schema",
            required=True,
            help="DDL, or the name of a standard table",
        )
    add_arg("--format", default="parquet", choices=["parquet", "tsv"])
    add_arg(
        "--threshold",
        type=int,
        default=HOT_THRESHOLD,
        help="rows above which a key is hot",
    )
    add_arg("--spread", type=int, default=SALT_BUCKETS, help="ways to spread a hot key")

    add_arg = add_command("sweep", _run_sweep_command, "glob", "output")
    add_arg("--metric", default=EUCLIDEAN, choices=[EUCLIDEAN, COSINE])
    add_arg(
        "--k",
        type=int,
        nargs="+",
        default=K_GRID,
        help="default: 36 values from 2 to 10,000",
    )
    add_arg("--seed", type=int, default=0)
    add_arg("--dim", type=int, help="values per vector; default: the commonest number")
    add_arg("--max-iterations", type=int, default=MAX_ITERATIONS)

    for name, defaults in (
        ("train-sharded", SHARDED),
        ("train-lock-step", SYNCHRONOUS),
    ):
        add_arg = add_command(name, _run_train_command, "glob", "output")
        _add_training_options(add_arg, defaults)
        add_arg("--default-id", type=int, help="the id that an empty field stands for")
        add_arg("--n-inputs", type=int, help="size of the input id space")
        add_arg("--n-labels", type=int, help="size of the label id space")
        add_arg("--checkpoint-seconds", type=float, default=CHECKPOINT_SECONDS)
        add_arg(
            "--time-limit",
            type=float,
            default=math.inf,
            help="seconds after which to stop",
        )

    add_arg = add_command("load", _run_load_command, "table", "glob")
    add_arg(
        "schema", help="a .json schema file, or a list such as site:string,num:integer"
    )
    add_arg("--delimiter", default="\t")
    add_arg("--quote", default='"', help="empty to switch quoting off")
    add_arg("--null-marker", default="")
    add_arg("--skip-leading-lines", type=int, default=0, help="header lines per file")
    add_arg(
        "--max-bad-lines", type=int, default=0, help="bad lines allowed per delivery"
    )
    add_arg(
        "--by-folder",
        action="store_true",
        help="each numbered folder is its own delivery",
    )
    add_arg("--quarantine", help="folder for the bad lines")
    add_arg(
        "--skip-loaded",
        action="store_true",
        help="leave out the files that the table has",
    )
    add_arg("--named", action="store_true", help="the table is a name in the catalogue")

    add_command("publish", _run_publish_command, "model", "output")

    add_arg = add_command("compact", _run_compact_command, "glob", "output")
    add_arg("--shrink-by", type=int, default=10)
    add_arg("--max-files", type=int, default=MAX_COMPACTED_FILES)

    add_arg = add_command(
        "end-to-end", _run_end_to_end_command, "impressions", "site_records", "output"
    )
    add_arg("--k", type=int, default=SITE_CLUSTERS, help="number of site clusters")
    _add_training_options(add_arg, SHARDED)

    add_arg = add_command("stream", _run_stream_command)
    add_arg("job", choices=_STREAM_INPUTS)
    add_arg("glob")
    add_arg("output")
    add_arg(
        "--data-dir",
        help="folder of the static tables, for enrich-views and score-pairs",
    )
    add_arg(
        "--model", help="folder of a saved model, for label-vectors and update-centers"
    )
    add_arg(
        "--interval",
        help="such as '5 minutes'; default: stop once the input is used up",
    )
    add_arg("--max-files", type=int, help="files per batch")
    add_arg(
        "--keep", type=int, default=3, help="models kept by train and update-centers"
    )
    _add_training_options(add_arg, SHARDED)

    add_arg = add_command("query", _run_query_command)
    add_arg(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    add_arg("data_dir")
    add_arg(
        "--output", help="folder for the whole result; default: show its first rows"
    )
    return parser


def _run_join_command(spark: SparkSession, args: Arguments) -> None:
    """Inner join two tables on a skewed key."""
    left, right = (
        JoinInput(path, SCHEMAS.get(schema, schema), format=args.format)
        for path, schema in (
            (args.left, args.left_schema),
            (args.right, args.right_schema),
        )
    )
    run_join(spark, left, right, args.keys, args.output, args.threshold, args.spread)


def _run_sweep_command(spark: SparkSession, args: Arguments) -> None:
    """Fit, evaluate and save a k-means model for each K, resuming from any saved models."""
    result = run_sweep(
        spark,
        args.glob,
        args.output,
        args.metric,
        args.k,
        args.seed,
        args.dim,
        args.max_iterations,
    )
    result.report.show(len(args.k), truncate=False)


def _run_publish_command(spark: SparkSession, args: Arguments) -> None:
    """Export a Euclidean model in Spark's native format to <output>/<n_centers>/model."""
    model = load_centers(spark, args.model)
    log.info("published %s", publish_model(spark, model, args.output, len(model)))


def _run_train_command(spark: SparkSession, args: Arguments) -> None:
    """Train embeddings on pair files, resuming from the latest checkpoint."""
    result = run_sharded_training(
        spark,
        args.glob,
        args.output,
        _build_training_settings(args),
        PairRules(args.default_id, args.n_inputs, args.n_labels),
        checkpoint_seconds=args.checkpoint_seconds,
        time_limit=args.time_limit,
    )
    log.info("%s at step %d", "finished" if result.model else "stopped", result.step)


def _run_load_command(spark: SparkSession, args: Arguments) -> None:
    """Append delimited files to a typed table, loading each delivery atomically."""
    format_options = dict(
        delimiter=args.delimiter, quote=args.quote or None, null_marker=args.null_marker
    )
    if args.schema.endswith(".json"):
        table_format = TableFormat.from_json(
            read_text_file(spark, args.schema), **format_options
        )
    else:
        table_format = TableFormat.from_inline(args.schema, **format_options)
    load_deliveries(
        spark,
        NamedTable(spark, args.table) if args.named else args.table,
        args.glob,
        table_format,
        folder_number() if args.by_folder else None,
        args.max_bad_lines,
        args.skip_leading_lines,
        args.quarantine,
        args.skip_loaded,
    ).raise_if_rejected()


def _run_compact_command(spark: SparkSession, args: Arguments) -> None:
    """Compact small text files into fewer, larger files."""
    compact_files(spark, args.glob, args.output, args.shrink_by, args.max_files)


def _run_end_to_end_command(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline, from raw traffic to the pair score and site cluster tables."""
    settings = _build_training_settings(args)
    inputs = (args.impressions, args.site_records)
    run_end_to_end(spark, *inputs, args.output, settings.seed, args.k, settings)


def _run_stream_command(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint."""
    if table := _STREAM_INPUTS[args.job]:
        stream_df = stream_table(spark, args.glob, SCHEMAS[table], args.max_files)
    else:
        stream_df = stream_lines(spark, args.glob, args.max_files)
    _build_stream_job(spark, args, stream_df).start(
        stream_df, args.interval
    ).awaitTermination()


def _run_query_command(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against the standard tables in a data directory."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_stream_job(
    spark: SparkSession, args: Arguments, stream_df: DataFrame
) -> StreamJob:
    def require_arg(name: str) -> str:
        if getattr(args, name) is None:
            raise SystemExit(f"{args.job} needs --{name.replace('_', '-')}")
        return getattr(args, name)

    def read_static_table(table: str) -> DataFrame:
        return read_table(spark, require_arg("data_dir"), table)

    match args.job:
        case "hot-sites":
            return HotSitesJob(spark, args.output)
        case "hourly-hot-sites":
            return HourlyHotSitesJob(spark, args.output)
        case "enrich-views":
            records_df = read_static_table("site_records").withColumnRenamed(
                "slot", "record_slot"
            )
            return ViewEnrichmentJob(
                spark, args.output, stream_df.schema, records_df, ["site"]
            )
        case "score-pairs":
            embeddings = read_static_table("ip_vectors"), read_static_table(
                "site_vectors"
            )
            return PairScoringJob(spark, args.output, *embeddings, STORED_DIM)
        case "training-progress":
            return TrainingProgressJob(spark, args.output)
        case "label-vectors":
            return ClusterAssignmentJob(spark, args.output, require_arg("model"))
        case "update-centers":
            initial_centers = load_centers(spark, require_arg("model"))
            return StreamingKMeansJob(spark, args.output, initial_centers, args.keep)
        case "load-scores":
            return FileIngestionJob(spark, args.output, SCORES)
        case _:
            return ContinuousTrainingJob(
                spark, args.output, _build_training_settings(args), args.keep
            )


def _add_training_options(
    add_arg: Callable[..., object], defaults: TrainingSettings
) -> None:
    for name, help_text in _TRAINING_OPTIONS.items():
        arg_type = float if name == "rate" else int
        default = getattr(defaults, name)
        add_arg(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help=help_text,
        )


def _build_training_settings(args: Arguments) -> TrainingSettings:
    return TrainingSettings(**{name: getattr(args, name) for name in _TRAINING_OPTIONS})
