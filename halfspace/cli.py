"""Command-line interface: ``python -m halfspace <command> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from halfspace.jobs import (
    exchange,
    grid,
    predict,
    queue,
    refit,
    sessions,
    solve,
    split,
    train,
)
from halfspace.options import OptionError, TrainOptions
from halfspace.session import build_session
from halfspace.sources.model_store import ModelStore
from halfspace.sources.model_text import ModelFileError
from halfspace.sources.sparse_text import DIALECTS, ingest_lines
from halfspace.sources.text_files import read_lines

_TRAINING_FLAGS = """training flags:
  -s solver   0, 7 logistic; 1, 2 squared hinge; 3 hinge; 4 joint multiclass;
              5 L1 squared hinge; 6 L1 logistic; 11, 12 squared tube; 13 absolute tube
  -c cost     weight of the loss against the penalty (1)
  -p width    half width of the regression tube (0.1)
  -B bias     value of an extra constant feature; negative for none (-1)
  -e eps      stopping tolerance (depends on the solver)
  -wN factor  factor on the cost of class N
  -v folds    cross-validate instead of writing a model
  -q          report only warnings
"""


def main(argv: Sequence[str]) -> int:
    """Run one command and return its exit status."""
    flags, argv = _split_training_flags(argv)
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("halfspace").setLevel(
        logging.WARNING if "-q" in flags else logging.INFO
    )
    try:
        args.options = TrainOptions.parse(" ".join(flags))
        if args.command == "train" and not args.model and not args.options.folds:
            parser.error("train needs a model path unless it cross-validates")
        args.run(build_session(f"halfspace {args.command}"), args)
    except (OptionError, ModelFileError, AnalysisException, OSError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 0


def _split_training_flags(argv: Sequence[str]) -> tuple[list[str], list[str]]:
    """Extract the single-dash ``train`` flags, some of which argparse cannot express."""
    if list(argv[:1]) != ["train"]:
        return [], list(argv)
    flags = []
    remaining_args = []
    arg_iter = iter(argv)
    for arg in arg_iter:
        if arg == "-q":
            flags.append(arg)
        elif arg.startswith("-") and not arg.startswith("--") and arg != "-h":
            flags += [arg, next(arg_iter, "")]
        else:
            remaining_args.append(arg)
    return flags, remaining_args


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfspace")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *path_args: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    raw_formatter = argparse.RawDescriptionHelpFormatter
    train_parser = add_command(
        "train", _train, "input", epilog=_TRAINING_FLAGS, formatter_class=raw_formatter
    )
    train_parser.add_argument("model", nargs="?")
    train_parser.add_argument(
        "--tables", action="store_true", help="save to a model store"
    )
    predict_parser = add_command("predict", _predict, "input", "model", "output")
    predict_parser.add_argument(
        "-b", type=int, choices=(0, 1), default=0, help="1 adds probabilities"
    )
    predict_parser.add_argument(
        "--one-file", action="store_true", help="output names a single file"
    )
    ascend_parser = add_command("ascend", _run_gradient_ascent, "input", "output")
    for subparser in (train_parser, predict_parser, ascend_parser):
        subparser.add_argument(
            "--work", help="new folder for the parsed and the quarantined lines"
        )
    ingest_parser = add_command("ingest", _ingest, "input", "output")
    ingest_parser.add_argument("--dialect", choices=DIALECTS, default="strict")
    add_command("split", _split, "input", "output").add_argument(
        "--shards", type=int, required=True
    )
    solve_parser = add_command("solve", _solve, "matrices", "vectors", "output")
    solve_parser.add_argument("--tolerance", type=float, default=1e-8)
    solve_parser.add_argument("--max-steps", type=int, default=1000)
    add_command("gram", _gram, "input", "output")
    add_command("load-grid", _load_grid, "input", "output")
    add_command("import-models", _import_models, "input", "store")
    add_command("export-models", _export_models, "store", "output")
    add_command("refit", _refit, "store", "examples")
    add_command(
        "queue-dual", _run_dual_queue, "requests", "examples", "store", "output"
    )
    newton_parser = add_command(
        "queue-newton", _run_newton_queue, "requests", "examples", "progress", "store"
    )
    newton_parser.add_argument("--max-updates", type=int, default=sessions.MAX_STEPS)
    return parser


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train or cross-validate on sparse text files."""
    if args.options.folds:
        cv_result = train.cross_validate_files(
            spark, args.options, args.input, args.work
        )
        print(cv_result.quality.describe(args.options.regression))
    else:
        job = train.train_to_tables if args.tables else train.train_to_file
        job(spark, args.options, args.input, args.model, args.work)


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict sparse text files with a model file."""
    predict.predict_files(
        spark,
        args.input,
        args.model,
        args.output,
        probabilities=args.b == 1,
        one_file=args.one_file,
        work_path=args.work,
    )


def _run_gradient_ascent(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit unregularized logistic regression by gradient ascent and write the weights."""
    train.ascend_files(spark, args.input, work_path=args.work).weights.write.parquet(
        args.output
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn sparse text files into a table of instances and a quarantine table."""
    ingest_lines(read_lines(spark, args.input), args.output, args.dialect)


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut text files into contiguous shards."""
    split.split_files(spark, args.input, args.shards, args.output)


def _solve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Solve dense matrix files for a Parquet table (system_id, i, b) of right-hand sides."""
    stopping_criteria = args.tolerance, args.max_steps
    solve.solve_files(
        spark, args.matrices, args.vectors, args.output, *stopping_criteria
    )


def _gram(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn dense matrix files into symmetric positive semidefinite ones."""
    solve.write_gram_files(read_lines(spark, args.input), args.output)


def _load_grid(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load power grid case files into tables."""
    grid.load_cases(spark, args.input, args.output)


def _import_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge model files into a model store."""
    exchange.import_files(read_lines(spark, args.input), ModelStore(spark, args.store))


def _export_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the models of a store as model files."""
    exchange.export_files(ModelStore(spark, args.store).load(), args.output)


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the models of a store on a Parquet table of examples."""
    refit.refit_store(ModelStore(spark, args.store), spark.read.parquet(args.examples))


def _run_dual_queue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Solve the queued dual trainings, store their models and write their multipliers."""
    tables = map(spark.read.parquet, (args.requests, args.examples))
    queue.solve_dual_requests(*tables, args.store).write.parquet(args.output)


def _run_newton_queue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or continue the queued trainings by trust-region Newton steps."""
    tables = map(spark.read.parquet, (args.requests, args.examples))
    sessions.run_session(*tables, args.progress, args.store, args.max_updates)
