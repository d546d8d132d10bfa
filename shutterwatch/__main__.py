"""Command-line interface: ``python -m shutterwatch study ...`` or ``python -m shutterwatch job ...``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shutterwatch.learning.catalog import MODEL_NAMES
from shutterwatch.plans import all_jobs
from shutterwatch.selection.lists import METHODS
from shutterwatch.session import build_session
from shutterwatch.study import Study
from shutterwatch.workspace import Workspace

log = logging.getLogger("shutterwatch")


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace.at(spark, options.out)
    study_kwargs = {
        name: getattr(options, name)
        for name in ("methods", "models", "all_numeric", "charset")
    }
    study = Study(workspace, **study_kwargs)
    last_stage = "evaluate" if options.skip_reports else "report"
    if options.model_only:
        result = study.run_models_only(
            force_retrain=options.force_retrain, last_stage=last_stage
        )
    else:
        result = study.run(
            options.panel, options.force_reload, options.force_retrain, last_stage
        )
    result.comparison.show(truncate=False)
    log.info(
        "Best model: %s (AUC %s) on %d features",
        result.best_model,
        result.best_auc,
        len(result.features),
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = all_jobs()[options.name]
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    job_kwargs |= {
        name: getattr(options, name)
        for name in ("csv_dir", "charset")
        if getattr(options, name)
    }
    result = job(spark, options.data, **job_kwargs)
    if options.out:
        result = Workspace.at(spark, options.out).tables.save(
            f"result_{options.name}.parquet", result
        )
    result.show(options.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shutterwatch", description="Predict which premises stay active."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    study = subparsers.add_parser(
        "study", help="load, prepare, select, train, evaluate and explain"
    )
    source_group = study.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--panel", help="the cleaned panel, a .parquet or .csv file or folder"
    )
    source_group.add_argument(
        "--model-only",
        action="store_true",
        help="start from the stored prepared dataset",
    )
    study.add_argument(
        "--out", required=True, help="folder for stored stages and reports"
    )
    study.add_argument(
        "--charset", default="utf-8", help="character set of a CSV panel"
    )
    study.add_argument(
        "--force-reload",
        action="store_true",
        help="load and prepare again even if stored",
    )
    study.add_argument(
        "--force-retrain",
        action="store_true",
        help="train again even if models are stored",
    )
    study.add_argument(
        "--skip-reports",
        action="store_true",
        help="write no explanation and no chart tables",
    )
    study.add_argument(
        "--all-numeric",
        action="store_true",
        help="use every numeric column that is no leak",
    )
    study.add_argument(
        "--methods",
        nargs="+",
        choices=METHODS,
        default=METHODS,
        help="selection methods to run",
    )
    study.add_argument(
        "--models",
        nargs="+",
        choices=MODEL_NAMES,
        default=MODEL_NAMES,
        help="models to train",
    )
    study.set_defaults(action=_run_study)

    summaries = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in all_jobs().items()
    )
    job = subparsers.add_parser(
        "job",
        help="run one job",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("name", choices=all_jobs(), metavar="NAME")
    job.add_argument("--data", required=True, help="folder with the input tables")
    job.add_argument(
        "--out", help="folder for the result and everything else that the job writes"
    )
    job.add_argument(
        "--csv-dir", help="folder of CSV files, for the jobs that read delivered files"
    )
    job.add_argument(
        "--charset",
        help="character set of those files, such as latin-1, cp1252 or utf-16",
    )
    job.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    job.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the run fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except Exception:
        log.exception("The run failed")
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
