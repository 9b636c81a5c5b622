"""Write typed tables, quarantined rows and reports to a job's output directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.checked import ValidationResult
from wayfare.session import run_concurrently
from wayfare.storage import write_table


def quarantine(rejects: DataFrame, out_dir: str, name: str) -> None:
    """Overwrite the table `quarantine/<name>` with a job's rejected rows, each with its `reason`."""
    rejects.write.parquet(f"{out_dir}/quarantine/{name}", mode="overwrite")


def quarantine_rejects(result: ValidationResult, out_dir: str, name: str) -> DataFrame:
    """Quarantine the rejected rows of a validation result and return the valid rows."""
    quarantine(result.rejects, out_dir, name)
    return result.rows


def publish(
    df: DataFrame, rejects: DataFrame | None, out_dir: str, name: str
) -> DataFrame:
    """Overwrite the table `<name>` and its quarantine table concurrently, and return the stored table."""
    writes = [partial(write_table, df, f"{out_dir}/{name}")]
    if rejects is not None:
        writes.append(partial(quarantine, rejects, out_dir, name))
    return run_concurrently(df.sparkSession, *writes)[0]


def run_with_reports[Result](
    spark: SparkSession,
    job: Callable[[], Result],
    out_dir: str,
    name: str,
    **reports: Callable[[], DataFrame],
) -> Result:
    """Run `job` while concurrently overwriting each report on its inputs at `reports/<name>/<report>`."""

    def write_report(report_name: str) -> None:
        write_table(reports[report_name](), f"{out_dir}/reports/{name}/{report_name}")

    return run_concurrently(
        spark, job, *(partial(write_report, report_name) for report_name in reports)
    )[0]
