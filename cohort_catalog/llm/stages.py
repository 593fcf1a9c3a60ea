"""Pipeline stages with checkpointed outputs, so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from cohort_catalog.llm.frames import materialize_with_cleanup, write_compressed
from cohort_catalog.storage import Location

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]

_RUN_FILE = "_run.json"
_SUMMARY_FILE = "_summary.json"


def run_stages(
    documents: DataFrame, stages: Sequence[Stage], folder: Location
) -> DataFrame:
    """Chain the stages, checkpointing each output as Parquet in `<folder>/<name>`, and return the final output.

    A stage's folder appears only once fully written. A rerun into the same folder resumes after the last completed
    stage, so earlier checkpoints may have expired. Raises `ValueError` if the stage names or the input file names
    of `documents` have changed; files overwritten in place are not detected.
    """
    spark = documents.sparkSession
    stage_names = [name for name, _ in stages]
    input_files_hash = hashlib.sha256(
        "\n".join(sorted(documents.inputFiles())).encode()
    ).hexdigest()
    _register_or_validate_run(
        folder, {"stages": stage_names, "input_files_sha256": input_files_hash}
    )

    def read_stage_output(name: str) -> DataFrame:
        return spark.read.parquet((folder / name).pattern)

    n_completed = max(
        (i for i, name in enumerate(stage_names, 1) if (folder / name).exists()),
        default=0,
    )
    if n_completed:
        log.info("resuming after stage %s", stage_names[n_completed - 1])
        documents = read_stage_output(stage_names[n_completed - 1])
    for name, stage in stages[n_completed:]:
        materialize_with_cleanup(
            spark, partial(stage, documents), partial(_write_stage_output, folder, name)
        )
        documents = read_stage_output(name)
    return documents


def read_stage_row_counts(folder: Location) -> dict[str, int]:
    """Return the output row count of each completed stage, in stage order."""
    completed_stages = (
        name
        for name in (folder / _RUN_FILE).read_json()["stages"]
        if (folder / name).exists()
    )
    return {
        name: (folder / name / _SUMMARY_FILE).read_json()["n_rows"]
        for name in completed_stages
    }


def _register_or_validate_run(folder: Location, run_metadata: dict[str, Any]) -> None:
    if not (folder / _RUN_FILE).exists():
        (folder / _RUN_FILE).write_json(run_metadata)
    elif (folder / _RUN_FILE).read_json() != run_metadata:
        raise ValueError(
            f"{folder} holds a run of other stages or over other files; choose a new folder"
        )


def _write_stage_output(folder: Location, name: str, rows: DataFrame) -> None:
    with folder.staging() as staging:
        observed_rows = rows.observe(
            observation := Observation(), count("*").alias("n_rows")
        )
        write_compressed(observed_rows, staging)
        (staging / _SUMMARY_FILE).write_json(observation.get)
        staging.move_to(folder / name)
    log.info("stage %s gave %d rows", name, observation.get["n_rows"])
