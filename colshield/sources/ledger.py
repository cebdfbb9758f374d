"""The run ledger: an audit log of job executions, their parameters and their step results.

An *instance* is a job name with a set of parameters, an *execution* is one attempt at an instance, and
a *step* is the processing of one table within an execution. Runs are append-only, so they can share a
ledger. An execution record is appended at the start and again at the end; a killed run stays ``STARTED``.
"""

import hashlib
import json
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colshield.errors import AlreadyCompletedError
from colshield.functions.columns import any_of
from colshield.operators.changes import latest_per_key
from colshield.operators.history import exclude_job
from colshield.session import run_in_parallel
from colshield.sources.storage import create_small_dataframe
from colshield.sources.table import Version
from colshield.sources.warehouse import Warehouse

INSTANCES_TABLE = "batch_job_instance"
EXECUTIONS_TABLE = "batch_job_execution"
STEPS_TABLE = "batch_step_execution"
PARAMETERS_TABLE = "batch_job_execution_params"

SCHEMAS = {
    INSTANCES_TABLE: "job_instance_id bigint, job_name string",
    EXECUTIONS_TABLE: (
        "job_execution_id bigint, job_instance_id bigint, status string, exit_code string, exit_message string, "
        "create_time timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    STEPS_TABLE: (
        "step_execution_id bigint, job_execution_id bigint, step_name string, status string, exit_code string, "
        "read_count bigint, write_count bigint, filter_count bigint, commit_count bigint, rollback_count bigint, "
        "start_time timestamp_ntz, end_time timestamp_ntz"
    ),
    PARAMETERS_TABLE: "job_execution_id bigint, parameter_name string, parameter_value string",
}


@dataclass(frozen=True)
class Execution:
    """A job execution recorded in the ledger."""

    job_execution_id: int
    job_instance_id: int
    start_time: datetime


class Ledger:
    """A warehouse's job history: any history imported with its input, plus all subsequent runs."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def read(self, table_name: str) -> DataFrame:
        """Read one of the four ledger tables, including appended records."""
        table = self._warehouse.table(table_name)
        if not table.exists() and self._has_own_runs():
            return self.read_recent(table_name)
        if not table.has_appended():
            return table.read()
        base_df = table.read()
        recent_df = self.read_recent(table_name)
        if table_name == EXECUTIONS_TABLE:
            base_df = base_df.join(recent_df, "job_execution_id", "left_anti")
        return base_df.unionByName(recent_df)

    def read_recent(self, table_name: str) -> DataFrame:
        """Read the records that runs in this warehouse have appended to a ledger table since the last purge."""
        appended_df = self._warehouse.table(table_name).appended(SCHEMAS[table_name])
        if appended_df is None:
            return create_small_dataframe(
                self._warehouse.spark, [], SCHEMAS[table_name]
            )
        return (
            latest_per_key(appended_df, ["job_execution_id"], "end_time")
            if table_name == EXECUTIONS_TABLE
            else appended_df
        )

    def start(
        self,
        job_name: str,
        parameters: Mapping[str, str],
        is_new_instance: bool = False,
    ) -> Execution:
        """Record a new execution. A completed instance raises ``AlreadyCompletedError``; others can be retried.

        Set ``is_new_instance`` when a parameter value was just generated, to skip searching the imported history.
        """
        execution = Execution(
            _generate_id(), _compute_instance_id(job_name, parameters), datetime.now()
        )
        prior_statuses = self._statuses(execution.job_instance_id)
        if "COMPLETED" in prior_statuses or (
            not is_new_instance and self._completed_elsewhere(job_name, parameters)
        ):
            raise AlreadyCompletedError(
                f"{job_name} has already completed with these parameters"
            )

        execution_key = {"job_execution_id": execution.job_execution_id}
        records_by_table = {
            INSTANCES_TABLE: (
                []
                if prior_statuses
                else [
                    {"job_instance_id": execution.job_instance_id, "job_name": job_name}
                ]
            ),
            EXECUTIONS_TABLE: [
                _build_execution_record(
                    execution, status="STARTED", exit_code="UNKNOWN"
                )
            ],
            PARAMETERS_TABLE: [
                {**execution_key, "parameter_name": k, "parameter_value": v}
                for k, v in parameters.items()
            ],
        }
        run_in_parallel(
            self._warehouse.spark,
            lambda name: self._append(name, records_by_table[name]),
            records_by_table,
        )
        return execution

    def record_step(
        self,
        execution: Execution,
        step_name: str,
        status: str,
        start_time: datetime,
        counts: Mapping[str, int],
    ) -> None:
        """Record a finished step. Defaults to one commit or one rollback, unless overridden by ``counts``."""
        succeeded = status == "COMPLETED"
        record = {
            "step_execution_id": _generate_id(),
            "job_execution_id": execution.job_execution_id,
            "step_name": step_name,
            "status": status,
            "exit_code": status,
            "commit_count": int(succeeded),
            "rollback_count": int(not succeeded),
            "start_time": start_time,
            "end_time": datetime.now(),
        }
        self._append(STEPS_TABLE, [{**record, **counts}])

    def finish(
        self, execution: Execution, status: str, message: str | None = None
    ) -> None:
        """Record the final status and end time of an execution."""
        end_fields = {
            "status": status,
            "exit_code": status,
            "exit_message": message,
            "end_time": datetime.now(),
        }
        self._append(
            EXECUTIONS_TABLE, [_build_execution_record(execution, **end_fields)]
        )

    def purge(self, job_name: str | None) -> dict[str, Version]:
        """Republish the four tables without a job's history (all history if ``None``), counting ``rows_deleted``.

        Child tables are purged before their parents, so an interrupted purge leaves no orphans and can be retried.
        Do not purge while a job is running, or its records may be lost.
        """
        dfs = {
            name: self.read(name)
            for name in (
                INSTANCES_TABLE,
                EXECUTIONS_TABLE,
                STEPS_TABLE,
                PARAMETERS_TABLE,
            )
        }
        if job_name is None:
            retained_dfs = {name: df.limit(0) for name, df in dfs.items()}
        else:
            retained_dfs = dict(
                zip(dfs, exclude_job(*dfs.values(), job_name), strict=True)
            )

        def publish_table(name: str) -> Version:
            deleted_count = F.lit(dfs[name].count()) - F.count("*")
            return self._warehouse.table(name).publish(
                retained_dfs[name], counts={"rows_deleted": deleted_count}
            )

        return {name: publish_table(name) for name in reversed(dfs)}

    def _has_own_runs(self) -> bool:
        return self._warehouse.table(EXECUTIONS_TABLE).has_appended()

    def _statuses(self, instance_id: int) -> set[str]:
        """Return the distinct statuses recorded for previous executions of an instance."""
        table = self._warehouse.table(EXECUTIONS_TABLE)
        # Instance IDs are generated by this module, so the imported history cannot contain this one.
        dfs = [
            table.read() if table.version() else None,
            table.appended(SCHEMAS[EXECUTIONS_TABLE]),
        ]
        instance_dfs = [
            df.filter(F.col("job_instance_id") == instance_id)
            for df in dfs
            if df is not None
        ]
        return {
            row.status for df in instance_dfs for row in df.select("status").collect()
        }

    def _completed_elsewhere(
        self, job_name: str, parameters: Mapping[str, str]
    ) -> bool:
        """Check the imported history for a completed execution of this job with exactly these parameters.

        Imported instance IDs are not comparable with generated ones, so match on job name and parameters.
        """
        tables = [
            self._warehouse.table(name)
            for name in (INSTANCES_TABLE, EXECUTIONS_TABLE, PARAMETERS_TABLE)
        ]
        if not all(table.exists() for table in tables):
            return False
        instances_df, executions_df, params_df = (table.read() for table in tables)
        name = F.col("parameter_name")
        value = F.col("parameter_value")
        is_match = any_of(
            (name == key) & value.eqNullSafe(parameters[key]) for key in parameters
        )
        match_counts = F.count_if(~is_match).alias("others"), F.size(
            F.collect_set(F.when(is_match, name))
        ).alias("ours")
        completed_df = (
            executions_df.filter(F.col("status") == "COMPLETED")
            .join(
                instances_df.filter(F.col("job_name") == job_name),
                "job_instance_id",
                "left_semi",
            )
            .join(
                params_df.groupBy("job_execution_id").agg(*match_counts),
                "job_execution_id",
                "left",
            )
            .fillna(0, ["others", "ours"])
        )
        return not completed_df.filter(
            (F.col("others") == 0) & (F.col("ours") == len(parameters))
        ).isEmpty()

    def _append(self, table_name: str, records: list[dict[str, Any]]) -> None:
        if records:
            self._warehouse.table(table_name).append(
                create_small_dataframe(
                    self._warehouse.spark, records, SCHEMAS[table_name]
                )
            )


def _generate_id() -> int:
    """Generate an increasing, timestamp-based ID, which avoids the need for a shared counter."""
    return time.time_ns() // 1000


def _compute_instance_id(job_name: str, parameters: Mapping[str, str]) -> int:
    instance_key = json.dumps([job_name, sorted(parameters.items())])
    return int.from_bytes(hashlib.sha256(instance_key.encode()).digest()[:8]) >> 1


def _build_execution_record(execution: Execution, **fields: Any) -> dict[str, Any]:
    return {**vars(execution), "create_time": execution.start_time, **fields}
