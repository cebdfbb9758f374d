"""Command-line interface. Keys, passwords and plugin settings are read from files, never passed as arguments."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colshield.errors import MigrationError
from colshield.functions.cells import looks_protected
from colshield.functions.ciphers import (
    KEY_SIZES,
    AesEcb,
    AesGcm,
    Cipher,
    MarkerCipher,
    aes_ciphers,
)
from colshield.functions.plugin import PluginCipher
from colshield.jobs.registry import all_jobs
from colshield.operators.catalog import DEFAULT_SCHEMA
from colshield.operators.control import ACTIVE, COMPLETE, INACTIVE, SetStatus
from colshield.operators.guard import KeyGuard
from colshield.operators.keyring import Keyring
from colshield.operators.undo import Undo
from colshield.plans.database import StopRule
from colshield.plans.partial import lay_out
from colshield.plans.rollback import (
    roll_back_database,
    roll_back_files,
    roll_back_key_ranges,
)
from colshield.plans.rotation import rotate_files
from colshield.plans.run import (
    RunReport,
    preview_migration,
    rerun_tables,
    run_key_ranges,
    run_migration,
)
from colshield.plans.sites import (
    DatabaseBackend,
    FileBackend,
    get_stored_primary_key,
    save_statuses,
    update_status,
)
from colshield.plans.table import ProtectionConfig
from colshield.session import build_session
from colshield.sources.database import Database
from colshield.sources.ledger import Ledger
from colshield.sources.warehouse import Warehouse

log = logging.getLogger("colshield")

_KEYED_CIPHERS = {"aes-gcm": AesGcm, "aes-ecb": AesEcb}


class UsageError(Exception):
    """The command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. The exit code is 0 on success, 1 on failure and 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        args.handle(spark or build_session(args.master), args)
    except UsageError as error:
        parser.error(str(error))
    except MigrationError as error:
        log.error("%s: %s", error.code, error, exc_info=args.traceback)
        return 1
    return 0


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.rerun and (args.dry_run or not args.table):
        raise UsageError("--rerun needs --table, and cannot be a --dry-run")
    if (args.live or args.atomic) and not args.database:
        raise UsageError("--live and --atomic need --database")
    if args.ranges and (args.rerun or args.dry_run):
        raise UsageError("--ranges cannot be a --rerun or a --dry-run")
    _validate_range_args(args)
    warehouse = Warehouse(spark, args.data, args.work)
    cipher = _build_cipher(args)
    is_protected = (
        (lambda cell: looks_protected(cell) | cipher.protects(cell))
        if args.trust_shape
        else None
    )
    config = ProtectionConfig(
        cipher, is_protected, args.backup, args.verify, _build_key_guard(args)
    )
    if args.database:
        stop_rule = StopRule(args.tolerate, args.most_passes)
        backend = DatabaseBackend(
            _build_database(spark, args), config, args.live, stop_rule, args.atomic
        )
    else:
        backend = FileBackend(
            warehouse, config, args.schema, args.check_keys, args.bytes_per_part
        )

    if args.dry_run:
        report = preview_migration(backend, args.table)
    elif args.ranges:
        ranges_df = _ranges(spark, args.ranges)
        condition = F.expr(args.where or "true")
        report = run_key_ranges(
            backend,
            Ledger(warehouse),
            *args.table,
            ranges_df,
            condition,
            dict(args.parameter),
        )
    else:
        run_fn = rerun_tables if args.rerun else run_migration
        report = run_fn(
            backend,
            Ledger(warehouse),
            parameters=dict(args.parameter),
            tables=args.table,
        )
    _finalize_report(spark, report, "cells_encrypted")


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    _validate_range_args(args)
    ciphers = [_build_cipher(args)] if args.cipher else []
    if args.cipher in _KEYED_CIPHERS:
        ciphers += map(_KEYED_CIPHERS[args.cipher], _read_previous_keys(args))
    if not ciphers and not args.from_backups:
        raise UsageError("a rollback needs --cipher, --from-backups or both")
    warehouse = Warehouse(spark, args.data, args.work)
    undo = Undo(ciphers, args.from_backups, args.again)
    if args.database:
        report = roll_back_database(
            _build_database(spark, args),
            Ledger(warehouse),
            undo,
            args.table,
            dict(args.parameter),
        )
    elif args.ranges:
        filters = _ranges(spark, args.ranges), F.expr(args.where or "true")
        report = roll_back_key_ranges(
            warehouse, undo, *args.table, *filters, dict(args.parameter), args.schema
        )
    else:
        report = roll_back_files(warehouse, undo, args.table, dict(args.parameter))
    _finalize_report(spark, report, "cells_undone")


def _run_rotate(spark: SparkSession, args: argparse.Namespace) -> None:
    _validate_range_args(args)
    keys = [_key(args, "key"), *_read_previous_keys(args)]
    if not 1 < len(set(keys)) == len(keys):
        raise UsageError(
            "a rotation needs an --earlier-key-file, and all keys must differ"
        )
    warehouse = Warehouse(spark, args.data, args.work)
    parameters = dict(args.parameter)
    ranges_df = _ranges(spark, args.ranges) if args.ranges else None
    report = rotate_files(
        warehouse,
        Keyring(keys),
        args.table,
        ranges_df,
        parameters,
        args.schema,
        args.verify,
    )
    _finalize_report(spark, report, "cells_rotated")


def _run_repartition(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.data, args.work)
    lay_out(
        warehouse.table(args.table),
        get_stored_primary_key(warehouse, args.table, args.schema),
        args.parts,
    )


def _finalize_report(spark: SparkSession, report: RunReport, count_column: str) -> None:
    report.to_frame(spark, count_column).show(len(report.steps), truncate=False)
    report.raise_for_failure()


def _set_status(spark: SparkSession, args: argparse.Namespace) -> None:
    command = SetStatus(args.status, args.table, args.only_if)
    if args.database:
        matched_count = update_status(_build_database(spark, args), command)
    else:
        (matched_count,) = save_statuses(
            Warehouse(spark, args.data, args.work), [command]
        ).counts.values()
    print(f"{matched_count} control rows hit")


def _list_superseded_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Warehouse(spark, args.data, args.work).table(args.table)
    for snapshot in args.release:
        table.release(snapshot)
    if retained_snapshots := table.snapshots():
        log.warning(
            "these versions are kept as snapshots and may hold plain values too: %s",
            retained_snapshots,
        )
    for path in table.superseded():
        print(path)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.name]
    supported_options = {
        name
        for name, p in inspect.signature(job).parameters.items()
        if p.kind is p.KEYWORD_ONLY
    }
    options: dict[str, Any] = {name: _parse_value(value) for name, value in args.option}
    if unknown_options := sorted(options.keys() - supported_options):
        raise UsageError(f"{args.name} has no option {', '.join(unknown_options)}")
    for name in supported_options & {"key", "new_key"}:
        options[name] = _key(args, name)
    if "keys" in supported_options:
        options["keys"] = [
            _key(args, "key"),
            *([_key(args, "new_key")] if args.new_key_file else []),
        ]
    if "cipher" in supported_options:
        options["cipher"] = _build_cipher(args)
    elif args.cipher:
        raise UsageError(f"{args.name} takes no --cipher")

    result_df = job(spark, args.data, args.work, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(
        spark, **{"schema": args.schema, **json.loads(args.database.read_text())}
    )


def _build_cipher(args: argparse.Namespace) -> Cipher:
    if args.cipher == "marker":
        return MarkerCipher()
    if args.cipher in _KEYED_CIPHERS:
        return _KEYED_CIPHERS[args.cipher](_key(args, "key"))
    if ":" not in (args.cipher or ""):
        raise UsageError(
            "--cipher must be aes-gcm, aes-ecb, marker, or a plug-in given as module:factory"
        )
    settings = (
        json.loads(args.plugin_settings.read_text()) if args.plugin_settings else {}
    )
    is_ciphertext = (
        (lambda cell: cell.rlike(args.plugin_pattern))
        if args.plugin_pattern
        else looks_protected
    )
    return PluginCipher(pkgutil.resolve_name(args.cipher), settings, is_ciphertext)


def _build_key_guard(args: argparse.Namespace) -> KeyGuard | None:
    if args.any_key or args.cipher not in _KEYED_CIPHERS:
        return None
    if not 0 <= args.tolerate_unopened <= 1:
        raise UsageError("--tolerate-unopened is a share between 0 and 1")
    return KeyGuard(
        aes_ciphers([_key(args, "key"), *_read_previous_keys(args)]),
        args.tolerate_unopened,
    )


def _validate_range_args(args: argparse.Namespace) -> None:
    if args.ranges and (args.database or len(args.table or []) != 1):
        raise UsageError("--ranges needs --data and one --table")
    if args.where and not args.ranges:
        raise UsageError("--where needs --ranges")


def _ranges(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def _read_previous_keys(args: argparse.Namespace) -> list[bytes]:
    return [_read_key(path) for path in args.earlier_key_file]


def _key(args: argparse.Namespace, name: str) -> bytes:
    path = getattr(args, f"{name}_file")
    if path is None:
        raise UsageError(f"--{name.replace('_', '-')}-file is needed")
    return _read_key(path)


def _read_key(path: Path) -> bytes:
    key = path.read_bytes()
    if len(key) not in KEY_SIZES:
        raise UsageError(
            f"{path} must hold exactly 16, 24 or 32 bytes, without a line break"
        )
    return key


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_value(value: str) -> Any:
    """Parse the value as JSON (e.g. a number or list), falling back to the raw string."""
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="colshield", description="Encrypt the sensitive columns of large tables."
    )
    parser.add_argument(
        "--master", help="the Spark master, when not started by spark-submit"
    )
    parser.add_argument(
        "--traceback",
        action="store_true",
        help="show the cause of a failure, which may quote cells",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    backend_parser = argparse.ArgumentParser(add_help=False)
    source_group = backend_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="the folder of the input tables")
    source_group.add_argument(
        "--database",
        type=Path,
        help='a JSON file with the JDBC "url" and connection "properties"',
    )
    backend_parser.add_argument(
        "--work", required=True, help="the folder for table versions and the ledger"
    )
    backend_parser.add_argument("--schema", default=DEFAULT_SCHEMA)

    cipher_parser = argparse.ArgumentParser(add_help=False)
    cipher_parser.add_argument(
        "--cipher",
        help="aes-gcm, aes-ecb, marker, or a plug-in given as module:factory",
    )
    cipher_parser.add_argument(
        "--key-file", type=Path, help="a file of exactly 16, 24 or 32 bytes"
    )
    cipher_parser.add_argument(
        "--plugin-settings",
        type=Path,
        help="a JSON file with the arguments of the plug-in's factory",
    )
    cipher_parser.add_argument(
        "--plugin-pattern",
        help="a regular expression that recognises the plug-in's ciphertext",
    )
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    launch_parser = argparse.ArgumentParser(add_help=False)
    launch_parser.add_argument(
        "--parameter", help="a launch parameter for the ledger", **assignment_kwargs
    )
    launch_parser.add_argument(
        "--earlier-key-file",
        type=Path,
        action="append",
        default=[],
        help="a further key of the table",
    )
    launch_parser.add_argument(
        "--ranges",
        help="only these keys: a Parquet or .csv table of first_<key> and last_<key>",
    )

    run_parser = argparse.ArgumentParser(
        add_help=False, parents=[backend_parser, cipher_parser, launch_parser]
    )
    run_parser.add_argument(
        "--where", help="within --ranges, only the rows that meet this SQL condition"
    )

    migrate = subparsers.add_parser(
        "migrate", parents=[run_parser], help="migrate every active table"
    )
    migrate.add_argument(
        "--table", action="append", help="only this table; may be repeated"
    )
    migrate.add_argument(
        "--rerun",
        action="store_true",
        help="first reactivate the tables if they are complete",
    )
    migrate.add_argument(
        "--dry-run", action="store_true", help="only count what would be encrypted"
    )
    migrate.add_argument(
        "--trust-shape",
        action="store_true",
        help="also skip cells that merely look encrypted",
    )
    migrate.add_argument(
        "--tolerate-unopened",
        type=float,
        default=0,
        help="a column's share that no key need open",
    )
    migrate.add_argument(
        "--any-key",
        action="store_true",
        help="skip the guard, and encrypt foreign ciphertext again",
    )
    migrate.add_argument(
        "--bytes-per-part",
        type=int,
        help="write files in parts that a restart need not repeat",
    )
    migrate.add_argument(
        "--backup", action="store_true", help="keep each original in a backup column"
    )
    migrate.add_argument(
        "--verify",
        action="store_true",
        help="prove that the ciphertext decrypts before it counts",
    )
    migrate.add_argument(
        "--check-keys",
        action="store_true",
        help="prove that the keys of files are unique",
    )
    commit_group = migrate.add_mutually_exclusive_group()
    commit_group.add_argument(
        "--live",
        action="store_true",
        help="commit in small ranges while applications write",
    )
    commit_group.add_argument(
        "--atomic",
        action="store_true",
        help="commit each database table as one transaction",
    )
    migrate.add_argument(
        "--most-passes",
        type=int,
        default=StopRule.most_passes,
        help="when to give a live table up",
    )
    migrate.add_argument(
        "--tolerate",
        type=int,
        default=0,
        help="plain cells that a live table's last scan may find",
    )
    migrate.set_defaults(handle=_run_migrate)

    rollback = subparsers.add_parser(
        "rollback",
        parents=[run_parser],
        help="undo the migration of tables and reactivate them",
    )
    rollback.add_argument(
        "--table",
        action="append",
        required=True,
        help="a table to roll back; may be repeated",
    )
    rollback.add_argument(
        "--from-backups",
        action="store_true",
        help="prefer the backup columns to decrypting",
    )
    rollback.add_argument(
        "--again",
        action="store_true",
        help="take a further layer off what was rolled back before",
    )
    rollback.set_defaults(handle=_run_rollback)

    rotate = subparsers.add_parser(
        "rotate",
        parents=[launch_parser],
        help="move the ciphertext of stored tables to a new key",
    )
    rotate.add_argument("--data", required=True, help="the folder of the input tables")
    rotate.add_argument(
        "--work", required=True, help="the folder for table versions and the ledger"
    )
    rotate.add_argument("--schema", default=DEFAULT_SCHEMA)
    rotate.add_argument(
        "--key-file",
        type=Path,
        help="the new key, a file of exactly 16, 24 or 32 bytes",
    )
    rotate.add_argument(
        "--table", action="append", help="only this table; may be repeated"
    )
    rotate.add_argument(
        "--verify",
        action="store_true",
        help="prove that no content has changed before it counts",
    )
    rotate.set_defaults(handle=_run_rotate, database=None, where=None)

    layout = subparsers.add_parser(
        "lay-out", help="store a table in key order, so that --ranges touches few files"
    )
    layout.add_argument("table")
    layout.add_argument(
        "--parts",
        type=int,
        required=True,
        help="the number of parts; about one for each gigabyte",
    )
    layout.add_argument("--data")
    layout.add_argument("--work", required=True)
    layout.add_argument("--schema", default=DEFAULT_SCHEMA)
    layout.set_defaults(handle=_run_repartition)

    statuses = (ACTIVE, INACTIVE, COMPLETE)
    status = subparsers.add_parser(
        "set-status", parents=[backend_parser], help="change the status of control rows"
    )
    status.add_argument("status", choices=statuses)
    scope_group = status.add_mutually_exclusive_group(required=True)
    scope_group.add_argument("--table")
    scope_group.add_argument("--all", action="store_true")
    status.add_argument(
        "--only-if", choices=statuses, help="only the rows that have this status now"
    )
    status.set_defaults(handle=_set_status)

    superseded = subparsers.add_parser(
        "superseded", help="list a table's old versions, which may hold plain values"
    )
    superseded.add_argument("table")
    superseded.add_argument("--data")
    superseded.add_argument("--work", required=True)
    superseded.add_argument(
        "--release",
        type=int,
        action="append",
        default=[],
        help="first give up this snapshot",
    )
    superseded.set_defaults(handle=_list_superseded_paths)

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    job = subparsers.add_parser(
        "job", parents=[cipher_parser], help="run a ready-made job"
    )
    job.add_argument("name", choices=sorted(all_jobs()), metavar="NAME")
    job.add_argument("--data", required=True, help="the folder of the input tables")
    job.add_argument(
        "--work", help="the folder for what the job stores; by default a fresh one"
    )
    job.add_argument(
        "--new-key-file", type=Path, help="the key to rotate to, or a second key to try"
    )
    job.add_argument(
        "--option", help="a keyword argument of the job", **assignment_kwargs
    )
    job.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    job.add_argument("--show", type=int, default=20, help="the number of rows to show")
    job.set_defaults(handle=_run_job)
    return parser
