"""Import legacy audit JSON files, which were overwritten on each run, into a history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.ledger import parse_audit_files
from daybook.sources.append_log import AppendLog


def import_audit_files(files_df: DataFrame, path: str) -> AppendLog:
    """Append new audit records to the table at ``path`` and return that table.

    Records are keyed by ``(dt, job, written_at)``. Reimporting a file is a no-op unless a later
    run has overwritten it, in which case its new record is appended.
    """
    records_df = parse_audit_files(files_df)
    table = AppendLog(files_df.sparkSession, path, records_df.schema)
    # A struct key makes the join null-safe; written_at is null for unreadable files.
    join_key = F.struct("dt", "job", "written_at").alias("identity")
    existing_keys_df = table.read().select(join_key)
    table.append(
        records_df.select("*", join_key).join(existing_keys_df, "identity", "left_anti")
    )
    return table
