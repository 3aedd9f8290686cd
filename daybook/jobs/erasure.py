"""Erase user records from every storage layer.

Only files containing matching records are rewritten, each atomically and in place. No older copy
of a file remains, an interruption loses no other data, and a rerun completes the remaining work.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.jobs.audit import JobAudit, Records, RunContext
from daybook.operators.lookup import matching, anti_join_batch
from daybook.operators.mentions import find_elements_to_erase, remove_elements
from daybook.schemas import ERASE, SUCCESS
from daybook.sources.append_log import AppendLog
from daybook.sources.day_table import DayTable
from daybook.sources.files import HadoopFileSystem
from daybook.sources.json_folders import PartitionedJsonSource
from daybook.sources.scratch import set_aside
from daybook.sources.versioned_table import VersionedDayTable

type Layer = DayTable | VersionedDayTable | PartitionedJsonSource


def erase_from_layers(
    layers: Mapping[str, Layer], requests_df: DataFrame, ledger: AppendLog
) -> dict[str, Records]:
    """Erase the requested ``user_id`` values and return each layer's audit records for changed days.

    The records are logged to the ledger under the job ``erase:<layer>``, with counts but no user ids.
    """
    run, records_by_layer = RunContext(), {}
    for name, layer in layers.items():
        job = f"{ERASE}:{name}"
        with JobAudit(
            ledger, job, (), False, source=layer, targets=[layer], run=run
        ) as audit:
            for day, erased_count in sorted(
                erase_users(layer, requests_df, audit.open.update).items()
            ):
                audit.close(day, SUCCESS, changed_rows=erased_count)
        records_by_layer[name] = audit.records
    return records_by_layer


def erase_users(
    layer: Layer,
    users_df: DataFrame,
    before_erase: Callable[[Collection[date]], None] = lambda days: None,
) -> dict[date, int]:
    """Delete all records for the ``user_id`` values in ``users_df`` and return the count per day.

    ``before_erase`` is called with the affected days before any are modified. In a versioned
    table, records in superseded versions are also deleted and counted.
    """
    with (
        set_aside(users_df.select("user_id").distinct(), "users") as users_df,
        set_aside(find_user_records(layer, users_df), "erased") as matched_df,
    ):
        erased_counts = dict(matched_df.groupBy("dt").agg(F.sum("records")).collect())
        before_erase(erased_counts)
        if "line_text" in matched_df.columns:
            layer.edit(
                matched_df, lambda lines_df: remove_elements(lines_df, matched_df)
            )
        else:
            layer.edit(
                matched_df,
                lambda df: anti_join_batch(df, users_df, ["user_id"], users_df.count()),
            )
    return erased_counts


def find_user_records(layer: Layer, users_df: DataFrame) -> DataFrame:
    """Locate the given users' records in a layer by ``dt`` and ``file``, with a ``records`` count.

    In unparsed lines, a record also matches if its id is human-readable but ingest cannot parse
    it; see :mod:`daybook.operators.mentions`.
    """
    df = layer.read_with_file()
    if "line_text" in df.columns:
        return find_elements_to_erase(df, users_df, users_df.count())
    matched_df = matching(df, users_df, ["user_id"], users_df.count())
    return matched_df.groupBy("dt", "file").agg(F.count("*").alias("records"))


def find_orphaned_folders(layer: Layer) -> list[str]:
    """List staging folders left by interrupted jobs. No job reads them, but they may hold records."""
    patterns = (
        "{_temporary/*,version=*/_temporary,.spark-staging-*,_rewrites/*,_edits/*}"
    )
    return HadoopFileSystem(layer.spark, layer.path).matching(layer.path, patterns)
