"""Compaction of the small files written by streaming micro-batches."""

import math
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from clickmart.operators.joins import lookup
from clickmart.sources.folders import AppendTable, Folder

TARGET_FILE_BYTES = 256 * 2**20


def compact(table: AppendTable, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files up to about ``file_bytes`` each. Rows are unchanged.

    Files averaging at least a quarter of that size are skipped, so cost scales with newly appended
    data rather than table size. Compaction shrinks the data, so it may take several passes.
    """
    while plan := _plan_compaction(table.folders(), file_bytes):
        file_counts = [_files_needed(folders, file_bytes) for folders in plan.values()]
        *offsets, total_files = accumulate(file_counts, initial=0)
        layout = {
            "part": pa.array(list(plan), pa.int64()),
            "files": file_counts,
            "first_file": offsets,
        }
        layout = table.spark.createDataFrame(pa.table(layout))
        source_folders = [folder for folders in plan.values() for folder in folders]
        # Salt by source file and row index so that even identical rows are evenly distributed.
        salt = F.hash("_metadata.file_path", "_metadata.row_index").alias("lot")
        df = lookup(
            table.read_folders(source_folders).select("*", table.part, salt),
            layout,
            ["part"],
        )
        file_id = expr("int(first_file + pmod(lot, files))")
        table.replace(source_folders, df.repartitionById(total_files, file_id))


def _plan_compaction(
    folders: list[Folder], file_bytes: int
) -> dict[int | None, list[Folder]]:
    """Group small-file folders by partition, where compaction would reduce the file count."""
    candidates = defaultdict(list)
    for folder in folders:
        if folder.total_bytes < folder.files * file_bytes / 4:
            candidates[folder.part].append(folder)
    return {
        partition: group
        for partition, group in candidates.items()
        if _files_needed(group, file_bytes) < sum(folder.files for folder in group)
    }


def _files_needed(folders: list[Folder], file_bytes: int) -> int:
    return math.ceil(sum(folder.total_bytes for folder in folders) / file_bytes)
