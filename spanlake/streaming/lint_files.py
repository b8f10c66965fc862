"""Lint source files as they land.

Each arriving file is masked and tested on arrival (the tests need only its
own text); the small flag row then meets its project's manifest in a
stream-stream join on the project root, so a manifest that lands after its
files still completes them.  Paths that arrive twice are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spanlake.plans import corpus


def lint_stream(files: DataFrame) -> DataFrame:
    """Lint rows for audited files of a streaming (path, content) source."""
    once = files.dropDuplicates(["path"])
    return corpus.with_manifest_flag(corpus.file_flags(once), corpus.manifests(once)).select(
        "file_path", "object_type", "meets_syntax", "in_manifest", "contains_select_star", "contains_ambiguous_insert")
