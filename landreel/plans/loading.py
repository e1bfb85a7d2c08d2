"""Jobs that load raw text into typed tables and quarantine lines that fail to parse.

Each takes rows of ``line_no``, ``file_name`` and ``line`` (see ``sources.lines.read_lines``) and an
output folder. The jobs are idempotent: a rerun overwrites the outputs.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landreel.runtime import observed, run_concurrently
from landreel.sources.observations import (
    STATUS_HEADER,
    OBSERVATION_FIELDS,
    Fields,
    header_differences,
    parse_observation_files,
)
from landreel.sources.ratings import parse_rating_lines
from landreel.sources.titles import get_latest_titles, parse_title_lines
from landreel.sources.vectors import (
    IGNORABLE_STATUSES,
    parse_vector_lines,
    infer_vector_width,
    with_sparse_vectors,
)
from landreel.storage.table import save_table

log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised in strict mode instead of quarantining malformed input."""


@dataclass(frozen=True)
class LoadResult:
    """The tables written by a load job, and the number of quarantined rows."""

    table: DataFrame
    quarantine: DataFrame
    n_quarantined: int


def quarantine_rows(
    rejected: DataFrame, path: str, strict: bool = False
) -> tuple[DataFrame, int]:
    """Write the rejected rows and return them with their count. In strict mode, raise if there are any."""
    if strict and (first_rejected := rejected.first()):
        raise MalformedInputError(f"Malformed input: {first_rejected.asDict()}")
    rejected, observation = observed(rejected, count=F.count("*"))
    saved = save_table(rejected, path)
    count = observation.get["count"]
    log.info("Set aside %d rows in %s", count, path)
    return saved, count


def _write_load_result(
    valid: DataFrame, rejected: DataFrame, output: str, table_name: str, strict: bool
) -> LoadResult:
    if strict:
        quarantine = quarantine_rows(rejected, f"{output}/quarantine", strict)
        return LoadResult(save_table(valid, f"{output}/{table_name}"), *quarantine)
    saved, quarantine = run_concurrently(
        valid.sparkSession,
        lambda: save_table(valid, f"{output}/{table_name}"),
        lambda: quarantine_rows(rejected, f"{output}/quarantine"),
    )
    return LoadResult(saved, *quarantine)


def load_ratings(lines: DataFrame, output: str, strict: bool = False) -> LoadResult:
    """Write the valid rating lines to ``ratings`` and all others to ``quarantine``."""
    parsed = parse_rating_lines(lines)
    return _write_load_result(parsed.sound, parsed.unsound, output, "ratings", strict)


def load_titles(lines: DataFrame, output: str, strict: bool = False) -> LoadResult:
    """Write each movie's latest title to ``titles`` and the invalid lines to ``quarantine``."""
    parsed = parse_title_lines(lines)
    return _write_load_result(
        get_latest_titles(parsed.sound), parsed.unsound, output, "titles", strict
    )


@dataclass(frozen=True)
class ObservationLoadResult(LoadResult):
    """A load result that also holds the header lines and their differences from the declared schema."""

    headers: DataFrame
    header_differences: DataFrame


def load_observations(
    lines: DataFrame,
    output: str,
    fields: Fields = OBSERVATION_FIELDS,
    strict: bool = False,
) -> ObservationLoadResult:
    """Write ``observations``, ``quarantine``, ``headers`` and ``header_differences``."""
    parsed = parse_observation_files(lines, fields)
    result, headers, differences = run_concurrently(
        lines.sparkSession,
        lambda: _write_load_result(
            parsed.sound, parsed.rejected(STATUS_HEADER), output, "observations", strict
        ),
        lambda: save_table(
            parsed.unsound.filter(col("status") == STATUS_HEADER), f"{output}/headers"
        ),
        lambda: check_headers(lines, output, fields),
    )
    return ObservationLoadResult(
        result.table, result.quarantine, result.n_quarantined, headers, differences
    )


def check_headers(lines: DataFrame, output: str, fields: Fields) -> DataFrame:
    """Write the ``header_differences`` between the files and the declared fields, and warn of any."""
    differences, count = quarantine_rows(
        header_differences(lines, fields), f"{output}/header_differences"
    )
    if count:
        log.warning("%d header fields differ from the schema; see %s", count, output)
    return differences


def load_vectors(lines: DataFrame, output: str, strict: bool = False) -> LoadResult:
    """Write a ``label`` and sparse ``features`` per valid line to ``vectors``, ready for MLlib."""
    parsed = parse_vector_lines(lines)
    vectors = with_sparse_vectors(parsed.sound, infer_vector_width(parsed.sound))
    return _write_load_result(
        vectors, parsed.rejected(*IGNORABLE_STATUSES), output, "vectors", strict
    )
