"""CLI output helpers for single-line JSON summaries and tabular results."""

import csv
import json
import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame

from hourlake.operators.hours import Hour


def print_report(report: object) -> None:
    """Print a report as JSON. Attributes must be strings, hour collections or hour-keyed maps."""

    def serialize(
        value: str | Mapping[Hour, object] | set[Hour] | list[Hour],
    ) -> object:
        if isinstance(value, Mapping):
            return {str(hour): value[hour] for hour in sorted(value)}
        return value if isinstance(value, str) else sorted(map(str, value))

    print(json.dumps({name: serialize(value) for name, value in vars(report).items()}))


def write_or_print(df: DataFrame, output: str | None) -> None:
    """Write all rows as Parquet to the new directory ``output``, or print TSV if it is None."""
    if output is not None:
        df.write.parquet(output)
        return
    writer = csv.writer(sys.stdout, dialect="excel-tab", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
