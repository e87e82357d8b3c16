"""Shared CLI option definitions. Each option has the same meaning in every command."""

from datetime import date, datetime

from hourlake.models.outcomes import OUTCOMES
from hourlake.operators.hours import Hour, HourRange
from hourlake.queries import get_all_queries


def _path(help_text: str) -> dict:
    return {"metavar": "PATH", "help": help_text}


def _number_option(help_text: str, value_type: type = int) -> dict:
    return {
        "type": value_type,
        "metavar": "N",
        "help": f"{help_text} (default: %(default)s)",
    }


def _range_option(help_text: str) -> dict:
    example = "such as 2024-04-08T20..2024-04-08T23; either end may be left out"
    return {
        "type": HourRange.parse,
        "metavar": "FIRST..LAST",
        "help": f"{help_text}, {example}",
    }


OPTIONS = {
    "raw": _path("the raw log: Parquet, or table:NAME for a table in Spark's catalog"),
    "arrivals": _path("the folder in which the raw log's Parquet files arrive"),
    "loads": _path("job-log rows, one per load"),
    "changes": _path("the feed of versioned job-log rows"),
    "staged": _path("staged rows: a stage, a debug copy or a session sample"),
    "data": _path("the folder of ad_log.parquet, job_log.parquet and the other tables"),
    "job_log": _path("the stored job log"),
    "stage": _path("the stage"),
    "lake": _path("the lake"),
    "lake_table": {
        "metavar": "NAME",
        "help": "keep the lake readable as this SQL table",
    },
    "users": _path("a table with the column userid"),
    "fields": {
        "nargs": "+",
        "metavar": "FIELD",
        "help": "what to erase (default: %(default)s)",
    },
    "debug_copy": _path("also save the exported hours of --debug-hours here, untyped"),
    "rejects": _path("keep the values that typing turns into null in this table"),
    "late": _path("the table for rows loaded after their hour closed"),
    "events": _path("the table of the latest version of each event"),
    "set_aside": _path("the table for rows that name no event"),
    "handled": _path("the record of the loads that were acted on"),
    "model": _path("the folder of the trained model"),
    "output": _path("where the result is written, as Parquet"),
    "hours": _range_option("the hours to work on"),
    "debug_hours": _range_option("the hours for --debug-copy"),
    "hour": {
        "type": Hour.parse,
        "help": "one hour, such as 2024-04-08T20 (default: all)",
    },
    "day": {"type": date.fromisoformat, "help": "a day, such as 2024-04-09"},
    "by_slot": {"action": "store_true", "help": "give a row for each ad slot and hour"},
    "loaded_since": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "skip earlier loads",
    },
    "now": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "a fixed time to use instead of the clock, in UTC unless it names a zone",
    },
    "run_id": {
        "metavar": "ID",
        "help": "an id that no earlier run had (default: a random one)",
    },
    "recover": {
        "nargs": "+",
        "metavar": "ID",
        "help": "first release what these runs still hold; they must have ended",
    },
    "recover_all": {
        "action": "store_true",
        "help": "the same for every run; none may be alive",
    },
    "promote": {
        "nargs": "+",
        "metavar": "KEY",
        "help": "targeting keys that get their own column",
    },
    "variant": {
        "choices": ["orig", "str"],
        "help": "parse the targeting map, or keep its text",
    },
    "min_rows": _number_option(
        "a load is exported only if it reports more rows than this"
    ),
    "batch_hours": _number_option("the most hours exported, and marked done, together"),
    "batch_rows": _number_option(
        "the most rows written together, unless one hour has more"
    ),
    "batch_by_date": {"action": "store_true", "help": "let no batch span two dates"},
    "connections": _number_option(
        "the queries sent to a warehouse table at the same time"
    ),
    "max_file_bytes": _number_option("the cap on the size of a file"),
    "grace_hours": _number_option("an hour closes this many hours after its end"),
    "fraction": _number_option("the share of sessions to keep", float),
    "seed": _number_option("another seed chooses other sessions"),
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '5 minutes' (default: end when the present files are done)",
    },
    "outcome": {"choices": list(OUTCOMES), "help": "what the model predicts"},
    "sql": {"metavar": "QUERY", "help": "the text of a SQL query"},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
}
