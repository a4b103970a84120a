"""Calendar parts of a sale time and parsing of collection times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names by Spark's dayofweek number, 1 = Sunday to 7 = Saturday.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

COLLECTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def weekday_number(ts: Column) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(ts)


def weekday_name(number: Column) -> Column:
    """Portuguese weekday name for 1-7; NULL otherwise."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(number.between(1, 7), F.element_at(names, number))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Day, hour and weekday columns of a wall-clock timestamp."""
    number = weekday_number(ts)
    return {
        "data": F.to_date(ts),
        "hora": F.hour(ts),
        "dia_semana_num": number,
        "dia_semana": weekday_name(number),
    }


def parse_timestamp(text: Column, fmt: str = COLLECTION_TIME_FORMAT) -> Column:
    """Parse wall-clock text; text that does not parse fails the job.

    NULL text stays NULL. The explicit check makes a malformed value raise
    even when ANSI mode is off.
    """
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    strict = F.to_timestamp_ntz(text, F.lit(fmt))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable collection time: "), text)),
    ).otherwise(strict)
