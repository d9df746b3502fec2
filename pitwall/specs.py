"""Declarative table specs for the motor-racing source datasets.

A spec says how a raw dataset is stored (CSV with or without a header, JSON
Lines or multi-line JSON) and lists its fields in order: the source field
name, the column name it is renamed to, and the spec type.  Ingest turns a
spec into a read schema, reader options and one typed, renamed projection,
so adding a dataset means adding a spec, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    """One declared field: source name, output column, spec type.

    ``alternates`` lists other source keys that may carry the same value in
    JSON files; the declared ``source`` wins where it is present.
    """

    source: str
    column: str
    type: str
    alternates: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """How one raw dataset is stored and which typed columns it yields."""

    name: str
    file_type: str  # "csv" or "json"
    fields: tuple[Field, ...]
    header: bool = False  # csv only: first line of each file is a header
    multiline: bool = False  # json only: each file is one JSON document
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.file_type not in ("csv", "json"):
            raise ValueError(f"spec {self.name!r}: unknown file type {self.file_type!r}")

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


def _fields(*rows) -> tuple[Field, ...]:
    return tuple(Field(*r) for r in rows)


# The eight source datasets: (source field, column, spec type), in file order.
# Coordinates keep the spellings latitud/longitud/altitud; the results spec
# names the fastest-lap key "fastesLap", and sources spell it "fastestLap".
CIRCUITS = TableSpec(
    "circuits", "csv", header=True, options={"multiLine": "true"}, fields=_fields(
        ("circuitId", "circuit_id", "int"),
        ("circuitRef", "circuit_ref", "varchar"),
        ("name", "circuit_name", "varchar"),
        ("location", "location", "varchar"),
        ("country", "country", "varchar"),
        ("lat", "latitud", "float"),
        ("lng", "longitud", "float"),
        ("alt", "altitud", "int"),
        ("url", "url", "varchar"),
    ))

RACES = TableSpec(
    "races", "csv", header=True, options={"multiLine": "true"}, fields=_fields(
        ("raceId", "race_id", "int"),
        ("year", "year", "int"),
        ("round", "round", "int"),
        ("circuitId", "circuit_id", "int"),
        ("name", "race_name", "varchar"),
        ("date", "race_date", "date"),
        ("time", "race_time", "time"),
        ("url", "url", "varchar"),
    ))

CONSTRUCTORS = TableSpec(
    "constructors", "json", fields=_fields(
        ("constructorId", "constructor_id", "int"),
        ("constructorRef", "constructor_ref", "varchar"),
        ("name", "name", "varchar"),
        ("nationality", "nationality", "varchar"),
        ("url", "url", "varchar"),
    ))

DRIVERS = TableSpec(
    "drivers", "json", fields=_fields(
        ("driverId", "driver_id", "int"),
        ("driverRef", "driver_ref", "varchar"),
        ("number", "number", "int"),
        ("code", "code", "varchar"),
        ("forename", "forename", "varchar"),
        ("surname", "surname", "varchar"),
        ("dob", "driver_birthdate", "date"),
        ("nationality", "nationality", "varchar"),
        ("url", "url", "varchar"),
    ))

RESULTS = TableSpec(
    "results", "json", fields=(
        *_fields(
            ("resultId", "result_id", "int"),
            ("raceId", "race_id", "int"),
            ("driverId", "driver_id", "int"),
            ("constructorId", "constructor_id", "int"),
            ("number", "number", "int"),
            ("grid", "grid", "int"),
            ("position", "position", "int"),
            ("positionText", "position_text", "varchar"),
            ("positionOrder", "position_order", "int"),
            ("points", "points", "float"),
            ("laps", "laps", "int"),
            ("time", "time", "varchar"),
            ("milliseconds", "milliseconds", "int"),
        ),
        Field("fastesLap", "fastest_lap", "int", alternates=("fastestLap",)),
        *_fields(
            ("rank", "rank", "int"),
            ("fastestLapTime", "fastest_lap_time", "varchar"),
            ("fastestLapSpeed", "fastest_lap_speed", "varchar"),
            ("statusId", "status_id", "int"),
        ),
    ))

PIT_STOPS = TableSpec(
    "pit_stops", "json", multiline=True, fields=_fields(
        ("raceId", "race_id", "int"),
        ("driverId", "driver_id", "int"),
        ("stop", "stop", "int"),
        ("lap", "lap", "int"),
        ("time", "time", "time"),
        ("duration", "duration", "varchar"),
        ("milliseconds", "milliseconds", "int"),
    ))

LAP_TIMES = TableSpec(
    "lap_times", "csv", header=False, fields=_fields(
        ("raceId", "race_id", "int"),
        ("driverId", "driver_id", "int"),
        ("lap", "lap", "int"),
        ("position", "position", "int"),
        ("time", "time", "varchar"),
        ("milliseconds", "milliseconds", "int"),
    ))

QUALIFYING = TableSpec(
    "qualifying", "json", multiline=True, fields=_fields(
        ("qualifyId", "qualify_id", "int"),
        ("raceId", "race_id", "int"),
        ("driverId", "driver_id", "int"),
        ("constructorId", "constructor_id", "int"),
        ("number", "number", "int"),
        ("position", "position", "int"),
        ("q1", "q1_lap_time", "varchar"),
        ("q2", "q2_lap_time", "varchar"),
        ("q3", "q3_lap_time", "varchar"),
    ))

RACING_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}


class UnknownDatasetError(KeyError):
    """Raised when a raw dataset has no spec."""

    def __str__(self):
        return f"no table spec for dataset {self.args[0]!r}"


def spec_for(dataset: str, specs: dict[str, TableSpec] | None = None) -> TableSpec:
    """Return the spec registered under ``dataset`` or raise UnknownDatasetError."""
    specs = RACING_SPECS if specs is None else specs
    try:
        return specs[dataset]
    except KeyError:
        raise UnknownDatasetError(dataset) from None
