"""Column expressions: parsing of dirty archive text and of live JSON messages."""

from contrail.functions.parsing import (
    canonical_code,
    decode_payload,
    epoch_micros,
    folder_year,
    is_csv_input,
    parse_flight_date,
    parse_iso_date,
    parse_measure,
    parse_payload,
    payload_fields,
    present,
    utc_day,
)

__all__ = [
    "canonical_code",
    "decode_payload",
    "epoch_micros",
    "folder_year",
    "is_csv_input",
    "parse_flight_date",
    "parse_iso_date",
    "parse_measure",
    "parse_payload",
    "payload_fields",
    "present",
    "utc_day",
]
