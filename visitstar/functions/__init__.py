"""Column expressions shared by the builders and queries."""

from .codes import (
    age_band,
    arrival_day,
    clean_port,
    clean_text,
    code_text,
    decade_age_band,
    region_to_state,
    season,
    whole_number,
)

__all__ = [
    "age_band",
    "arrival_day",
    "clean_port",
    "clean_text",
    "code_text",
    "decade_age_band",
    "region_to_state",
    "season",
    "whole_number",
]
