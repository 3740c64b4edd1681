"""Test each rule's preview against a pure-Python reference on all edge-case values."""

import re
import unicodedata
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from docketry.plans import previews
from tests.support import collect_rows


def strip_accents(text):
    return "".join(
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)
    )


def collapse_whitespace(text):
    return re.sub("[ \t\n\f\r]+", " ", text)


def judge_code(text):
    is_integer = re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
    return int(text) if is_integer and abs(int(text)) < 2**31 else None


def millis(text):
    match = re.search("-?[0-9]+", text)
    return int(match[0]) if match and abs(int(match[0])) < 2**63 else None


def day(text, utc_offset_hours):
    if 0 < (millis(text) or 0) < 253402300800000:
        return (
            datetime(1970, 1, 1)
            + timedelta(hours=utc_offset_hours, milliseconds=millis(text))
        ).date()
    return None


REFERENCE_RULES = {
    previews.trimmed_classes: lambda text: [text.strip(" \xa0 ")],
    previews.squeezed_bodies: lambda text: [collapse_whitespace(text)],
    previews.unaccented_bodies: lambda text: [strip_accents(text)],
    previews.recased_classes: lambda text: [text.upper(), text.lower()],
    previews.nullable_classes: lambda text: [
        strip_accents(collapse_whitespace(text.strip(" \xa0 "))).upper() or None
    ],
    previews.parsed_judge_codes: lambda text: [judge_code(text)],
    previews.extracted_times: lambda text: [millis(text)],
    previews.sortable_times: lambda text: [millis(text) or 0],
    previews.court_dates: lambda text: [millis(text), day(text, -3)],
    previews.utc_dates: lambda text: [millis(text), day(text, 0)],
    previews.month_labels: lambda dt: [f"{dt:%Y-%m}"],
    previews.printed_load_times: lambda dt: [
        f"{dt:%d/%m/%Y}",
        f"{dt:%d/%m/%Y %T}",
        f"{dt:%FT%T}+00:00",
    ],
    previews.name_styles: lambda name: [
        "CAMARA DE DIREITO" in name,
        name.endswith("CAMARA CIVEL"),
    ],
}


@pytest.mark.parametrize("preview", REFERENCE_RULES)
def test_preview_matches_python_reference(spark, odd_dir, preview):
    rows = collect_rows(preview(spark, odd_dir))
    assert (
        sum(row[1] for row in rows)
        == pq.read_table(f"{odd_dir}/raw_decisions.parquet").num_rows
    )
    for value, _, *results in rows:
        assert (
            not any(results)
            if value is None
            else results == REFERENCE_RULES[preview](value)
        )


def test_keyword_areas_ignore_crosswalk(spark, odd_dir):
    areas = {
        name: area
        for name, _, area in collect_rows(previews.keyword_areas(spark, odd_dir))
    }
    expected = {
        "4ª CAMARA CIVEL": "OUTROS",
        "1ª CAMARA CRIMINAL": "CRIMINAL",
        "SECAO DE DIREITO PUBLICO": "PUBLICO",
        "2ª CAMARA DE DIREITO PRIVADO": "PRIVADO",
        None: "OUTROS",
    }
    assert expected.items() <= areas.items()
