"""Edge-case tests for column expressions. The malformed documents are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.builders import day, records, make_df_from_tuples
from tremorline.functions import dates, documents, geo, grades, numbers, text


@pytest.fixture
def check(spark):
    """Assert that a function maps each input to its expected output."""

    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = make_df_from_tuples(
            spark, f"given {input_type}", [(value,) for value in cases]
        )
        actual = records(input_df.withColumn("result", column_fn(F.col("given"))))
        assert {row["given"]: row["result"] for row in actual} == cases

    return assert_outputs


@pytest.fixture(params=["UTC", "Pacific/Auckland"])
def any_time_zone(request, configure):
    configure({"spark.sql.session.timeZone": request.param})


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_clean_code_trims_unicode_whitespace(check):
    padded_cases = {
        "\t\xa0irn\N{IDEOGRAPHIC SPACE}\n": "IRN",
        " a b ": "A B",
        "a\x85": "A",
        "\N{EM SPACE}": "",
    }
    check(text.clean_code, padded_cases | {"é": "É", "": "", None: None})


def test_title_case_breaks_at_punctuation_but_not_at_apostrophes_or_digits(check):
    cases = {
        "UNITED-STATES OF O'BRIEN_X": "United-States Of O'brien_X",
        " 3RD\tARMY\xa0(ÉLITE) ": " 3rd\tArmy\xa0(Élite) ",
        "СОВЕТ/A=B": "Совет/A=b",
        "": "",
        None: None,
    }
    cases |= {
        f"a{delimiter}b": f"A{delimiter}B" for delimiter in text.WORD_DELIMITERS
    } | {" pORT  GUARD": " Port  Guard"}
    check(lambda _: expr(text.title_case_sql("given")), cases)


def test_list_entries(check):
    check(text.list_entries, {" tea,,rice ,tea, ": ["tea", "rice"], "": [], None: None})


def test_decimal_parsing(check):
    valid = {
        "5": 5.0,
        " -1.50\xa0": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2e+3": 1200.0,
        "1E-2": 0.01,
        "1e308": 1e308,
    }
    invalid = [
        ".",
        "",
        "n/a",
        "5d",
        "5f",
        "1,204.5",
        "NaN",
        "Infinity",
        "0x1p3",
        "1e999",
        "1 2",
        "٣",
        "1e",
        None,
    ]
    check(numbers.decimal_number, valid | dict.fromkeys(invalid))


def test_integer_parsing(check):
    check(
        numbers.whole_number,
        {"1751328000123": 1751328000123, "1e3": 1000, "1e30": None, "many": None},
    )


def test_relative_change_requires_positive_values(check):
    check(
        lambda previous: numbers.relative_change(lit(3.0), previous),
        {2.0: 0.5, 0.0: None, -1.0: None},
        "double",
    )


def test_date_parsing_is_strict(check):
    invalid = dict.fromkeys(
        [
            "2025-06-31",
            "2025-7-1",
            " 2025-07-01",
            "2025-07-01\n",
            "2025-07-01T00",
            "2025",
            "",
        ]
    )
    check(
        dates.iso_date,
        {"2024-02-29": date(2024, 2, 29), "20250701": None, "0000-01-01": None}
        | invalid,
    )
    check(
        dates.period_date,
        {"2025-07-01": day(), "20250701": day(), "2025-0701": None, "202507": None}
        | invalid,
    )


def test_dates_from_numbers(check):
    invalid = dict.fromkeys(
        [0, 20250631, 20251301, 202507, -20250701, 120250701, 2**62, None]
    )
    check(
        dates.date_from_number,
        {20250701: day(), 10000101: date(1000, 1, 1)} | invalid,
        "long",
    )


def test_utc_date(check, any_time_zone):
    cases = {utc(2025, 7, 1): day(), utc(2025, 7, 1, 23, 59, 59, 999_999): day()}
    check(
        dates.utc_date,
        cases | {utc(1969, 12, 31, 23, 59, 59, 500_000): date(1969, 12, 31)},
        "timestamp",
    )


def test_formats_epoch_millis_as_iso_timestamp(check, any_time_zone):
    cases = {
        1751328000000: "2025-07-01T00:00:00",
        1751328000120: "2025-07-01T00:00:00.120000",
        1759026600000: "2025-09-28T02:30:00",
        2**62: None,
    }
    check(
        lambda millis: dates.format_iso_timestamp(dates.from_epoch_millis(millis)),
        cases,
        "long",
    )


def test_timestamp_parsing_is_strict(check, any_time_zone):
    rss = "Thu, 01 May 2025 08:20:35 GMT"
    iso = "2025-05-01T08:20:35"
    invalid = dict.fromkeys(
        [
            rss.upper(),
            f" {rss}",
            rss.replace("01 May", "31 Jun"),
            f"{iso}Z",
            f"{iso} ",
            "soon",
        ]
    )
    check(dates.rss_time, {rss: utc(2025, 5, 1, 8, 20, 35), iso: None} | invalid)
    check(
        dates.iso_time,
        {
            iso: utc(2025, 5, 1, 8, 20, 35),
            f"{iso}.085": utc(2025, 5, 1, 8, 20, 35, 85_000),
        }
        | invalid,
    )


def test_date_range_rejects_end_before_start():
    assert dates.DateRange(day(), day(2)).days() == [day(), day(1), day(2)]
    with pytest.raises(ValueError, match="before it starts"):
        dates.DateRange(day(1), day())


@pytest.mark.parametrize(
    ("grade", "cases"),
    [
        (
            grades.severity_level,
            {
                -8: "EXTREME",
                -7.9: "HIGH",
                -5: "HIGH",
                -2: "MODERATE",
                -1.9: "LOW",
                None: "LOW",
            },
        ),
        (
            grades.precipitation_level,
            {
                0: "DRY",
                -1: "LIGHT",
                4.9: "LIGHT",
                5: "MODERATE",
                20: "HEAVY",
                None: "HEAVY",
            },
        ),
        (
            grades.wind_severity,
            {90.1: "EXTREME", 90: "HIGH", 60: "MODERATE", 30: "LOW", None: "LOW"},
        ),
        (
            grades.trade_vulnerability,
            {100.1: "EXTREME", 100: "HIGH", 60: "MODERATE", 30: "LOW", None: "LOW"},
        ),
    ],
)
def test_grade_boundary_values(check, grade, cases):
    check(grade, cases, "double")


@pytest.mark.parametrize(
    ("category", "cases"),
    [
        (
            grades.price_category,
            {
                "gasoil": "OIL",
                "hub_gas": "GAS",
                "usd/tonne": "CURRENCY",
                "Crude": "OTHER",
            },
        ),
        (
            grades.metric_category,
            {
                "feedstocks_production": "INVENTORY",
                "rail_imports": "IMPORTS",
                None: "OTHER",
            },
        ),
        (grades.alert_score, {"RED": 3, "ORANGE": 2, "GREEN": 1, "YELLOW": 0, None: 0}),
        (grades.conflict_type, {"14": "PROTEST", "20": "MASS_VIOLENCE", "01": "OTHER"}),
    ],
)
def test_categories_use_first_matching_rule(check, category, cases):
    check(category, cases)


def test_json_validation_checks_entire_document(check):
    document = '{"rates": {"EUR": [1, "a]b"], "n": null}}'
    valid = [
        document,
        f" {document}\n",
        "[]",
        "null",
        "5",
        '"text"',
        '{"a": 1, "a": 2}',
    ]
    truncated = [document[:length] for length in range(len(document))]
    malformed = [document + suffix for suffix in ("x", "]", "}", ",1", document)] + [
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "01",
        None,
    ]
    malformed += ['{"a":1},{"end_mark":true}] junk', document + '], "parts": [{}']
    check(
        documents.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(truncated + malformed, False),
    )
    fast_path_cases = dict.fromkeys(valid[:2], True) | dict.fromkeys(
        [*truncated, *malformed, '{"rates": 5}', "[]"], False
    )
    check(
        lambda col: documents.parse_json_fast_path(
            col, "rates map<string, string>"
        ).isNotNull(),
        fast_path_cases,
    )


def test_xml_validation_checks_entire_document(check):
    document = (
        '<?xml version="1.0"?><rss a="1"><item><![CDATA[</rss>]]><x/></item></rss>'
    )
    valid = [
        document,
        f"{document}\n<!-- end -->\n",
        "<rss/>",
        "<div><div/></div>",
        f"<rss>{'<a>b</a>' * 20_000}</rss>",
    ]
    valid += ["\N{BYTE ORDER MARK}" + document, '<rss a="/>"><b/></rss>']
    truncated = [document[:length] for length in range(len(document))]
    malformed = [
        f"{document}x",
        f"{document}<rss></rss>",
        "<rss/><x/>",
        "<html><br></html>",
        "<a>&nbsp;</a>",
        "{}",
    ]
    malformed += [
        "<rss><item>a & b</item></rss>",
        "<rss><item><b></item></rss>",
        "<feed></rss>",
    ]
    check(
        documents.is_xml,
        dict.fromkeys(valid, True) | dict.fromkeys(truncated + malformed, False),
    )
    fast_path_cases = {"<rss><item>a</item></rss>\n": True} | dict.fromkeys(
        truncated + malformed, False
    )
    check(
        lambda col: documents.parse_xml_fast_path(
            col, "rss", "item array<string>"
        ).isNotNull(),
        fast_path_cases,
    )


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    km_per_degree = 111.19492664
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 0.0, 0.0),
    ]
    distances_df = make_df_from_tuples(
        spark, "a double, b double, c double, d double", pairs
    ).select(geo.great_circle_km(*"abcd"))
    assert [km for (km,) in distances_df.collect()] == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree, None]
    )
