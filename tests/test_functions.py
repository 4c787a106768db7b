"""Column function tests with hand-computed expected values. Names and malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import to_date

from reeltally.config import Settings
from reeltally.functions import channels, dates, numbers
from reeltally.operators.projections import typed_projection
from reeltally.plans.ingest.freeform import parse_freeform_dates
from reeltally.plans.ingest.orders import attribute_channels, parse_order_values
from reeltally.rules import ChannelRules, PatternRule
from tests.tables import apply_column_function, create_df

APRIL_3 = date(2026, 4, 3)
APRIL_4 = date(2026, 4, 4)


def parse_purchase_dates(spark, texts, settings=Settings()):
    column_types = dict.fromkeys(
        ("date_text", "amount_text", "boxes_text", "routers_text"), "string"
    )
    raw_df = create_df(spark, [{"date_text": text} for text in texts], **column_types)
    return dict(
        parse_order_values(raw_df, settings).select("date_text", "log_date").collect()
    )


def test_attribute_channels_splits_source_into_platform_and_name(spark):
    expected = {
        "Tiktok Bảo": ("tiktok", "Bảo"),
        "tik-tok: Bảo": ("tiktok", "Bảo"),
        "\xa0TIK\tTOK |_ Bảo\n": ("tiktok", "Bảo"),
        "IGBảo": ("instagram", "Bảo"),
        "Insta BEE": ("instagram", "Bảo"),
        "Igor": ("instagram", "or"),
        "Reelsa": ("instagram", "a"),
        "Bảo reels tt": ("instagram", "Bảo reels tt"),
        "Bảo (douyin) ig": ("tiktok", "Bảo (douyin) ig"),
        "TT IG Bảo": ("tiktok", "IG Bảo"),
        "Tiktok -": ("tiktok", "Tiktok -"),
        "Scott": ("unknown", "Scott"),
        "Đig": ("unknown", "Đig"),
        "Bảo_tt": ("unknown", "Bảo_tt"),
        "Minh Hà": ("instagram", "Minh Hà"),
        "TT Minh Hà": ("tiktok", "Minh Hà"),
        None: ("unknown", ""),
    }
    rules = ChannelRules.of(
        spark, name_alias={"bee": "Bảo"}, known_platform={"minh hà": "instagram"}
    )
    sources_df = create_df(spark, [(text,) for text in expected], channel_raw="string")
    actual = attribute_channels(sources_df, rules).collect()
    assert {
        row.channel_raw: (row.platform, row.channel_name) for row in actual
    } == expected


def test_handle_from_url_strips_only_first_prefix(spark):
    expected = {
        "https://www.tiktok.example/@Ab": "ab",
        "http://tiktok.example/Ab/video?x=1": "ab/video?x=1",
        "see https://tiktok.example/@Ab": "see ab",
        "https://tiktok.example/https://tiktok.example/@b": "https://tiktok.example/@b",
        "HTTPS://tiktok.example/@Ab": "https://tiktok.example/@ab",
        "https://tiktokXexample/@b": "https://tiktokxexample/@b",
        "@https://tiktok.example/@b": "https://tiktok.example/@b",
        "@@ẢB\t ": "@ảb\t",
        " @Ab": "@ab",
        None: None,
    }
    actual = apply_column_function(
        spark, lambda name: channels.handle_from_url(name, "tiktok.example"), expected
    )
    assert actual == expected


def test_target_rules_ignore_case_but_exclusions_are_case_sensitive(spark):
    rules = [
        PatternRule("%ẢO%", "first", unless="%Shop%"),
        PatternRule("_a\\%", "second"),
    ]
    expected = {
        "bảo": "first",
        "shop Bảo": "first",
        "Shop Bảo": None,
        "ba\\c": "second",
        "": None,
    }
    assert (
        apply_column_function(
            spark, lambda name: channels.target_handle(name, rules), expected
        )
        == expected
    )


def test_parses_mixed_date_formats(spark):
    april_3_inputs = [
        "1775235599",
        "2026-04-03",
        " 03/04/2026\t",
        "3-4-2026",
        "3.4.2026 16:59:59",
    ]
    april_3_inputs += ["2026-04-03T18:30:00+07:00", "2026-04-02 12:00-05:00"]
    april_4_inputs = [
        "1775235600000",
        "1.7752356E12",
        "2026-04-03 18:30:00",
        "3/4/2026 17:00",
    ]
    april_4_inputs += ["2026-04-03T17:00:00.123456789Z"]
    invalid_inputs = [
        "31/02/2026",
        "04/13/2026",
        "3/4-2026",
        "3/4/26",
        "2026-04-03 24:00",
        "2026-4-3",
    ]
    invalid_inputs += [
        "1000000000",
        "1000000000000",
        "1e17",
        "2026",
        "1/1/1677",
        "2262-04-12",
        "",
        None,
    ]
    expected = dict.fromkeys(april_3_inputs, APRIL_3) | dict.fromkeys(
        april_4_inputs, APRIL_4
    )
    expected |= dict.fromkeys(invalid_inputs) | {"1/1/1678": date(1678, 1, 1)}
    assert parse_purchase_dates(spark, expected) == expected


def test_business_time_zone_is_configurable(spark):
    actual = parse_purchase_dates(
        spark, ["2026-04-04 02:00"], Settings(time_zone="America/Lima")
    )
    assert list(actual.values()) == [APRIL_3]


def test_freeform_dates_round_trip(spark):
    formats = [
        "%d %b %Y",
        "%B %d, %Y",
        "%A, %d %B %Y",
        "%Y/%m/%d",
        "%d/%m/%y",
        "%Y%m%d",
        "%d-%b-%y",
    ]
    formats += ["ngày %d tháng %m năm %Y", "%d/%m/%Y", "%d %b %Y 9:05 AM"]
    days = [date(2025, month, day) for month in range(1, 13) for day in (1, 12, 28)]
    expected = {day.strftime(fmt): day for day in days for fmt in formats}
    parsed_df = parse_freeform_dates(
        create_df(spark, [(text,) for text in expected], date_text="string")
    )
    assert dict(parsed_df.select("date_text", "log_date").collect()) == expected


def test_freeform_dates_report_detected_format(spark):
    expected = {
        "3/4/2026": (APRIL_3, "standard"),
        "3/4/26": (APRIL_3, "day_first"),
        "04/13/2026": (date(2026, 4, 13), "month_first"),
        "3rd of April 2026 5:30 pm": (APRIL_4, "month_name"),
        "2026-04-03T18:30:00+0700": (APRIL_3, "year_first"),
        "2026/04/03 18:30+07:00": (APRIL_3, "year_first"),
        "Fri, 03 Apr 2026 18:30:00 GMT": (APRIL_4, "month_name"),
        "3 Apr 2026 12:00 -05:00": (APRIL_4, "month_name"),
        "4 Apr 2026 1:59 GMT+9": (APRIL_3, "month_name"),
        "10:30-03/04/2026": (APRIL_3, "day_first"),
        "46115": (APRIL_3, "sheet_serial"),
        "31/02/2026": (None, "unreadable"),
        "3 Apr 2026 25:00": (None, "unreadable"),
        "99999999999999999999": (None, "unreadable"),
        "hôm qua": (None, "unreadable"),
        " ": (None, "missing"),
        None: (None, "missing"),
    }
    parsed_df = parse_freeform_dates(
        create_df(spark, [(text,) for text in expected], date_text="string")
    )
    assert {text: (day, fmt) for text, day, fmt in parsed_df.collect()} == expected


def test_coerce_amount_parses_numbers_and_defaults_to_zero(spark):
    expected = {"1500": 1500, "1.500": 1.5, "1.5E7": 15e6, "\xa0-.5 ": -0.5, "+5.": 5}
    expected |= dict.fromkeys(
        ["1,500", "1.500.000", "500d", "NaN", "inf", "1e999", "٥", None], 0
    )
    assert apply_column_function(spark, numbers.coerce_amount, expected) == expected


def test_count_devices_sums_before_truncating(spark):
    cases = [("1.5", "1.5", 3), ("2.7", None, 2), ("x", "1", 1), ("-2.7", "", -2)]
    cases += [("3e9", "", None)]
    cases_df = create_df(spark, cases, boxes="string", routers="string", expected="int")
    rows = cases_df.select(
        numbers.count_devices("boxes", "routers"), "expected"
    ).collect()
    assert all(count == expected for count, expected in rows)


def test_parse_money_rounds_half_up_and_returns_null_on_overflow(spark):
    expected = {
        " 1e3 ": Decimal(1000),
        "-0.0000005": Decimal("-0.000001"),
        "1e-999999999": 0,
    }
    expected |= dict.fromkeys(["1e32", "1e999999999", "1,000", "\t1", "", None])
    assert apply_column_function(spark, numbers.parse_money, expected) == expected


def test_counts_and_iso_dates_are_parsed_strictly(spark):
    expected_counts = {" +11 ": 11, "-1": -1, str(2**63 - 1): 2**63 - 1}
    expected_counts |= dict.fromkeys([str(2**63), "21.0", "1.2K", "1,204", "\t1", ""])
    assert (
        apply_column_function(spark, numbers.parse_count, expected_counts)
        == expected_counts
    )
    expected_dates = {" 2026-04-03 ": APRIL_3} | dict.fromkeys(
        ["2026", "2026-4-3", "2026-02-30", "3/4/2026"]
    )
    assert (
        apply_column_function(spark, dates.parse_iso_date, expected_dates)
        == expected_dates
    )


def test_parses_month_labels(spark):
    expected = dict.fromkeys(["T4/2026", "Tháng 4/2026"], date(2026, 4, 1))
    expected |= dict.fromkeys(
        ["T04/2026", "t4/2026", "T13/2026", "T4/26", " T4/2026", None]
    )
    assert apply_column_function(spark, dates.parse_month_label, expected) == expected


def test_weeks_start_on_monday(spark):
    expected = {"2026-04-05": date(2026, 3, 30), "2026-04-06": date(2026, 4, 6)}
    assert (
        apply_column_function(
            spark, lambda text: dates.week_start(to_date(text)), expected
        )
        == expected
    )


def test_strict_casts_round_half_to_even(spark):
    df = create_df(spark, [(0.5,), (1.5,), (2.7,)], amount="double")
    rounded_df = typed_projection(df, {"whole": "int"}, {"whole": "amount"})
    assert sorted(row.whole for row in rounded_df.collect()) == [0, 2, 3]
