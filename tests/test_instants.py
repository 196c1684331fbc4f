from datetime import datetime

from pyspark.sql.functions import col

from chronoshelf.functions import instants
from tests.support.frames import assert_same_rows, create_df


def test_parse_and_format_timestamp(spark):
    cases = [
        (" 2024-02-29 ", "2024-02-29 00:00:00"),
        ("2024-03-10T02:30:00.250", "2024-03-10 02:30:00.25"),
        ("0001-01-01 00:00:00.000000", "0001-01-01 00:00:00"),
        ("1582-10-10", "1582-10-10 00:00:00"),
        ("9999-12-31 23:59:59.999999", "9999-12-31 23:59:59.999999"),
    ]
    invalid = [
        "2023-02-29",
        "1500-02-29",
        "0000-01-01",
        "2024",
        "2024-1-1",
        "2024-01-01 10:00",
    ]
    invalid += [
        "2024-01-01 23:59:60",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01T00:00:00Z",
        None,
    ]
    cases += [
        (text, None) for text in [*invalid, "2024-01-01\n", "\t2024-01-01", "epoch", ""]
    ]
    input_df = create_df(spark, "text STRING", [case[:1] for case in cases])
    assert_same_rows(
        input_df.select(
            "text", instants.format_timestamp(instants.parse_timestamp("text"))
        ),
        cases,
    )


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    ts_col = col("at")
    result_df = create_df(spark, "at TIMESTAMP_NTZ", [(timestamp,)]).select(
        instants.truncate_to_hour(ts_col),
        instants.micros_between(
            instants.timestamp_lit("2024-03-10"), ts_col + instants.days(1)
        ),
        instants.from_micros(instants.to_micros(ts_col)),
    )
    assert_same_rows(
        result_df,
        [(datetime(2024, 3, 10, 2), (26 * 3600 + 1800) * 10**6 + 7, timestamp)],
    )
