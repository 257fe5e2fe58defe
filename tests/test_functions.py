"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from bisect import bisect_right
from datetime import datetime
from random import Random

from pyspark.sql.functions import col, lit, transform

from twinledger.functions import records, text, times
from twinledger.operators.frames import with_bucket


def applied(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "1900-01-01": datetime(1900, 1, 1),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid_inputs = (
        *(
            None,
            "",
            "2023-02-29",
            "1899-12-31",
            "2024-3-10",
            "2024-03-10 ",
            "2024-03-10\n",
        ),
        *(
            "2024-03-10 24:00:00",
            "2024-03-10 23:59:60",
            "2024-03-10 10:00",
            "2024",
            "epoch",
        ),
        *(
            "2024-03-10 10:00:00+08:00",
            "2024-03-10 10:00:00.",
            "2024-03-10 10:00:00.1234567",
        ),
    )
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert applied(spark, times.parse_timestamp("value"), expected) == expected


def test_micros_between_is_exact_over_full_timestamp_range(spark):
    start = datetime(1900, 1, 1, microsecond=1)
    ends = (datetime.max, datetime.min, start, datetime(2024, 3, 10, 2, 30))
    actual = applied(
        spark,
        times.micros_between(times.timestamp_literal(start), col("value")),
        ends,
        "timestamp_ntz",
    )
    assert actual == {end: (end - start) // datetime.resolution for end in ends}


def test_safe_name_sanitizes_identifiers_and_is_idempotent(spark):
    expected = {
        " Amount (USD)": "amount_usd",
        "3DS?": "t_3ds",
        "": "t_",
        "_id": "t__id",
        "start\xa0 \tdate": "start_date",
        "\ufeffUser ID": "user_id",
        "\ufeff id": "t__id",
        "Válid Until": "vlid_until",
    }
    expected |= {name: name for name in expected.values()}
    assert applied(spark, text.safe_name(col("value")), expected) == expected


def test_canonical_id_trims_uppercases_and_strips_one_prefix(spark):
    expected = {
        "\xa0cus_ab1 ": "AB1",
        "CUS_CUS_A": "CUS_A",
        "cus_": "",
        "ßé": "ßé",
        "a b": "A B",
    }
    assert applied(spark, text.canonical_id(col("value")), expected) == expected


def test_record_parsing_round_trips_csv_writer_output(spark):
    rng, expected = Random(0), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a,"\\ \r\n😀', k=rng.randrange(4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    fields_col = transform(records.split_record(col("value")), records.unquote)
    assert applied(spark, fields_col, expected) == expected
    assert set(
        applied(spark, records.count_fields(col("value")), expected).values()
    ) == {3}


def test_count_fields_rejects_bad_quoting_and_handles_large_records(spark):
    expected = dict.fromkeys(('a"b', '"a"b', '"open', ' "a"', '"a" ,b', '"""'))
    expected |= {
        "": 1,
        ",": 2,
        '"' + 'x,""' * 100_000 + '",b': 2,
        '"a",' * 50_000: 50_001,
    }
    assert applied(spark, records.count_fields(col("value")), expected) == expected


def test_with_bucket_matches_bisect_right(spark):
    splits = [-5, 0, 0, 3, 8, 13, 21, 22]
    df = with_bucket(spark.range(-7, 25), "bucket", col("id"), lit(splits), len(splits))
    assert dict(df.collect()) == {
        value: bisect_right(splits, value) for value in range(-7, 25)
    }
