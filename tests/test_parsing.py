from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.functions.parsing import parse

# The malformed values below are synthetic.
PARSE_CASES = {
    "int": {
        "7": 7,
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 40 + "12": 12,
        **dict.fromkeys(
            ["", " ", "2147483648", "3.7", "3.", "1e2", "1 2", "\t4", "4\n"]
        ),
        **dict.fromkeys(["１２", "+", "-", ".", "\t", "Y"]),
    },
    "double": {
        "149": 149.0,
        " -.5e1 ": -5.0,
        "7.": 7.0,
        "1.25E3": 1250.0,
        "1" + "0" * 30: 1e30,
        **dict.fromkeys(
            ["", ".", "NaN", "Infinity", "1e999", "9" * 400, "1,250.5", "1d", "0x1p3"]
        ),
        **dict.fromkeys(["1e", "2.5\n", "1" * 50_000 + "x"]),
    },
    "date": {
        "20170228": date(2017, 2, 28),
        "20160229": date(2016, 2, 29),
        "00010101": date(1, 1, 1),
        **dict.fromkeys(
            ["", "20170229", "2017022", "201702288", "2017-02-14", " 20170214"]
        ),
        **dict.fromkeys(["20170210.0", "00000101", "20171301", "20170228\n"]),
    },
    "string": {" Male ": " Male ", "NA": "NA", " ": " ", "": None},
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parses_valid_values_and_returns_null_for_malformed(spark, kind):
    expected = {**PARSE_CASES[kind], None: None}
    raw_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(raw_df.select("text", parse(F.col("text"), kind)).collect()) == expected
