import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from holdfast.operators import preprocessing
from holdfast.operators.features import FeatureSet, engineer_features
from holdfast.operators.preprocessing import GenderEncoder, Imputer, Scaler
from holdfast.schema import FeatureLayout
from tests.support import assert_rows

LAYOUT = FeatureLayout(numeric=("amount",), codes=("code",))
SCHEMA = "msno string, split string, is_churn int, amount int, code int, gender string"
TRAINING_ROWS = [
    ("a", "train", 0, 10, 10, "male"),
    ("b", "train", 1, 3, 3, "male"),
    ("c", "train", 0, 2, 2, "female"),
    ("d", "train", 1, 1, 1, None),
    ("e", "train", 0, None, None, None),
]


def test_engineer_features_applies_rules_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [
            (149.0, 119.0, -30, date(2016, 2, 28)),
            (0.0, 149.0, -(2**31), date(2017, 3, 2)),
            (None, 99.0, None, None),
            (149.0, 149.0, 76, date(2017, 2, 28)),
        ],
        "plan_list_price double, actual_amount_paid double, bd int, registration_init_time date",
    )
    derived_cols = [
        "plan_list_price",
        "price_discount",
        "is_discount",
        "bd",
        "num_days_as_member",
    ]
    assert_rows(
        engineer_features(df).select(*derived_cols),
        [
            (149.0, 30.0, 1, 30, 366),
            (149.0, 0.0, 0, 75, -2),
            (None, None, 0, None, None),
            (149.0, 0.0, 0, 75, 0),
        ],
    )
    assert_rows(
        engineer_features(engineer_features(df)), engineer_features(df).collect()
    )


def test_imputer_and_gender_encoder_are_fitted_on_training_rows_only(spark):
    held_out = [
        ("v", "validation", 0, 1_000, 10, "Male"),
        ("w", "validation", 1, None, None, None),
    ]
    features = FeatureSet.encode(
        spark.createDataFrame(TRAINING_ROWS + held_out, SCHEMA), LAYOUT
    )
    assert features.steps == (
        Imputer(medians={"amount": 2.5}, modes={"code": 1}),
        GenderEncoder(["female", "male", "not_specified"]),
    )
    assert_rows(
        features.split("validation").select(
            "amount", "code", "gender_code", "gender_onehot"
        ),
        [(1_000.0, 10, 3, [0, 0, 0]), (2.5, 1, 2, [0, 0, 1])],
    )


def test_all_null_training_feature_raises_with_column_name(spark):
    df = spark.createDataFrame(TRAINING_ROWS, SCHEMA).withColumn(
        "code", F.lit(None).cast("int")
    )
    with pytest.raises(ValueError, match="no training row has a value for code"):
        FeatureSet.encode(df, LAYOUT)


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(spark):
    rows = [(x, 0.1, None) for x in (1, 2, 3, 10, None, None, None)]
    train_df = spark.createDataFrame(rows, "x int, constant double, empty double")
    scaler = Scaler.fit(train_df, train_df.columns)
    assert scaler.means == [4.0, 0.1, None]
    assert scaler.deviations == [pytest.approx(3.535534), 1.0, None]
    test_df = spark.createDataFrame([(4, 2.1, 5.0), (None, 0.1, None)], train_df.schema)
    assert_rows(scaler.transform(test_df), [(0.0, 2.0, None), (None, 0.0, None)])


def test_fitted_steps_roundtrip_through_json(spark):
    features = FeatureSet.encode(spark.createDataFrame(TRAINING_ROWS, SCHEMA), LAYOUT)
    steps = features.standardised().steps
    steps_json = json.dumps(preprocessing.steps_to_json(steps))
    assert preprocessing.steps_from_json(json.loads(steps_json)) == steps


def test_gender_encoder_keeps_all_categories_at_high_cardinality(spark):
    df = spark.range(12_000).selectExpr("lpad(string(id), 5, '0') AS gender")
    encoded = GenderEncoder.fit(df).transform(df.filter("gender = '11999'")).first()
    assert (encoded.gender_code, len(encoded.gender_onehot)) == (11_999, 12_000)
