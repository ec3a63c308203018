"""The feature recipe: block records, input checks, and an unchanged feature-store round trip."""

import pytest
from parcelwise.plans import features as fe
from parcelwise.session import output_dir


def test_feature_store_round_trip_is_unchanged(spark, small_dir):
    built, features, _ = fe.build_features(spark, small_dir)
    back = fe.feature_store_roundtrip(spark, small_dir, out_dir=output_dir(spark, "store_test"))
    assert back.columns == built.columns
    a = built.select(*back.columns).exceptAll(back).count()
    b = back.exceptAll(built.select(*back.columns)).count()
    assert a == 0 and b == 0
    # label-derived columns of training rows exist, open rows carry no label
    assert back.where("split = 'test' AND y IS NOT NULL").count() == 0
    assert {"te_city", "te_building", "lp_price", "tag_svd_0"} <= set(features)
