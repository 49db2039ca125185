"""Patient-table classifiers, seeded splits and samples, and the digit jobs."""

from __future__ import annotations

import math

import pytest

from compare import assert_same_rows
from wearline.plans import digits


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flatten_scale_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(digits.image_flatten_scale(spark, data_dir), digits.IMAGE_FLATTEN_SCALE_SQL, data_dir)


def test_mlp_probabilities_and_argmax(spark, sf01):
    rows = digits.digit_mlp_classifier(spark, sf01, max_iter=20).collect()
    assert rows
    for r in rows:
        assert len(r.probabilities) == 10 and math.isclose(sum(r.probabilities), 1.0, rel_tol=1e-9)
        assert r.prediction == r.probabilities.index(max(r.probabilities)) and r.class_name == str(r.prediction)
