"""Every catalog query against its DuckDB statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import planning, text
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_root("odd"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chosen_plans_and_reasons(spark, scale):
    chosen = planning.product_plan_choice(spark, data_root(scale))
    assert_same_rows(chosen.drop("reason"), duck(data_root(scale)), planning.PRODUCT_PLAN_CHOICE_SQL)
    assert chosen.where("coalesce(reason, '') = ''").isEmpty()
