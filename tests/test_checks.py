"""Jobs without reference SQL, checked against brute-force results or exact round trips."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import splitting
from riskloom.plans import profiles
from riskloom.sources import tables
from tests.conftest import data_root


def _base(folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"{folder} absent")
    return base


def test_stratified_split_exact_quotas(spark):
    # Built rows: a rare class, keys of both signs and very large keys.
    keys = list(range(-40, 0)) + [2 ** 62 - i for i in range(30)] + list(range(1000, 1131))
    rows = [(k, 1 if i % 9 == 0 else 0) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long")
    got = splitting.stratified_split(df).toPandas()
    again = splitting.stratified_split(df).toPandas()
    assert sorted(got["SK_ID_CURR"]) == sorted(keys)
    counts = pd.Series([t for _, t in rows]).value_counts().to_dict()
    quotas = splitting.class_quotas(counts)
    test = got[got["split"] == "test"]
    assert test.groupby("TARGET").size().to_dict() == quotas
    assert sum(quotas.values()) == math.ceil(0.2 * len(rows))
    assert got.sort_values("SK_ID_CURR").reset_index(drop=True).equals(
        again.sort_values("SK_ID_CURR").reset_index(drop=True))


def test_class_quotas_remainders():
    assert splitting.class_quotas({0: 7, 1: 3}, 0.25) == {0: 2, 1: 1}
    assert sum(splitting.class_quotas({0: 91, 1: 9}).values()) == 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_profile_matches_pandas(spark, folder):
    base = _base(folder)
    got = profiles.missing_profile(spark, base).toPandas().set_index("column")
    raw = tables.load(spark, base, tables.APPLICATIONS).toPandas()
    miss = raw.isna().sum()
    miss = miss[miss > 0]
    assert set(got.index) == set(miss.index)
    for c, n in miss.items():
        assert got.loc[c, "missing_count"] == n
        assert got.loc[c, "missing_pct"] == pytest.approx(n / len(raw))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_target_correlation_matches_numpy(spark, folder):
    base = _base(folder)
    got = profiles.target_correlation(spark, base).toPandas().set_index("feature")
    raw = tables.load(spark, base, tables.APPLICATIONS).toPandas()
    y_all = raw[tables.LABEL].astype(float)
    for c in got.index:
        x = pd.to_numeric(raw[c], errors="coerce").astype(float)
        ok = x.notna() & y_all.notna() & np.isfinite(x)
        xs, ys = x[ok].to_numpy(), y_all[ok].to_numpy()
        if len(xs) < 2 or xs.std() == 0 or ys.std() == 0:
            assert pd.isna(got.loc[c, "abs_corr"])
        else:
            assert got.loc[c, "abs_corr"] == pytest.approx(abs(np.corrcoef(xs, ys)[0, 1]), rel=1e-6, abs=1e-9)
