"""Options of the feature build, and what-if scores, against their plain counterparts."""

import pytest

from fundcast.operators import models as MD
from fundcast.plans.features import fit_project_features


@pytest.mark.parametrize("options", [
    {}, {"one_hot": True, "scaling": "minmax"}, {"scaling": None, "text_terms": 7, "max_n": 2, "sample": 0.5}])
def test_catalog_is_as_long_as_the_vector(spark, data_root, options):
    rows, fit = fit_project_features(spark, str(data_root / "sf0.001"), **options)
    assert {len(r["features"]) for r in rows.select("features").collect()} == {len(fit.names)} == {fit.catalog(spark).count()}
    codes = fit.codes(spark).where("column = 'school_state'").orderBy("code").collect()
    assert [r["code"] for r in codes] == [*range(len(codes))] and [r["value"] for r in codes] == sorted(r["value"] for r in codes)
    if options.get("scaling") == "minmax":
        at = [i for i, (_, source) in enumerate(fit.names) if source == "numeric"]
        assert all(0 <= r["features"][i] <= 1 for r in rows.collect() for i in at)


def test_unknown_scaling_is_refused(spark, data_root):
    with pytest.raises(ValueError, match="scaling"):
        fit_project_features(spark, str(data_root / "sf0.001"), scaling="other")
