"""The findings that the secret filter begins with (made up by the library itself)."""

from __future__ import annotations

from marketlens.llm.secrets import starter_findings, with_features


def test_features_are_computed_apart_from_making_the_findings(spark):
    findings = starter_findings(spark, 120)
    features = with_features(findings)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan and "sha1(" not in plan
    assert features.count() == 120 and {r.label for r in findings.select("label").distinct().collect()} == {0, 1}
