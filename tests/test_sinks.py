"""Versioned tables switch in one step."""

import uuid

from starlayer.operators import sinks


def test_current_version_is_replaced(spark, scratch):
    root = f"{scratch}/versions-{uuid.uuid4().hex}"
    assert sinks.current_version(spark, root) is None
    for version in ("v1", "v2"):
        sinks.commit_version(spark, spark.range(3), root, version)
        assert sinks.current_version(spark, root) == f"{root}/{version}"
