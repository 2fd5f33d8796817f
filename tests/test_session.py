"""Session settings and shared locations."""

from __future__ import annotations

from cabflow.session import CLUSTER_SETTINGS, JOB_SETTINGS, fresh_path, shared_root


def test_fresh_paths_are_new_and_shared(spark):
    root = shared_root(spark)
    a, b = fresh_path(spark, "lake"), fresh_path(spark, "lake")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_settings_are_accepted(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == JOB_SETTINGS["spark.sql.session.timeZone"]
    saved = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    try:
        for key, value in CLUSTER_SETTINGS.items():
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
