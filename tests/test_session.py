"""Work folders live under the session's shared checkpoint folder and never repeat."""

from __future__ import annotations

from encore.session import checkpoint_dir, work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark).rstrip("/")
    a, b = work_dir(spark, "load"), work_dir(spark, "load")
    assert a != b
    assert a.startswith(f"{base}/encore/load-") and b.startswith(f"{base}/encore/load-")
