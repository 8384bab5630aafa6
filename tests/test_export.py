"""Example export: one folder of text lines per target, lines matching the examples."""

from __future__ import annotations

import glob
import os

from roadflow.plans import feature_jobs
from roadflow.functions.text import shortest_text
from roadflow.session import checkpoint_root


def test_export_writes_one_folder_per_target(spark, small_dir):
    rows = feature_jobs.examples_export(spark, small_dir)
    out = rows.collect()
    examples = {(r.target_id, r.bucket_start): r for r in feature_jobs.training_examples(spark, small_dir).collect()}
    assert len(out) == len(examples)
    for r in out[:200]:
        ex = examples[(r.target_id, r.bucket_start)]
        expected = f"({shortest_text(ex.label)},[{','.join(shortest_text(v) for v in ex.features)}])"
        assert r.line == expected
        assert " " not in r.line and "e" not in r.line.lower()
    root = checkpoint_root(spark).replace("file:", "")
    written = glob.glob(os.path.join(root, "roadflow", "examples_export-*", "lines", "target_id=*"))
    assert {os.path.basename(p).split("=", 1)[1] for p in written} >= {t for t, _ in examples}
