"""Jobs on workers that have the other libraries but not this package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from cobble.session import build_session
spark = build_session("local[2]", 2)
from cobble.llm.language import document_languages
from cobble.llm.toxicity import fit_severity, score_severity
assert document_languages(spark, sys.argv[2]).where("lang_pred <> 'und'").count() > 0
docs, labels = (spark.read.parquet(f"{sys.argv[2]}/{name}.parquet") for name in ("documents", "labels"))
assert score_severity(docs, fit_severity(docs, labels.withColumnRenamed("toxic", "grade"))).where("severity IS NULL").isEmpty()
"""


def test_workers_need_no_installed_package(sf001, workdir):
    root = str(Path(__file__).parents[2])
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not Path(root).samefile(p))
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, sf001], cwd=workdir, env=os.environ | {"PYTHONPATH": path},
                          capture_output=True, text=True, check=False)
    assert not done.returncode, done.stderr[-2000:]
