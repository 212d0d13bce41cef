import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from papyra.session import build_session
from papyra.functions.analyzers import english_terms
spark = build_session("local[2]", shuffle_partitions=2, driver_memory="1g")
df = spark.createDataFrame([("a", "running runners ran")], "k string, text string")
print(sorted(r.term for r in english_terms(df, "text", ["k"]).collect()))
spark.stop()
"""


def test_udfs_run_when_started_outside_the_checkout():
    """Workers import the package even when the process starts in another folder."""
    folder = tempfile.mkdtemp(prefix="papyra-cwd-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=folder, env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().splitlines()[-1] == "['ran', 'run', 'runner']"
