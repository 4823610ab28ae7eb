import json
import os
import subprocess
import sys

from helpers import SAMPLE_EVENTS, topic


def test_command_line_lands_and_counts(spark, scratch):
    src = os.path.join(scratch, "topic")
    topic(spark, SAMPLE_EVENTS).write.parquet(src)
    wh = os.path.join(scratch, "wh")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, "-m", "cartflow", "land-batch", "--source", src, "--warehouse", wh],
                         capture_output=True, text=True, env=env, timeout=600, check=True)
    report = json.loads(out.stdout.strip().splitlines()[-1])
    assert report["outcomes"]["landed"] == 6
    from cartflow.sources.events_table import read_events

    assert read_events(spark, report["table"]).count() == 6
