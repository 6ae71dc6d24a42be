"""Test which checkpoint directories are cleaned up on process exit."""

import os
import subprocess
import sys
from pathlib import Path
from urllib.parse import unquote, urlparse

JOB_SCRIPT = """
import sys

from quotabook.session import create_session
from quotabook.sources.scratch import CHECKPOINT_SETTING, materialize

spark = create_session(master="local[1]")
print(*materialize(spark.range(1)).inputFiles())
spark.stop()
spark = create_session(master="local[1]", settings={CHECKPOINT_SETTING: sys.argv[1]})
print(*materialize(spark.range(1)).inputFiles())
"""


def test_exit_removes_temp_checkpoint_dir_and_keeps_configured_dir(tmp_path):
    command = [sys.executable, "-c", JOB_SCRIPT, str(tmp_path)]
    # Bypass the Spark installation's defaults, which may set a checkpoint directory.
    isolated_env = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], env=isolated_env, text=True, timeout=120
    )
    default_path, configured_path = (
        Path(unquote(urlparse(line).path)) for line in stdout.splitlines()[-2:]
    )
    assert not default_path.parent.exists()
    assert configured_path.is_relative_to(tmp_path) and configured_path.exists()
