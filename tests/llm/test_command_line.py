import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import panelsmith


def test_query_runs_without_package_on_worker_pythonpath(data_root, tmp_path):
    repo_root = str(Path(panelsmith.__file__).parent.parent)
    script = f"import sys; sys.path.append({repo_root!r}); import panelsmith.llm.__main__ as m; m.main()"
    options = ["--data", str(data_root / "sf0.001"), "--out", str(tmp_path / "out")]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script, "sampled_pieces", *options]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    result = pq.read_table(tmp_path / "out" / "release-000001" / "result")
    assert len(result) and all(result["lossless"].to_pylist())
