"""The library never deletes or overwrites stored data."""

import re
from pathlib import Path

import topicflow

SOURCE = Path(topicflow.__file__).resolve().parent


def test_no_overwrite_or_delete_calls():
    offenders = []
    for path in SOURCE.rglob("*.py"):
        text = path.read_text()
        for line_no, line in enumerate(text.splitlines(), 1):
            if 'mode("overwrite")' in line and 'format("noop")' not in line:
                offenders.append(f"{path.name}:{line_no}")
            if re.search(r"\b(shutil\.rmtree|os\.remove|os\.unlink|\.rmdir\()", line):
                offenders.append(f"{path.name}:{line_no}")
    assert offenders == []
