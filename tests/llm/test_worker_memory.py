"""Memory that Python workers keep between tasks."""

from __future__ import annotations

import subprocess
import sys

SCRIPT = """
import re
import pyarrow as pa
from vpgraph.llm import text_hash

def held():
    return int(re.search(r"Pss_Anon:\\s+(\\d+)", open("/proc/self/smaps_rollup").read())[1]) // 1024

def batches():
    for _ in range(4):
        yield pa.record_batch({"text": pa.array([b"a few words " * 200] * 20_000).take(pa.array(range(20_000)))})

before = held()
for batch in text_hash.portions(batches()):
    pass
del batch
print(held() - before)
"""


def test_freed_memory_goes_back_to_the_system():
    """Two hundred megabytes of text, made up for the test, pass through a process of its own."""
    found = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, check=True)
    assert int(found.stdout) < 60
