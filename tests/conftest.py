"""Shared fixtures: a local session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
for folder in (REPO, os.path.join(REPO, "tests")):
    if folder not in sys.path:
        sys.path.insert(0, folder)


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_local_session

    session = build_local_session(
        app="tidemark-tests",
        cores=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="tm-ckpt-"),
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tm-wh-")},
    )
    yield session
