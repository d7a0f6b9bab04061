"""Folders of the bundled tables, below the one that the environment variable TEST_DATA_DIR names."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"
